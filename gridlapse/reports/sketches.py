"""Archive-wide statistics, computed in a single scan using mergeable partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from gridlapse.operators.distributions import with_cumulative_weight
from gridlapse.operators.outages import DAILY_KEY
from gridlapse.runtime import materialize

PERCENTILES = (50, 75, 90, 99)


def outage_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute yearly nearest-rank percentiles of positive readings and positive daily peaks."""
    reaches_percentile = col("rows_through") * 100 >= col("total") * col("percentile")
    return (
        with_cumulative_weight(materialize(outage_sizes(readings)), ["measure", "year"])
        .withColumn("percentile", explode(lit(list(percentiles))))
        .where(reaches_percentile)
        .groupBy("measure", "year", "percentile", col("total").alias("n"))
        .agg(F.min("value").alias("estimate"))
    )


def outage_sizes(readings: DataFrame) -> DataFrame:
    """Count the yearly frequency (`weight`) of each positive reading and daily peak `value`.

    Grouping sets aggregate by county-day and by value in one pass. Partial aggregation reduces both
    within each task, since customer counts repeat and are bounded by county size.
    """
    size, year = col("size"), col("year")
    daily_key_cols = [col(name) for name in DAILY_KEY]
    measure = when(size.isNull(), "daily_peak").otherwise("reading").alias("measure")
    return (
        readings.where(col("customers_out") > 0)
        .withColumns({"year": F.year("date"), "size": col("customers_out")})
        .groupingSets(
            [[year, *daily_key_cols], [year, size]], year, size, *daily_key_cols
        )
        .agg(
            F.max("customers_out").cast("double").alias("value"),
            count("*").alias("readings"),
        )
        .groupBy(measure, year, "value")
        .agg(F.sum(when(size.isNull(), 1).otherwise(col("readings"))).alias("weight"))
    )


def station_estimates(observations: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Count rows and estimate distinct stations and station-days, per file year and overall.

    The yearly HyperLogLog sketches are merged for the `all` row, so the archive is read once. The
    default sketch size has a standard error of 0.6%.
    """
    sketch_keys = {"stations": ["station_id"], "station_days": ["station_id", "date"]}
    yearly = (
        observations.where(isnotnull("station_id") & isnotnull("date"))
        .groupBy("file_year")
        .agg(
            count("*").alias("observations"),
            *[
                hll_sketch_agg(xxhash64(*key_cols), log2_registers).alias(name)
                for name, key_cols in sketch_keys.items()
            ],
        )
        .select(
            col("file_year").cast("string").alias("period"),
            "observations",
            *sketch_keys,
        )
    )
    overall = yearly.agg(
        lit("all").alias("period"),
        coalesce(F.sum("observations"), lit(0)).alias("observations"),
        *[hll_union_agg(name).alias(name) for name in sketch_keys],
    )
    return yearly.unionByName(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_keys}
    )
