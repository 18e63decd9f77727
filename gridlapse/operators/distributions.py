"""Exact quantiles, histograms and box plots that never collect a group's values in one task.

Spark's `percentile` keeps all distinct values of a group in one aggregation buffer. Here values are
counted first and then ranked within narrow buckets, which are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    rint,
    sequence,
    signum,
    struct,
    when,
)

from gridlapse.runtime import materialize

MEDIAN = {"median": 0.5}
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_WHISKER_IQR_MULTIPLIER = 1.5


def _value_counts(df: DataFrame, value: Column, by: Sequence[str]) -> DataFrame:
    values = df.select(*by, value.cast("double").alias("value")).dropna()
    return materialize(values.groupBy(*by, "value").agg(count("*").alias("weight")))


def _value_bucket(value: Column) -> Column:
    """Return an order-preserving, log-scale bucket ID. Buckets span about 0.4% of the value."""
    return rint(signum(value) * log1p(F.abs(value) * 1e9) * 256)


def _interpolate_quantile(share: float) -> Column:
    """Compute the quantile at `share` by linear interpolation between the two closest ranks."""
    position = (col("total") - 1) * share
    lower = F.min(when(col("rows_through") > floor(position), col("value")))
    upper = F.min(when(col("rows_through") > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def with_cumulative_weight(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the cumulative `weight` (`rows_through`) and group `total` to each distinct `value`.

    The group-level window only processes bucket totals. `counts` is read twice.
    """
    bucketed = counts.withColumn("band", _value_bucket(col("value")))
    group_window = Window.partitionBy(*by)
    bucket_offsets = (
        bucketed.groupBy(*by, "band")
        .agg(F.sum("weight").alias("rows"))
        .select(
            *by,
            "band",
            (F.sum("rows").over(group_window.orderBy("band")) - col("rows")).alias(
                "before"
            ),
            F.sum("rows").over(group_window).alias("total"),
        )
    )
    bucket_running_sum = F.sum("weight").over(
        Window.partitionBy(*by, "band").orderBy("value")
    )
    return (
        bucketed.withColumn("within_band", bucket_running_sum)
        .join(bucket_offsets, [*by, "band"])
        .withColumn("rows_through", col("before") + col("within_band"))
    )


def describe_counts(
    counts: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Like `describe`, for pre-aggregated input: one row per group and `value`, with a `weight`."""
    return (
        with_cumulative_weight(counts, by)
        .groupBy(*by)
        .agg(
            coalesce(F.sum("weight"), lit(0)).alias("count"),
            (F.sum(col("value") * col("weight")) / F.sum("weight")).alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            *[_interpolate_quantile(q).alias(name) for name, q in quantiles.items()],
            *extra_aggs,
        )
    )


def describe(
    df: DataFrame,
    value: Column,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = MEDIAN,
    count_above: float | None = None,
) -> DataFrame:
    """Compute `count`, `mean`, `min`, `max` and named, linearly interpolated quantiles per group.

    `above` counts values greater than `count_above`. Rows with a missing value or grouping key are
    dropped. Without `by`, the result always has one row.
    """
    weight_above = F.sum(when(col("value") > count_above, col("weight")))
    above = coalesce(weight_above, lit(0)).alias("above")
    return describe_counts(_value_counts(df, value, by), by, quantiles, above)


def box_plot(df: DataFrame, value: Column, by: Sequence[str]) -> DataFrame:
    """Compute `count`, quartiles, whiskers and the number of `outliers` per group.

    Whiskers extend to the most extreme values within 1.5 IQR of the box and never end inside it.
    """
    counts = _value_counts(df, value, by)
    observed = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = (q3 - q1) * _WHISKER_IQR_MULTIPLIER
    is_inlier = observed.between(q1 - fence_offset, q3 + fence_offset)
    return (
        counts.join(describe_counts(counts, by, _QUARTILES), list(by))
        .groupBy(*by, "count", *_QUARTILES)
        .agg(
            least(F.min(when(is_inlier, observed)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, observed)), q3).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("weight"))).alias("outliers"),
        )
    )


def histogram(df: DataFrame, value: Column, bins: int) -> DataFrame:
    """Compute the `count` per equal-width `bin` over the value range, including empty bins.

    The last bin includes its upper edge. Constant input uses a range of 1; empty input has no rows.
    """
    counts = _value_counts(df, value, ())
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    extent = counts.agg(
        struct(
            (F.min("value") - margin).alias("low"),
            (F.max("value") + margin).alias("high"),
        ).alias("extent")
    )
    low = col("extent.low")
    high = col("extent.high")
    bin_index = col("bin")
    assigned_bin = least(
        floor((col("value") - low) * bins / (high - low)), lit(bins - 1)
    )
    bin_counts = (
        counts.withColumn("extent", extent.scalar())
        .groupBy(assigned_bin.cast("int").alias("bin"))
        .agg(F.sum("weight").alias("count"))
    )

    def bin_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(low + index * (high - low) / bins)

    return (
        extent.where(low.isNotNull())
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .join(bin_counts, "bin", "left")
        .select(
            "bin",
            bin_edge(bin_index).alias("bin_start"),
            bin_edge(bin_index + 1).alias("bin_end"),
            coalesce("count", lit(0)).alias("count"),
        )
    )
