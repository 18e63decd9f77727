"""Aggregate long-format station observations into station-days and county-days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    isnan,
    isnotnull,
    isnull,
    min_by,
    when,
)

from gridlapse.config import ELEMENTS, ELEMENTS_IN_TENTHS
from gridlapse.functions.numbers import snap_to_zero
from gridlapse.functions.times import in_years, parse_compact_date
from gridlapse.operators.frames import is_broadcastable


def element_columns(elements: Sequence[str] = ELEMENTS) -> list[str]:
    """Return the wide-format column names for the given elements."""
    return [element.lower() for element in elements]


def is_valid_observation(elements: Sequence[str]) -> Column:
    """True for observations of the given elements that have no quality flag."""
    return col("element").isin(list(elements)) & (
        isnull("q_flag") | (col("q_flag") == "")
    )


def deduplicate_observations(
    observations: DataFrame, elements: Sequence[str]
) -> DataFrame:
    """Keep the first valid observation per station, date and element, in long format.

    Values and dates are left unconverted, and `kept_lines` counts the valid input rows per key.
    """
    key_cols = ["station_id", "date", "element"]
    return (
        observations.where(is_valid_observation(elements))
        .dropna(subset=[*key_cols, "value"])
        .groupBy(*key_cols)
        .agg(
            *[min_by(name, "obs_seq").alias(name) for name in ("value", "file_year")],
            count("*").alias("kept_lines"),
        )
    )


def _first(name: str, value: Column | str, order_by: Column | str) -> list[Column]:
    return [min_by(value, order_by).alias(name), F.min(order_by).alias(f"{name}_seq")]


def station_days(
    observations: DataFrame,
    station_map: DataFrame,
    years: range,
    elements: Sequence[str],
) -> DataFrame:
    """Return each element's first unflagged value and `obs_seq` per mapped station and raw `date`.

    Values in tenths are converted to whole units, and `observations` counts the rows with a value.
    Deduplication and pivoting share one aggregation, so high-volume stations are reduced before
    the shuffle. A small station map is broadcast-joined first to drop unmapped stations early; a
    large one is joined after the aggregation.
    """
    agg_exprs = [count("*").alias("observations")]
    for element, name in zip(elements, element_columns(elements), strict=True):
        value = col("value") / 10 if element in ELEMENTS_IN_TENTHS else col("value")
        agg_exprs += _first(
            name, value, when(col("element") == element, col("obs_seq"))
        )
    has_value = isnotnull("value") & ~isnan("value")
    valid_obs = observations.where(
        in_years(col("file_year"), years) & is_valid_observation(elements) & has_value
    )
    county_lookup = station_map.select("station_id", "fips_code")
    key_cols = ["station_id", "date", "fips_code"]
    if is_broadcastable(county_lookup):
        return (
            valid_obs.join(broadcast(county_lookup), "station_id")
            .groupBy(*key_cols)
            .agg(*agg_exprs)
        )
    daily_df = valid_obs.groupBy("station_id", "date").agg(*agg_exprs)
    return daily_df.join(county_lookup.hint("merge"), "station_id").select(
        *key_cols, *daily_df.columns[2:]
    )


def filter_valid_dates(daily_df: DataFrame) -> DataFrame:
    """Parse the `date` string of station-days or county-days and drop rows with invalid dates."""
    parsed = daily_df.withColumn("date", parse_compact_date(col("date")))
    return parsed.where(isnotnull("date")).drop("observations")


def count_malformed_dates(daily_df: DataFrame) -> DataFrame:
    """Count the `observations` that `filter_valid_dates` rejects, per county and `date_text`."""
    return (
        daily_df.where(parse_compact_date(col("date")).isNull())
        .groupBy("fips_code", col("date").alias("date_text"))
        .agg(F.sum("observations").alias("observations"))
    )


def merge_station_days(partial_aggs: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Merge `station_days` from separate batches, keeping the values with the lowest `obs_seq`."""
    element_cols = element_columns(elements)
    agg_exprs = [
        expr for name in element_cols for expr in _first(name, name, f"{name}_seq")
    ]
    return partial_aggs.groupBy("station_id", "date", "fips_code").agg(*agg_exprs)


def aggregate_county_weather(
    daily_df: DataFrame, elements: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the station count and each element's mean, ignoring nulls, per county-day."""
    means = [snap_to_zero(avg(name)).alias(name) for name in element_columns(elements)]
    station_count = count("*").alias("station_count")
    return daily_df.groupBy("fips_code", "date").agg(station_count, *means, *extra_aggs)
