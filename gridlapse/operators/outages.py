"""Clean 15-minute outage readings and aggregate them to one row per county-day with readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, to_date

from gridlapse.config import POLL_HOURS, State
from gridlapse.functions.codes import pad_code
from gridlapse.functions.numbers import parse_count_or_zero
from gridlapse.functions.times import in_years

DAILY_KEY = ("fips_code", "county", "date")
DAILY_MEASURES = (
    "max_customers_out",
    "sum_customers_out",
    "outage_intervals",
    "outage_hours",
)


def clean_readings(readings: DataFrame) -> DataFrame:
    """Pad the FIPS code and parse `customers_out` as a count, defaulting to 0 if unparseable."""
    return readings.withColumns(
        {
            "fips_code": pad_code("fips_code"),
            "customers_out": parse_count_or_zero(col("customers_out")),
        }
    )


def filter_state_readings(
    readings: DataFrame, states: Sequence[State], years: range
) -> DataFrame:
    """Return cleaned readings with a `file_year` in `years` and an exact name match in `states`."""
    in_states = col("state").isin([state.name for state in states])
    return clean_readings(readings.where(in_states & in_years(col("file_year"), years)))


def filter_valid_readings(
    readings: DataFrame, states: Sequence[State], years: range
) -> DataFrame:
    """Apply `filter_state_readings` to rows with a FIPS code, county and time, and add `date`."""
    valid_readings = readings.where(
        isnotnull("fips_code") & isnotnull("county") & isnotnull("run_start_time")
    )
    return filter_state_readings(valid_readings, states, years).withColumn(
        "date", to_date("run_start_time")
    )


def _daily_measure_columns(
    peak: Column, total: Column, intervals: Column
) -> list[Column]:
    values = (peak, total, intervals, intervals * POLL_HOURS)
    return [
        value.alias(name) for name, value in zip(DAILY_MEASURES, values, strict=True)
    ]


def daily_rollup(readings: DataFrame, key: Sequence[str] = DAILY_KEY) -> DataFrame:
    """Compute the peak, sum and count of readings per key. Supports batch and streaming input.

    Zeros and duplicates count as readings, so `outage_hours` can exceed 24.
    """
    return readings.groupBy(*key).agg(
        *_daily_measure_columns(
            F.max("customers_out"), F.sum("customers_out"), count("*")
        )
    )


def merge_rollups(
    rollups: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Re-aggregate rollup rows by `key`, equivalent to rolling up their readings together."""
    measures = _daily_measure_columns(
        F.max("max_customers_out"),
        F.sum("sum_customers_out"),
        F.sum("outage_intervals"),
    )
    return rollups.groupBy(*key).agg(*measures, *extra_aggs)
