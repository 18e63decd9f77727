"""Outage episodes and statewide concurrent peaks at polling-interval granularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    trim,
    upper,
    when,
)

from gridlapse.config import POLL_HOURS, POLLS_PER_DAY
from gridlapse.functions.numbers import sum_as_decimal
from gridlapse.functions.times import slot_number, slot_start
from gridlapse.operators.outages import clean_readings

_BLOCK_SLOTS = 32 * POLLS_PER_DAY


def compute_slot_levels(readings: DataFrame) -> DataFrame:
    """Return the maximum customers out (`level`) per county and polling `slot`, if positive."""
    return (
        readings.groupBy("fips_code", slot_number("run_start_time").alias("slot"))
        .agg(F.max("customers_out").alias("level"))
        .where(col("level") > 0)
    )


def aggregate_deduplicated_days(levels: DataFrame) -> DataFrame:
    """Aggregate deduplicated, nonzero polls by county-day, so `hours` never exceeds 24."""
    return levels.groupBy(
        "fips_code", to_date(slot_start(col("slot"))).alias("date")
    ).agg(
        F.max("level").alias("peak_customers_out"),
        (count("*") * POLL_HOURS).alias("hours"),
        (sum_as_decimal("level") * POLL_HOURS).alias("customer_hours"),
    )


def _earliest_peak(*extra_columns: str) -> Column:
    return F.max(
        struct("level", (-col("slot")).alias("earliness"), *extra_columns)
    ).alias("peak")


def _peak_columns() -> list[Column]:
    return [
        col("peak.level").alias("peak_customers_out"),
        slot_start(-col("peak.earliness")).alias("peak_time"),
    ]


def find_episodes(levels: DataFrame, block_slots: int = _BLOCK_SLOTS) -> DataFrame:
    """Return one row per county and maximal run of consecutive slots from `compute_slot_levels`.

    Gaps-and-islands runs within time blocks first, so no task sorts a county's full history. Only
    segments that touch a block boundary (at most two per block) are then merged across blocks.
    """
    slot = col("slot")
    first = col("first")
    last = col("last")
    block_window = Window.partitionBy("fips_code", "block").orderBy("slot")
    segments = (
        levels.withColumn("block", floor(slot / block_slots))
        .withColumn("idle_before", slot - row_number().over(block_window))
        .groupBy("fips_code", "block", "idle_before")
        .agg(
            F.min(slot).alias("first"),
            F.max(slot).alias("last"),
            sum_as_decimal("level").alias("level_sum"),
            _earliest_peak(),
        )
    )
    is_at_boundary = (first % block_slots == 0) | ((last + 1) % block_slots == 0)
    merge_window = Window.partitionBy("fips_code", "alone_at").orderBy("first")
    return (
        segments.withColumn("alone_at", when(~is_at_boundary, first))
        .withColumn("idle_before", last - F.sum(last - first + 1).over(merge_window))
        .groupBy("fips_code", "alone_at", "idle_before")
        .agg(
            F.min(first).alias("first"),
            F.max(last).alias("last"),
            F.sum("level_sum").alias("level_sum"),
            F.max("peak").alias("peak"),
        )
        .select(
            "fips_code",
            slot_start(first).alias("start_time"),
            slot_start(last + 1).alias("end_time"),
            ((last - first + 1) * POLL_HOURS).alias("hours"),
            *_peak_columns(),
            (col("level_sum") * POLL_HOURS).alias("customer_hours"),
        )
    )


def compute_restoration_times(levels: DataFrame) -> DataFrame:
    """Compute the hours from each episode's peak until 50% and 90% of customers are restored.

    All customers count as restored when the episode ends. Episodes join to slots on county and day,
    so each slot is compared with at most 48 episodes, the daily maximum. `levels` is read twice.
    """
    episodes = find_episodes(levels).drop("hours", "customer_hours")
    peak_slot = slot_number("peak_time")
    end_slot = slot_number("end_time")
    slot = col("slot")
    days = sequence(
        floor(peak_slot / POLLS_PER_DAY), floor((end_slot - 1) / POLLS_PER_DAY)
    )

    def hours_to_restore(peak_divisor: int) -> Column:
        is_restored = expr(f"level <= peak_customers_out DIV {peak_divisor}")
        return (
            F.min(when(is_restored, slot).otherwise(end_slot) - peak_slot) * POLL_HOURS
        )

    return (
        episodes.withColumn("day", explode(days))
        .join(
            levels.withColumn("day", floor(slot / POLLS_PER_DAY)), ["fips_code", "day"]
        )
        .where((slot >= peak_slot) & (slot < end_slot))
        .groupBy(*episodes.columns)
        .agg(
            hours_to_restore(2).alias("hours_to_50_pct"),
            hours_to_restore(10).alias("hours_to_90_pct"),
        )
    )


def find_concurrent_peaks(readings: DataFrame) -> DataFrame:
    """Return peak concurrent customers out per state and day, with its time and county count.

    Accepts raw readings from all states and files. State names are trimmed and uppercased.
    """
    valid_readings = readings.where(
        isnotnull("state") & isnotnull("fips_code") & isnotnull("run_start_time")
    )
    return (
        clean_readings(valid_readings)
        .groupBy(
            upper(trim("state")).alias("state"),
            slot_number("run_start_time").alias("slot"),
            "fips_code",
        )
        .agg(greatest(F.max("customers_out"), lit(0)).alias("level"))
        .groupBy("state", "slot")
        .agg(
            F.sum("level").alias("level"),
            count_if(col("level") > 0).alias("counties_out"),
        )
        .groupBy("state", to_date(slot_start(col("slot"))).alias("date"))
        .agg(_earliest_peak("counties_out"))
        .select("state", "date", *_peak_columns(), "peak.counties_out")
    )
