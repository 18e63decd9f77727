"""Aggregate outages in time windows around each storm without a storm-to-reading range join.

A range join would pair every storm in a county with every nearby reading, which is quadratic on
the storm-heavy days that matter most. Instead, time is split into fixed-size blocks. Each window
consists of the suffix (tail) of one block, any number of full blocks and the prefix (head) of
another. Prefix and suffix aggregates are running maxima, so a sorted pass over a block computes
them for all of its storms at once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from gridlapse.functions.times import MICROS_PER_HOUR, from_micros, to_micros
from gridlapse.operators.storms import get_latest_revisions
from gridlapse.runtime import materialize

STORM_KEY = ["event_id", "fips_code", "begin_time"]
MATCH_HOURS = 6
NO_STORM = "none"

_STORM_START_KEY = ["fips_code", "begin_time"]
_BLOCK_KEY = ["fips_code", "block"]


def _aggregate_storm_windows(
    storms: DataFrame, readings: DataFrame, windows: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Return distinct storms with `<window>_peak`, `<window>_peak_time` and `<window>_first_time`.

    Each window is a half-open interval [start, end) in hours relative to the storm's start. The
    columns aggregate the positive readings in the window and are null if there are none.
    """
    bounds = [hour for window in windows.values() for hour in window]
    block_hours = math.gcd(*bounds)
    block_micros = block_hours * MICROS_PER_HOUR
    time = col("time")
    step = col("step")
    level = col("level")
    block = expr(f"time DIV {block_micros}")

    storms = materialize(storms.select(*STORM_KEY).distinct())
    steps = sequence(lit(min(bounds) // block_hours), lit(max(bounds) // block_hours))
    probes = (
        storms.select(*_STORM_START_KEY)
        .distinct()
        .select(
            "*", to_micros("begin_time").alias("time"), explode(steps).alias("step")
        )
        .withColumn("block", block + step)
    )
    binned_readings = readings.withColumn(
        "time", to_micros("run_start_time")
    ).withColumn("block", block)
    outages = (
        binned_readings.groupBy(*_BLOCK_KEY, "time")
        .agg(F.max("customers_out").alias("level"))
        .where(level > 0)
        .join(probes.select(*_BLOCK_KEY).distinct(), _BLOCK_KEY, "left_semi")
        .withColumn("earliness", -time)
        .withColumn("peak", struct("level", "earliness"))
    )

    # Probe rows sort at the storm's offset within the block, before any reading at that offset.
    sort_keys = [time % block_micros, level.isNotNull()]
    block_spec = Window.partitionBy(*_BLOCK_KEY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    window_specs = {
        "head": block_spec.orderBy(*sort_keys),
        "tail": block_spec.orderBy(*map(desc, sort_keys)),
    }
    probe_maxima = (
        probes.unionByName(outages, allowMissingColumns=True)
        .withColumns(
            {
                f"{metric}_{side}": F.max(metric).over(spec)
                for side, spec in window_specs.items()
                for metric in ("peak", "earliness")
            }
        )
        .where(step.isNotNull())
    )

    def max_in_window(metric: str, window: tuple[int, int]) -> Column:
        first_step, last_step = (hour // block_hours for hour in window)
        tail_max = when(step.between(first_step, last_step - 1), col(f"{metric}_tail"))
        head_max = when(step.between(first_step + 1, last_step), col(f"{metric}_head"))
        return F.max(greatest(tail_max, head_max))

    agg_exprs = []
    for name, window in windows.items():
        peak = max_in_window("peak", window)
        agg_exprs += [
            peak["level"].alias(f"{name}_peak"),
            from_micros(-peak["earliness"]).alias(f"{name}_peak_time"),
            from_micros(-max_in_window("earliness", window)).alias(
                f"{name}_first_time"
            ),
        ]
    return storms.join(
        probe_maxima.groupBy(*_STORM_START_KEY).agg(*agg_exprs), _STORM_START_KEY
    )


def outage_response(
    storms: DataFrame, readings: DataFrame, hours_before: int = 6, hours_after: int = 24
) -> DataFrame:
    """Return peak customers out before and after each storm's start, per county (0 if none)."""
    windows = {"before": (-hours_before, 0), "after": (0, hours_after)}
    return _aggregate_storm_windows(storms, readings, windows).select(
        *STORM_KEY,
        coalesce("before_peak", lit(0)).alias("peak_before"),
        coalesce("after_peak", lit(0)).alias("peak_after"),
        col("after_peak_time").alias("peak_time"),
    )


def outage_matches(
    storms: DataFrame, readings: DataFrame, hours: int = MATCH_HOURS
) -> DataFrame:
    """Return storms followed by a same-county outage within `hours`, with its start and peak."""
    return (
        _aggregate_storm_windows(storms, readings, {"after": (0, hours)})
        .where(isnotnull("after_peak"))
        .select(
            *STORM_KEY,
            col("after_first_time").alias("first_outage_time"),
            col("after_peak").alias("peak_customers_out"),
        )
    )


def attribute_episodes(
    episodes: DataFrame, county_reports: DataFrame, hours_before: int = 24
) -> DataFrame:
    """Attribute each episode to the storm that began nearest its start, to split burden by cause.

    Candidates are storms that began in the same county between `hours_before` hours before the
    episode's start and its peak. Ties are broken by earliest begin time, then lowest event ID.
    Storms are pre-aggregated by county and begin time. Episodes do not overlap, so each aggregated
    row joins only the few episodes whose candidate window covers its day.
    """
    storm_start, episode_start, peak = (
        to_micros(name) for name in ("begin_time", "start_time", "peak_time")
    )
    lookback_start = episode_start - hours_before * MICROS_PER_HOUR
    storms_by_start = (
        get_latest_revisions(county_reports, "begin_time", "category")
        .groupBy(col("fips_code").alias("storm_county"), "begin_time")
        .agg(
            count("*").alias("storms"),
            F.min(struct("event_id", "category")).alias("storm"),
        )
    )
    days = explode(sequence(to_date(from_micros(lookback_start)), to_date("peak_time")))
    same_county_day = expr("fips_code = storm_county AND day = to_date(begin_time)")
    sort_key = struct(
        F.abs(episode_start - storm_start), storm_start.alias("begin"), "storm"
    )
    return (
        episodes.withColumn("day", days)
        .join(
            storms_by_start,
            same_county_day & storm_start.between(lookback_start, peak),
            "left",
        )
        .groupBy("fips_code", "start_time", "customer_hours")
        .agg(
            coalesce(F.sum("storms"), lit(0)).alias("candidate_storms"),
            F.min(when(storm_start.isNotNull(), sort_key)).alias("nearest"),
        )
        .withColumns(
            {
                "event_id": col("nearest.storm.event_id"),
                "category": coalesce("nearest.storm.category", lit(NO_STORM)),
                "lag_hours": (episode_start - col("nearest.begin")) / MICROS_PER_HOUR,
            }
        )
        .drop("nearest")
    )
