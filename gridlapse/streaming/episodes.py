"""Incremental outage episode detection from a stream of readings.

Readings can arrive arbitrarily late, so no slot can ever be evicted. Slot levels are therefore
logged in a table rather than held as streaming state, and each micro-batch recomputes only the
episodes on the affected county-days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, sequence, to_date, when

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.functions.times import slot_start
from gridlapse.operators import outages
from gridlapse.operators.episodes import find_episodes, compute_slot_levels
from gridlapse.operators.features import COUNTY_DAY_KEYS
from gridlapse.plans.incremental import (
    SPARE_PERIOD,
    WEEKLY,
    Filing,
    open_partitioned_table,
    period_of,
)
from gridlapse.runtime import materialize
from gridlapse.sources.store import Delivery, StoredTable
from gridlapse.streaming.runner import StreamingTable

_KEY = ["fips_code", "start_time"]


def _day_of_slot(offset: int = 0) -> Column:
    return to_date(slot_start(col("slot") + offset))


def _explode_by_day(episodes: DataFrame) -> DataFrame:
    days = sequence(to_date("start_time"), to_date("end_time"))
    return episodes.withColumn("date", explode(days))


def _filter_overlapping_episodes(
    episodes: DataFrame, county_days: DataFrame
) -> DataFrame:
    overlapping = _explode_by_day(episodes).join(
        county_days, COUNTY_DAY_KEYS, "left_semi"
    )
    return overlapping.select(*episodes.columns).distinct()


class Episodes:
    """The episodes table and the log of slot levels used to recompute it.

    Episodes are partitioned by start period. The few that extend beyond the next period go to an
    overflow partition, so reading all episodes for a given day requires only three partitions.
    """

    def __init__(self, spark: SparkSession, path: str, filing: Filing = WEEKLY):
        start_period = period_of(col("start_time"), filing.table_days)
        end_period = period_of(col("end_time"), filing.table_days)
        period = when(end_period <= start_period + 1, start_period).otherwise(
            SPARE_PERIOD
        )
        self.table = StoredTable(spark, path, period, filing.table_days)
        self.levels = open_partitioned_table(
            spark, f"{path}/levels", col("date"), filing.log_days
        )

    def _stored_on(self, county_days: DataFrame) -> DataFrame:
        day_periods = county_days.select(
            period_of(col("date"), self.table.period_days)
        ).distinct()
        periods = {
            period - lookback
            for (period,) in day_periods.collect()
            for lookback in (0, 1)
        }
        return _filter_overlapping_episodes(
            self.table.read({*periods, SPARE_PERIOD}), county_days
        )

    def merge(self, valid_readings: DataFrame, delivery: Delivery) -> None:
        """Merge valid readings, which may start, extend or combine episodes, or raise their levels."""
        if self.table.contains(delivery):
            return
        new_levels = self.levels.log(
            compute_slot_levels(valid_readings).withColumn("date", _day_of_slot())
        ).rows
        if not self.table.exists():
            self.table.append(find_episodes(new_levels), delivery)
            return

        # A new slot affects only the episodes that contain it or one of its two adjacent slots.
        adjacent_slot_days = explode(array(_day_of_slot(-1), _day_of_slot(1)))
        affected_days = materialize(
            new_levels.select("fips_code", adjacent_slot_days.alias("date")).distinct()
        )
        stale_episodes = materialize(self._stored_on(affected_days))

        # Recompute those episodes in full. Other episodes that extend into the required days would
        # be truncated, so keep only the ones that overlap an affected day.
        required_days = affected_days.unionByName(
            _explode_by_day(stale_episodes).select(*COUNTY_DAY_KEYS)
        )
        levels = (
            self.levels.read(self.levels.periods_of(required_days))
            .join(required_days, COUNTY_DAY_KEYS, "left_semi")
            .groupBy("fips_code", "slot")
            .agg(F.max("level").alias("level"))
        )
        recomputed_episodes = materialize(
            _filter_overlapping_episodes(find_episodes(levels), affected_days)
        )

        periods = self.table.periods_of(recomputed_episodes.unionByName(stale_episodes))
        unchanged_episodes = self.table.read(periods).join(
            stale_episodes, _KEY, "left_anti"
        )
        self.table.replace_periods(
            unchanged_episodes.unionByName(recomputed_episodes), periods, delivery
        )


def live_episodes(
    readings: DataFrame,
    path: str,
    study: Study = DEFAULT_STUDY,
    filing: Filing = WEEKLY,
) -> StreamingTable:
    """Build a streaming table of outage episodes, including ongoing ones, from raw readings."""
    episodes = Episodes(readings.sparkSession, path, filing)
    valid_readings = outages.filter_valid_readings(readings, [study.state], study.years)
    input_stream = valid_readings.select("fips_code", "run_start_time", "customers_out")
    return StreamingTable(episodes.table, input_stream, episodes.merge)
