"""Incremental table updates that handle late, duplicate and out-of-order deliveries.

A merge reads and rewrites only the partitions affected by its delivery. The delivery is recorded
atomically with its rows, so it is safe to retry after any interruption.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, to_date, unix_date

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.functions.codes import lookup
from gridlapse.functions.times import in_years, parse_compact_date
from gridlapse.operators import outages, stations, storms, weather
from gridlapse.operators.features import COUNTY_DAY_KEYS
from gridlapse.plans.datasets import Datasets
from gridlapse.runtime import materialize
from gridlapse.sources.store import Delivery, StoredTable

# Fallback partition for rows with a null date or that belong to no regular partition.
SPARE_PERIOD = -1_000_000


@dataclass(frozen=True)
class Filing:
    """Days per partition for a table and its log of partial results, fixed at table creation.

    Merge cost scales with the partitions a delivery affects, and each partition is a directory, so
    a partition should span roughly the same time range as a delivery.
    """

    table_days: int
    log_days: int

    def __post_init__(self) -> None:
        if min(self.table_days, self.log_days) < 1:
            raise ValueError("a period must be at least one day long")


YEARLY = Filing(table_days=365, log_days=365)
WEEKLY = Filing(table_days=28, log_days=7)


def period_of(time_col: Column, days: int) -> Column:
    """Return the partition index for `time_col`, where each partition spans `days` days."""
    return coalesce(floor(unix_date(to_date(time_col)) / days), lit(SPARE_PERIOD))


def open_partitioned_table(
    spark: SparkSession, path: str, time_col: Column, days: int
) -> StoredTable:
    """Open a table partitioned by `time_col` into periods of `days` days."""
    return StoredTable(spark, path, period_of(time_col, days), days)


def upsert(
    table: StoredTable, updates: DataFrame, keys: Sequence[str], delivery: Delivery
) -> None:
    """Upsert `updates` into `table` on `keys`, which must determine each row's partition."""
    if not table.exists():
        table.append(updates, delivery)
    elif not table.contains(delivery):
        updates = materialize(updates)
        partitions = table.periods_of(updates)
        unchanged = (
            table.read(partitions)
            .join(updates, list(keys), "left_anti")
            .select(*updates.columns)
        )
        table.replace_periods(unchanged.unionByName(updates), partitions, delivery)


def merge_by_year(
    merge_fn: Callable[[DataFrame, Delivery], None], df: DataFrame, years: range
) -> None:
    """Merge each yearly file in `df` as its own delivery, so overlapping runs apply it once."""
    year_col = col("file_year")
    file_years = (
        df.where(in_years(year_col, years)).select(year_col).distinct().collect()
    )
    for (file_year,) in sorted(file_years):
        merge_fn(df.where(year_col == file_year), Delivery(str(file_year)))


class DailyOutages:
    """The daily rollup, with the first and last yearly file that contributed to each row."""

    def __init__(self, spark: SparkSession, path: str, study: Study = DEFAULT_STUDY):
        self.table = StoredTable(spark, path, F.year("date"))
        self.study = study

    def merge(self, readings: DataFrame, delivery: Delivery) -> None:
        """Merge raw readings, keeping the maximum peak and accumulating sums and counts."""
        if self.table.contains(delivery):
            return

        def combine_rollups(
            rollups: DataFrame, first_col: str, last_col: str
        ) -> DataFrame:
            year_aggs = F.min(first_col).alias("first_file_year"), F.max(
                last_col
            ).alias("last_file_year")
            return outages.merge_rollups(rollups, outages.DAILY_KEY, *year_aggs)

        valid_readings = outages.filter_valid_readings(
            readings, [self.study.state], self.study.years
        )
        file_rollups = outages.daily_rollup(
            valid_readings, [*outages.DAILY_KEY, "file_year"]
        )
        merged = combine_rollups(file_rollups, "file_year", "file_year")
        partitions = []
        if self.table.exists():
            merged = materialize(merged)
            partitions = self.table.periods_of(merged)
            rollups = self.table.read(partitions).unionByName(merged)
            merged = combine_rollups(rollups, "first_file_year", "last_file_year")
        self.table.replace_periods(merged, partitions, delivery)


class CountyWeather:
    """Daily county weather, updated incrementally using a fixed station map.

    A stored mean cannot be updated directly because a late row may replace a station's value. Each
    delivery's station-days are therefore logged, and affected county-days recomputed from the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        station_map: DataFrame,
        study: Study = DEFAULT_STUDY,
        filing: Filing = YEARLY,
    ):
        self.table = open_partitioned_table(spark, path, col("date"), filing.table_days)
        parsed_date = parse_compact_date(col("date"))
        self.station_days = open_partitioned_table(
            spark, f"{path}/station_days", parsed_date, filing.log_days
        )
        self.set_aside = StoredTable(spark, f"{path}/set_aside")
        self.station_map = station_map
        self.study = study

    def merge(self, observations: DataFrame, delivery: Delivery) -> None:
        """Merge raw observations, recording counts of those with malformed dates in `set_aside`."""
        if self.table.contains(delivery):
            return
        years = self.study.years
        elements = self.study.elements
        station_days = weather.station_days(
            observations, self.station_map, years, elements
        )
        log_entry = self.station_days.log(station_days)
        self.set_aside.append(weather.count_malformed_dates(log_entry.rows), delivery)
        affected_keys = log_entry.rows.select(*COUNTY_DAY_KEYS).distinct()
        partials = self.station_days.read(log_entry.periods).join(
            affected_keys, COUNTY_DAY_KEYS, "left_semi"
        )
        updates = weather.aggregate_county_weather(
            weather.merge_station_days(partials, elements), elements
        )
        upsert(
            self.table, weather.filter_valid_dates(updates), COUNTY_DAY_KEYS, delivery
        )


class CurrentStormEvents:
    """Deduplicated storm events from each year's latest revision file."""

    _KEY = ["file_year", "event_id"]

    def __init__(self, spark: SparkSession, path: str, study: Study = DEFAULT_STUDY):
        self.table = StoredTable(spark, path, col("file_year"))
        self.sightings = StoredTable(spark, f"{path}/sightings", col("file_year"))
        self.study = study

    @staticmethod
    def _newest_files(events: DataFrame) -> dict[int, str]:
        return dict(events.groupBy("file_year").agg(F.max("source_file")).collect())

    def merge(self, events: DataFrame) -> None:
        """Merge complete files, overwriting a year only if the incoming file name sorts later.

        `sightings` tracks the file each event first appeared in, even if a revision removes it.
        """
        incoming = storms.filter_reports_by_file_year(events, self.study.years)
        stored_files = (
            self._newest_files(self.table.read()) if self.table.exists() else {}
        )
        incoming_files = self._newest_files(incoming)
        newer_files = {
            year: name
            for year, name in incoming_files.items()
            if name > stored_files.get(year, "")
        }
        if self.table.exists() and not newer_files:
            return
        file_col = col("source_file")
        newer_events = incoming.where(
            file_col > coalesce(lookup(col("file_year"), stored_files), lit(""))
        )
        self.sightings.log(newer_events.select(*self._KEY, file_col).distinct())
        first_file = F.min(file_col).alias("first_source_file")
        first_seen = (
            self.sightings.read(newer_files).groupBy(*self._KEY).agg(first_file)
        )
        current = incoming.where(file_col.isin(*newer_files.values())).dropDuplicates(
            self._KEY
        )
        # Sort-merge join: both sides scale with the event count and are already partitioned by key.
        self.table.replace_periods(
            current.join(first_seen.hint("merge"), self._KEY), newer_files
        )


class StationMap:
    """An append-only station-to-county map."""

    def __init__(self, datasets: Datasets, path: str):
        self.table = StoredTable(datasets.spark, path)
        self.data = datasets

    def merge(self, observations: DataFrame, delivery: Delivery) -> None:
        """Map newly active listed stations to counties, recording the delivery in `added_by`."""
        if self.table.contains(delivery):
            return
        candidates = self.data.listed_stations
        if self.table.exists():
            candidates = candidates.join(self.table.read(), "station_id", "left_anti")
        new_stations = materialize(
            stations.filter_active_stations(
                candidates, observations, self.data.study.years
            )
        )
        mapped_stations = self.data.place(new_stations).withColumn(
            "added_by", lit(delivery.name)
        )
        self.table.append(mapped_stations, delivery)
