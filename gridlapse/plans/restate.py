"""Restate county weather after station map corrections without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    year,
)

from gridlapse.operators import weather
from gridlapse.operators.features import COUNTY_DAY_KEYS
from gridlapse.plans.builds import JobResult, log_reports
from gridlapse.plans.datasets import Datasets
from gridlapse.reports.output_audits import mapping_size
from gridlapse.runtime import materialize, materialize_as_parquet
from gridlapse.sources.store import Delivery, StoredTable

_MAP = "station_map"


class RestatedWeather:
    """Daily county weather, stored with the station map used to build it.

    `restated` flags rows whose contributing stations were changed by a correction. Observations
    are assumed to be unchanged across map revisions.
    """

    def __init__(self, datasets: Datasets, path: str):
        self.data = datasets
        self.table = StoredTable(datasets.spark, path, year("date"))
        self.maps = StoredTable(datasets.spark, f"{path}/maps", col("revision"))

    def apply(self, station_map: DataFrame) -> JobResult:
        """Build the table from the initial map, or restate it from a corrected one.

        The map revision is committed atomically with the row changes, so an interrupted or
        repeated correction is safe.
        """
        last_revision = self.table.last_number(_MAP)
        incoming_map = station_map.select(
            "station_id", "fips_code", lit(last_revision + 1).alias("revision")
        )
        self.maps.replace_periods(incoming_map, [last_revision + 1])
        new_map = self.maps.read([last_revision + 1])
        delivery = Delivery(_MAP, last_revision + 1)
        if last_revision < 0:
            county_weather = weather.filter_valid_dates(
                self.data.averaged_weather(new_map)
            )
            self.table.replace(
                county_weather.withColumn("restated", lit(False)), delivery
            )
        else:
            self._restate(self.maps.read([last_revision]), new_map, delivery)
        return JobResult(
            self.table.read(), log_reports(station_map=mapping_size(new_map))
        )

    def _restate(
        self, old_map: DataFrame, new_map: DataFrame, delivery: Delivery
    ) -> None:
        """Recompute the county-days affected by remapped, added or removed stations."""
        old_fips = col("before")
        new_fips = col("after")
        is_changed = ~old_fips.eqNullSafe(new_fips)
        old_and_new_fips = explode(array_compact(array(old_fips, new_fips))).alias(
            "fips_code"
        )
        joined_maps = materialize(
            old_map.select("station_id", col("fips_code").alias("before")).join(
                new_map.select("station_id", col("fips_code").alias("after")),
                "station_id",
                "full",
            )
        )
        affected_counties = (
            joined_maps.where(is_changed).select(old_and_new_fips).distinct()
        )
        if affected_counties.isEmpty():
            return
        affected_stations = joined_maps.withColumn(
            "fips_code", coalesce(new_fips, old_fips)
        )
        affected_stations = affected_stations.join(
            affected_counties, "fips_code", "left_semi"
        )
        station_days = weather.filter_valid_dates(
            self.data.observed_days(affected_stations)
        )
        station_days = materialize_as_parquet(
            station_days.join(joined_maps, "station_id"), "restated-days"
        )

        affected_keys = (
            station_days.where(is_changed).select(old_and_new_fips, "date").distinct()
        )
        mapped_days = station_days.where(new_fips.isNotNull()).join(
            affected_keys, COUNTY_DAY_KEYS, "left_semi"
        )
        updates = weather.aggregate_county_weather(
            mapped_days, self.data.study.elements
        )
        partitions = self.table.periods_of(affected_keys)
        unchanged = self.table.read(partitions).join(
            affected_keys, COUNTY_DAY_KEYS, "left_anti"
        )
        merged = unchanged.unionByName(updates.withColumn("restated", lit(True)))
        self.table.replace_periods(merged, partitions, delivery)
