"""Lazy definitions of the tables derived from the inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridlapse.config import DEFAULT_STUDY, State, Study
from gridlapse.operators import (
    intake,
    outages,
    panel,
    regions,
    stations,
    storms,
    weather,
)
from gridlapse.operators.features import join_county_days
from gridlapse.runtime import map_concurrently, materialize
from gridlapse.sources.inputs import Inputs, TableFolder


class Datasets:
    """Derived tables for one study, each planned on first access and then reused.

    Tables that are much smaller than their source and used more than once are materialized, so a
    large input is scanned once regardless of how many tables depend on it.

    `primary_map` supplies externally geocoded stations and is used instead of the county polygons.
    `stored_map` is a precomputed station map; when given, the weather tables do not need the
    station catalog, polygons or centroids.
    """

    def __init__(
        self,
        inputs: Inputs,
        study: Study = DEFAULT_STUDY,
        primary_map: DataFrame | None = None,
        stored_map: DataFrame | None = None,
    ):
        self.inputs = inputs
        self.study = study
        self.primary_map = primary_map
        self.stored_map = stored_map
        self.spark = inputs.spark
        self._sources: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
    ) -> Datasets:
        """Create the study's datasets from a directory of Parquet inputs."""
        return cls(TableFolder(spark, data_dir), study)

    def source(self, table_name: str) -> DataFrame:
        """Return an input table without transformations."""
        if table_name not in self._sources:
            self._sources[table_name] = self.inputs.read(table_name, self.study.years)
        return self._sources[table_name]

    def fates(self, table_name: str) -> DataFrame:
        """Read a table's yearly raw files and label each record with its ingest status (`fate`)."""
        records = self.inputs.records(table_name, self.study.years)
        match table_name:
            case "outage_readings":
                return intake.classify_outage_records(records, self.study)
            case "weather_obs":
                return intake.classify_weather_records(
                    records, self.study, self.weather_map
                )
            case _:
                return intake.classify_storm_records(records, self.study)

    @cached_property
    def readings(self) -> DataFrame:
        """The state's cleaned outage readings."""
        study = self.study
        return outages.filter_valid_readings(
            self.source("outage_readings"), [study.state], study.years
        )

    @cached_property
    def outage_rollup(self) -> DataFrame:
        """Outage readings aggregated by county and day."""
        return outages.daily_rollup(self.readings)

    @cached_property
    def customers(self) -> DataFrame:
        """Customer counts per county FIPS code."""
        return panel.customer_counts(self.source("county_customers"))

    @cached_property
    def coverage(self) -> DataFrame:
        """The state's feed coverage per year."""
        return panel.coverage_by_year(
            self.source("coverage_history"), [self.study.state]
        )

    def checked_coverage(self, states: Sequence[State]) -> DataFrame:
        """Materialize the states' coverage to fail fast on duplicate rows for a year.

        In a larger plan, the optimizer would prune the check along with any unused join.
        """
        return materialize(
            panel.coverage_by_year(self.source("coverage_history"), states)
        )

    @cached_property
    def state_rollup(self) -> DataFrame:
        """Materialized `outage_rollup` with the `state` column that the panels require."""
        return materialize(self.outage_rollup).withColumn(
            "state", lit(self.study.state.name)
        )

    def _panel(self, rollup: DataFrame, coverage: DataFrame) -> DataFrame:
        years = self.study.years
        growth_factors = self.study.growth_factors
        return panel.build_panel(
            rollup, self.customers, coverage, years, growth_factors
        )

    @cached_property
    def outage_panel(self) -> DataFrame:
        """The dense panel, with separate rows for each spelling of a county name."""
        return self._panel(self.state_rollup, self.coverage).drop("state")

    @cached_property
    def sparse_panel(self) -> DataFrame:
        """The rows of `outage_panel` that have readings, sufficient for outage-day reports."""
        study_args = self.study.years, self.study.growth_factors
        df = panel.build_sparse_panel(
            self.state_rollup, self.customers, self.coverage, *study_args
        )
        return df.drop("state")

    @cached_property
    def county_days(self) -> DataFrame:
        """The dense panel with one row per FIPS code and day, without county names."""
        return self._panel(self.state_rollup.drop("county"), self.coverage).drop(
            "state"
        )

    def multi_state_panel(self, states: Sequence[State]) -> DataFrame:
        """Build a dense panel for several states in one scan, with a `state` column."""
        coverage = self.checked_coverage(states)
        readings = outages.filter_valid_readings(
            self.source("outage_readings"), states, self.study.years
        )
        rollup = materialize(
            outages.daily_rollup(readings, ["state", *outages.DAILY_KEY])
        )
        return self._panel(rollup, coverage)

    @cached_property
    def panel_counties(self) -> DataFrame:
        """The distinct county FIPS codes in the panel."""
        return self.state_rollup.select("fips_code").distinct()

    @cached_property
    def neighbors(self) -> DataFrame:
        """Pairs of panel counties with nearby centroids."""
        return regions.county_neighbors(
            self.source("county_centroids"), self.panel_counties
        )

    @cached_property
    def listed_stations(self) -> DataFrame:
        """The station catalog filtered to the study's state."""
        return stations.listed_stations(
            self.source("station_catalog"), self.study.state
        )

    @cached_property
    def active_stations(self) -> DataFrame:
        """The listed stations with observations in the study years."""
        observations = self.source("weather_obs")
        years = self.study.years
        return materialize(
            stations.filter_active_stations(self.listed_stations, observations, years)
        )

    def _geocode(self, stations_df: DataFrame) -> DataFrame:
        if self.primary_map is not None:
            return stations.apply_external_mapping(stations_df, self.primary_map)
        return stations.geocode(stations_df, self.source("county_polygons"))

    @cached_property
    def geocoded_stations(self) -> DataFrame:
        """All active stations with their containing county, if any."""
        return self._geocode(self.active_stations)

    @cached_property
    def boundary_map(self) -> DataFrame:
        """The station-to-county map for active stations within a county boundary."""
        return stations.boundary_mapping(self.geocoded_stations)

    @cached_property
    def centroid_map(self) -> DataFrame:
        """All active stations mapped to the nearest county centroid in the state."""
        centroids = self.source("county_centroids")
        return stations.centroid_mapping(
            self.active_stations, centroids, self.study.state
        )

    def place(self, stations_df: DataFrame) -> DataFrame:
        """Map the given stations to counties."""
        centroids = self.source("county_centroids")
        return stations.map_stations_to_counties(
            self._geocode(stations_df), centroids, self.study.state
        )

    @cached_property
    def listed_station_map(self) -> DataFrame:
        """The station-to-county map for all listed stations.

        Any station with an observation is active, so joining observations to this map is equivalent
        to joining them to `station_map` and avoids an extra archive scan to find active stations.
        """
        return materialize(self.place(self.listed_stations))

    @cached_property
    def station_map(self) -> DataFrame:
        """The station-to-county map for active stations."""
        observations = self.source("weather_obs")
        return stations.filter_active_stations(
            self.listed_station_map, observations, self.study.years
        )

    @cached_property
    def weather_map(self) -> DataFrame:
        """The map joined to observations: `stored_map` if given, else `listed_station_map`."""
        if self.stored_map is None:
            return self.listed_station_map
        return materialize(stations.deduplicate_station_mapping(self.stored_map))

    def with_stored_map(self, station_map: DataFrame) -> Datasets:
        """Return a copy that uses `station_map` to assign weather observations to counties."""
        return Datasets(self.inputs, self.study, self.primary_map, station_map)

    def observed_days(self, station_map: DataFrame) -> DataFrame:
        """Aggregate observations by station and day using `station_map`, leaving dates unparsed."""
        years = self.study.years
        elements = self.study.elements
        observations = self.inputs.read(
            "weather_obs", years, weather.is_valid_observation(elements)
        )
        return weather.station_days(observations, station_map, years, elements)

    def averaged_weather(self, station_map: DataFrame) -> DataFrame:
        """Aggregate weather by county and day using `station_map`, leaving dates unparsed.

        Validating dates after aggregation parses each date once per county instead of once per
        observation, and produces both the valid and the quarantined rows from a single scan.
        """
        station_days = self.observed_days(station_map)
        obs_count = F.sum("observations")
        return materialize(
            weather.aggregate_county_weather(
                station_days, self.study.elements, obs_count.alias("observations")
            )
        )

    @cached_property
    def _mapped_weather(self) -> DataFrame:
        return self.averaged_weather(self.weather_map)

    @cached_property
    def weather(self) -> DataFrame:
        """Daily county weather."""
        return weather.filter_valid_dates(self._mapped_weather)

    @cached_property
    def weather_set_aside(self) -> DataFrame:
        """Counts of malformed-date observations excluded from `weather`, by county and raw date."""
        return weather.count_malformed_dates(self._mapped_weather)

    @cached_property
    def zones(self) -> DataFrame:
        """The state's forecast zones and their counties."""
        return storms.zone_counties(self.source("zone_crosswalk"), self.study.state)

    @cached_property
    def storm_reports(self) -> DataFrame:
        """The state's storm reports with typed fields."""
        return storms.parse_reports(
            self.source("storm_events"), self.study.state, self.study.years
        )

    @cached_property
    def located_storms(self) -> DataFrame:
        """One row per storm report and county."""
        return storms.map_reports_to_counties(self.storm_reports, self.zones)

    @cached_property
    def storm_days(self) -> DataFrame:
        """Daily county storm flags and totals."""
        return materialize(storms.aggregate_county_storms(self.located_storms))

    def together(self, *table_names: str) -> list[DataFrame]:
        """Compute the named tables concurrently. They should not share upstream computation."""
        return map_concurrently(
            self.spark, lambda name: getattr(self, name), table_names
        )

    @cached_property
    def features(self) -> DataFrame:
        """`outage_panel` joined with weather and storms."""
        return join_county_days(*self.together("outage_panel", "weather", "storm_days"))

    @cached_property
    def model_features(self) -> DataFrame:
        """`county_days` joined with weather and storms, used for model training."""
        return join_county_days(*self.together("county_days", "weather", "storm_days"))
