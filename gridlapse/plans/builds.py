"""Batch jobs. Build jobs overwrite their output tables; both build and check jobs log reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, year

from gridlapse.config import State
from gridlapse.operators import intake, stations, weather
from gridlapse.plans.datasets import Datasets
from gridlapse.reports import input_audits, outage_days, output_audits
from gridlapse.runtime import map_concurrently, materialize, materialize_as_parquet
from gridlapse.sources.export import publish_csv, read_export
from gridlapse.sources.file_names import expected_outage_files
from gridlapse.sources.inputs import RawFolder
from gridlapse.sources.store import Delivery, StoredTable

log = logging.getLogger(__name__)

OUTAGE_PANEL = "outage_daily_panel"
STATION_MAP = "station_county_map"
COUNTY_WEATHER = "weather_county_daily"
COUNTY_STORMS = "storm_county_daily"

_PREVIEW_ROWS = 15
_EXPORT_ORDER = ("fips_code", "date", "county", "station_id")


class JobResult(NamedTuple):
    """A job's output table and the summary reports it logged."""

    table: DataFrame
    reports: dict[str, list[Row]]


def write_table(
    df: DataFrame, output: str, name: str, run: Delivery | None = None
) -> DataFrame:
    """Overwrite the table `name` in the output directory with `df` and read it back.

    County-day tables are partitioned by year so that readers can prune other years.
    """
    partition_expr = year("date") if {"fips_code", "date"} <= set(df.columns) else None
    table = StoredTable(df.sparkSession, f"{output}/{name}", partition_expr)
    table.replace(df, run)
    return table.read()


def write_tables(output: str, **tables: DataFrame) -> list[DataFrame]:
    """Write several independent tables concurrently with `write_table`."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, lambda name: write_table(tables[name], output, name), tables
    )


def log_reports(**reports: DataFrame) -> dict[str, list[Row]]:
    """Collect and log the reports, each of which has a small fixed number of rows."""
    spark = next(iter(reports.values())).sparkSession
    results = map_concurrently(
        spark, lambda title: (title, reports[title].collect()), reports
    )
    for title, rows in results:
        for row in rows:
            log.info(
                "%s: %s", title, ", ".join(f"{k}={v}" for k, v in row.asDict().items())
            )
    return dict(results)


def _build_job_result(table: DataFrame, **reports: DataFrame) -> JobResult:
    return JobResult(table, log_reports(**reports))


def _file_report(data: Datasets, table: str) -> dict[str, DataFrame]:
    """Report counts of read, retained and malformed records per yearly file (raw inputs only)."""
    if not isinstance(data.inputs, RawFolder):
        return {}
    return {
        "files": intake.summarize_ingest_counts(
            data.fates(table), intake.SOURCES[table], data.study.years
        )
    }


def processed_tables(data: Datasets) -> dict[str, DataFrame]:
    """Return the four processed tables, keyed by name, without writing them."""
    panel, county_weather, storm_days = data.together(
        "outage_panel", "weather", "storm_days"
    )
    return {
        OUTAGE_PANEL: panel,
        STATION_MAP: data.station_map,
        COUNTY_WEATHER: county_weather,
        COUNTY_STORMS: storm_days,
    }


def _count_malformed_observations(malformed: DataFrame) -> DataFrame:
    return malformed.agg(coalesce(F.sum("observations"), lit(0)).alias("observations"))


def check_source_files(
    manifest: DataFrame, landed_files: DataFrame, years: range
) -> JobResult:
    """Return each expected outage file's status and report those missing upstream or pending."""
    files = input_audits.file_status(
        manifest, landed_files, expected_outage_files(years)
    )
    status = col("status")
    return _build_job_result(
        files,
        missing_upstream=files.where(status == "missing_upstream").select("name"),
        to_fetch=files.where(status == "pending").select("name").distinct(),
    )


def build_outage_panel(
    data: Datasets, output: str, run: Delivery | None = None
) -> JobResult:
    """Write the dense outage panel. Fails fast on ambiguous coverage, before the expensive scan."""
    coverage = log_reports(
        coverage=input_audits.coverage_years(data.coverage, data.study.years)
    )
    panel = write_table(data.outage_panel, output, OUTAGE_PANEL, run)
    reports = log_reports(
        summary=outage_days.panel_totals(panel, data.study.significant_share),
        customer_match=output_audits.customer_match(panel),
        first_rows=panel.orderBy("fips_code", "date", "county").limit(_PREVIEW_ROWS),
        **_file_report(data, "outage_readings"),
    )
    return JobResult(panel, coverage | reports)


def build_multi_state_panel(
    data: Datasets, states: Sequence[State], output: str
) -> JobResult:
    """Write the dense outage panels of several states as one table."""
    panel = write_table(
        data.multi_state_panel(states), output, "multi_state_outage_panel"
    )
    return _build_job_result(
        panel, summary=outage_days.panel_totals(panel, data.study.significant_share)
    )


def build_active_stations(data: Datasets, output: str) -> JobResult:
    """Write the stations that reported in the study years."""
    active = write_table(data.active_stations, output, "active_stations")
    return _build_job_result(
        active, summary=active.agg(count("*").alias("active_stations"))
    )


def build_boundary_map(data: Datasets, output: str) -> JobResult:
    """Write boundary-matched and unresolved stations to separate tables; return them combined."""
    geocoded = materialize(data.geocoded_stations)
    _, unresolved = write_tables(
        output,
        station_boundary_map=stations.boundary_mapping(geocoded),
        unresolved_stations=geocoded.where(~col("resolved")).select(*stations.STATION),
    )
    return _build_job_result(
        geocoded,
        summary=output_audits.geocode_counts(geocoded),
        first_unresolved=unresolved.orderBy("station_id").limit(_PREVIEW_ROWS),
    )


def build_station_map(
    data: Datasets, output: str, run: Delivery | None = None
) -> JobResult:
    """Write the boundary map, the nearest-centroid map and the final map that merges them."""
    boundary_map, centroid_map = write_tables(
        output,
        station_boundary_map=data.boundary_map,
        station_centroid_map=data.centroid_map,
    )
    station_map = write_table(
        stations.merge_mappings(boundary_map, centroid_map), output, STATION_MAP, run
    )
    return _build_job_result(
        station_map,
        agreement=output_audits.mapping_agreement(boundary_map, centroid_map),
        provenance=output_audits.mapping_provenance(station_map),
    )


def check_station_days(data: Datasets) -> JobResult:
    """Return one row per station and valid date, and report the count of rejected observations."""
    columns = [
        "station_id",
        "date",
        "fips_code",
        *weather.element_columns(data.study.elements),
    ]
    daily_df = data.observed_days(data.weather_map).select(*columns, "observations")
    daily_df = materialize_as_parquet(daily_df, "station-days")
    malformed_count = _count_malformed_observations(
        weather.count_malformed_dates(daily_df)
    )
    return _build_job_result(
        weather.filter_valid_dates(daily_df), set_aside=malformed_count
    )


def build_weather(
    data: Datasets, output: str, run: Delivery | None = None
) -> JobResult:
    """Write daily county weather and a separate table counting observations with invalid dates."""
    elements = data.study.elements
    county_averages = data.averaged_weather(data.weather_map)
    malformed = write_table(
        weather.count_malformed_dates(county_averages), output, "weather_set_aside"
    )
    table = write_table(
        weather.filter_valid_dates(county_averages), output, COUNTY_WEATHER, run
    )
    return _build_job_result(
        table,
        summary=output_audits.table_summary({COUNTY_WEATHER: table}),
        completeness=output_audits.element_completeness(table, elements),
        set_aside=_count_malformed_observations(malformed),
        station_map=output_audits.mapping_size(data.weather_map),
        **_file_report(data, "weather_obs"),
    )


def build_storms(data: Datasets, output: str, run: Delivery | None = None) -> JobResult:
    """Write daily county storm flags and totals."""
    table = write_table(data.storm_days, output, COUNTY_STORMS, run)
    return _build_job_result(
        table,
        fanout=input_audits.storm_fanout(data.storm_reports, data.zones),
        summary=output_audits.table_summary({COUNTY_STORMS: table}),
        categories=output_audits.category_coverage(table),
        **_file_report(data, "storm_events"),
    )


def build_features(data: Datasets, output: str) -> JobResult:
    """Write the outage panel joined with weather and storm features."""
    return JobResult(write_table(data.features, output, "county_day_features"), {})


def export_csv(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV export at `path` with `table`, sorted by county and date; read it back."""
    sort_cols = [name for name in _EXPORT_ORDER if name in table.columns]
    publish_csv(table, path, sort_cols or table.columns[:1])
    return read_export(table.sparkSession, path, table.schema)
