"""Data quality audits for source data and processed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.plans import builds
from gridlapse.plans.datasets import Datasets
from gridlapse.reports import input_audits, output_audits
from gridlapse.sources.inputs import read_table

_FETCHED_YEARS = range(2014, 2023)


def source_file_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected source file is current, pending download or missing upstream."""
    manifest, landed = (
        read_table(spark, data_dir, t) for t in ("file_manifest", "landed_files")
    )
    return builds.check_source_files(manifest, landed, _FETCHED_YEARS).table


def ingest_funnel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count rows read and kept per source and yearly file to detect missing or low-volume years."""
    datasets = Datasets.from_tables(spark, data_dir, study)
    fact_tables = [
        datasets.source(name)
        for name in ("outage_readings", "weather_obs", "storm_events")
    ]
    return input_audits.ingest_funnel(
        *fact_tables, datasets.listed_station_map, datasets.study
    )


def reading_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, invalid counts, duplicates and late rows in each yearly readings file."""
    return input_audits.count_reading_quality_issues(
        read_table(spark, data_dir, "outage_readings")
    )


def feed_silences(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find feed gaps: date ranges with no readings in the state, which the panel zero-fills."""
    readings = Datasets.from_tables(spark, data_dir, study).readings
    return input_audits.find_feed_gaps(readings, study.years)


def coverage_year_audit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report coverage availability and values for each study year."""
    datasets = Datasets.from_tables(spark, data_dir, study)
    return input_audits.coverage_years(datasets.coverage, datasets.study.years)


def customer_match_rate(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the match rate of the join between the outage panel and customer counts."""
    return output_audits.customer_match(
        Datasets.from_tables(spark, data_dir, study).outage_panel
    )


def county_source_gaps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report which sources cover each county, to find gaps and conflicting names before joining."""
    datasets = Datasets.from_tables(spark, data_dir, study)
    rollup, weather, storm_days = datasets.together(
        "state_rollup", "weather", "storm_days"
    )
    return output_audits.source_gaps(
        rollup, datasets.station_map, weather, storm_days, datasets.customers
    )


def output_column_profile(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the data type and value count of every column in the four processed tables."""
    datasets = Datasets.from_tables(spark, data_dir, study)
    return output_audits.column_profile(builds.processed_tables(datasets))


def processed_table_summary(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize each processed table's shape, counties and date range without writing it."""
    datasets = Datasets.from_tables(spark, data_dir, study)
    return output_audits.table_summary(builds.processed_tables(datasets))
