"""Queries that parse storm reports, map them to counties and aggregate them by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.plans import builds
from gridlapse.plans.datasets import Datasets
from gridlapse.reports import hazards, input_audits, output_audits
from gridlapse.runtime import scratch_folder


def storm_events_typed(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return in-state storm reports with parsed start times, damage amounts and casualty counts."""
    return Datasets.from_tables(spark, data_dir, study).storm_reports.select(
        "event_id",
        "source_file",
        "begin_time",
        "event_type",
        "magnitude",
        "damage_property",
        "damage_crops",
        "total_damage",
        "injuries",
        "deaths",
    )


def storm_events_located(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Categorize each report and map it to its county, or to every county in its forecast zone."""
    return Datasets.from_tables(spark, data_dir, study).located_storms


def storm_county_daily(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build and write the county-day table of storm category flags, damage and casualties."""
    data = Datasets.from_tables(spark, data_dir, study)
    return builds.build_storms(data, scratch_folder(spark, "storms")).table


def storm_damage_apportioned(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Apportion damage and casualties by county, year and category, counting each event once."""
    return hazards.apportioned_damage(
        Datasets.from_tables(spark, data_dir, study).located_storms
    )


def storm_category_coverage(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the county-days affected by each storm category."""
    return output_audits.category_coverage(
        Datasets.from_tables(spark, data_dir, study).storm_days
    )


def storm_fanout_audit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Audit row fan-out and unmatched reports in the zone-to-county join."""
    data = Datasets.from_tables(spark, data_dir, study)
    return input_audits.storm_fanout(data.storm_reports, data.zones)


def crosswalk_cardinality(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the pairs, zones and counties in the state's zone-to-county crosswalk."""
    return input_audits.crosswalk_size(
        Datasets.from_tables(spark, data_dir, study).zones
    )
