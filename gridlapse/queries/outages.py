"""Outage queries, including daily rollups, episodes and regional events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlapse.config import DEFAULT_STUDY, TEXAS_AND_NEIGHBORS, Study
from gridlapse.operators import coupling, episodes, history, regions
from gridlapse.plans import builds
from gridlapse.plans.datasets import Datasets
from gridlapse.reports import calendar, sketches
from gridlapse.runtime import scratch_folder, materialize_as_parquet
from gridlapse.sources.inputs import read_table


def outage_daily_rollup(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute max and total customers out and outage duration for each county-day with readings."""
    return Datasets.from_tables(spark, data_dir, study).outage_rollup


def outage_daily_panel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build and write the dense county-day panel with customer, coverage and calendar columns."""
    data = Datasets.from_tables(spark, data_dir, study)
    return builds.build_outage_panel(data, scratch_folder(spark, "panel")).table


def multi_state_outage_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense panel for Texas and its four neighboring states, 2014 through 2024."""
    data = Datasets.from_tables(spark, data_dir, Study(years=range(2014, 2025)))
    return data.multi_state_panel(TEXAS_AND_NEIGHBORS)


def outage_panel_csv_export(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Export the panel as sorted CSV and read it back with its original schema."""
    panel = Datasets.from_tables(spark, data_dir, study).outage_panel
    return builds.export_csv(panel, scratch_folder(spark, "export"))


def outage_daily_deduplicated(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute daily outage hours and customer-hours from deduplicated readings.

    Deduplication prevents redelivered and corrected readings from inflating the totals.
    """
    readings = Datasets.from_tables(spark, data_dir, study).readings
    return episodes.aggregate_deduplicated_days(episodes.compute_slot_levels(readings))


def outage_episodes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Sessionize readings into outage episodes, which can span midnight unlike the daily rows."""
    readings = Datasets.from_tables(spark, data_dir, study).readings
    return episodes.find_episodes(episodes.compute_slot_levels(readings))


def outage_restoration_times(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the hours from each episode's peak until 50% and 90% of customers are restored."""
    readings = Datasets.from_tables(spark, data_dir, study).readings
    return episodes.compute_restoration_times(
        materialize_as_parquet(episodes.compute_slot_levels(readings), "levels")
    )


def county_outage_coupling(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute pairwise outage overlap and correlation between counties.

    Counties with concurrent outages cannot share repair crews.
    """
    readings = Datasets.from_tables(spark, data_dir, study).readings
    return coupling.compute_county_correlations(
        episodes.compute_slot_levels(readings), study.years
    )


def coverage_scaled_outages(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Scale yearly customer-hours by feed coverage so that years are comparable."""
    data = Datasets.from_tables(spark, data_dir, study)
    coverage = data.checked_coverage([study.state])
    return calendar.coverage_scaled_hours(data.readings, coverage, study.years)


def state_concurrent_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent customers out for each state and day."""
    return episodes.find_concurrent_peaks(
        read_table(spark, data_dir, "outage_readings")
    )


def significant_outage_streaks(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find streaks of consecutive significant outage days for each county."""
    county_days = Datasets.from_tables(spark, data_dir, study).county_days
    return history.significant_streaks(county_days, study.significant_share)


def outage_rolling_trends(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute lagged and rolling outage metrics for each county-day, using prior days only."""
    county_days = Datasets.from_tables(spark, data_dir, study).county_days
    trends = history.with_trends(county_days, study.significant_share)
    return trends.select(
        "fips_code", "date", "max_customers_out", *history.TREND_COLUMNS
    )


def county_reliability_indices(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute outage hours per customer so that counties of different sizes are comparable."""
    return history.reliability_indices(
        Datasets.from_tables(spark, data_dir, study).county_days
    )


def major_event_days(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Identify major event days, which utilities report separately from normal reliability."""
    county_days = Datasets.from_tables(spark, data_dir, study).county_days
    return history.major_event_days(county_days, study.significant_share)


def regional_outage_clusters(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cluster spatially and temporally adjacent significant outage days into regional events."""
    data = Datasets.from_tables(spark, data_dir, study)
    streaks = history.significant_streaks(data.county_days, study.significant_share)
    return regions.outage_clusters(streaks, data.neighbors)


def approx_outage_quantiles(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate yearly outage size percentiles, per reading and per daily peak, in a single scan."""
    return sketches.outage_quantiles(
        Datasets.from_tables(spark, data_dir, study).readings
    )
