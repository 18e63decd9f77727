"""Queries that relate outages to weather and storm events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.operators.episodes import find_episodes, compute_slot_levels
from gridlapse.operators.storm_windows import attribute_episodes, outage_response
from gridlapse.plans import builds
from gridlapse.plans.datasets import Datasets
from gridlapse.reports import hazards
from gridlapse.runtime import scratch_folder


def county_day_features(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build and write the county-day feature table joining outages, weather and storms."""
    data = Datasets.from_tables(spark, data_dir, study)
    return builds.build_features(data, scratch_folder(spark, "features")).table


def storm_category_outage_lift(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each storm category's lift in significant outage rate over storm-free days."""
    data = Datasets.from_tables(spark, data_dir, study)
    return hazards.storm_lift(
        *data.together("county_days", "storm_days"), study.significant_share
    )


def storm_outage_response(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return outage peaks per storm and county for the 6 hours before and 24 hours after onset."""
    data = Datasets.from_tables(spark, data_dir, study)
    return outage_response(data.located_storms, data.readings)


def weather_outage_correlation(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Correlate each weather element with the share of customers out, by season."""
    data = Datasets.from_tables(spark, data_dir, study)
    return hazards.weather_correlation(
        *data.together("county_days", "weather"), study.elements
    )


def outage_rate_by_weather_band(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute outage rates by bin of max temperature, min temperature, precipitation and wind."""
    data = Datasets.from_tables(spark, data_dir, study)
    county_days, weather = data.together("county_days", "weather")
    return hazards.weather_bands(county_days, weather, share=study.significant_share)


def county_weather_sensitivity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Fit a per-county linear regression of outage share on precipitation and wind speed."""
    data = Datasets.from_tables(spark, data_dir, study)
    return hazards.weather_sensitivity(*data.together("county_days", "weather"))


def outage_storm_attribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Attribute each outage episode to at most one storm to avoid double counting."""
    data = Datasets.from_tables(spark, data_dir, study)
    return attribute_episodes(
        find_episodes(compute_slot_levels(data.readings)), data.located_storms
    )


def temperature_spell_outages(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize outages during heat waves and cold spells, using per-county thresholds."""
    data = Datasets.from_tables(spark, data_dir, study)
    county_days, weather = data.together("county_days", "weather")
    return hazards.temperature_spells(county_days, weather, study.significant_share)
