"""Daily weather by station and by county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.operators.regions import fill_from_neighbors
from gridlapse.operators.weather import filter_valid_dates
from gridlapse.plans import builds
from gridlapse.plans.datasets import Datasets
from gridlapse.reports import input_audits, output_audits, sketches
from gridlapse.runtime import scratch_folder
from gridlapse.sources.inputs import read_table


def weather_station_daily(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per station-day in standard units; log rows rejected for invalid dates."""
    return builds.check_station_days(Datasets.from_tables(spark, data_dir, study)).table


def weather_county_daily(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build and store daily county temperature, rain, snow and wind."""
    datasets = Datasets.from_tables(spark, data_dir, study)
    return builds.build_weather(datasets, scratch_folder(spark, "weather")).table


def weather_dates_set_aside(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count observations with malformed dates by county and raw date, for reporting upstream."""
    return Datasets.from_tables(spark, data_dir, study).weather_set_aside


def weather_element_completeness(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report the completeness of each element in the county weather table."""
    weather = Datasets.from_tables(spark, data_dir, study).weather
    return output_audits.element_completeness(weather, study.elements)


def station_bias_audit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each station with its county peers to find stations that bias the county means."""
    datasets = Datasets.from_tables(spark, data_dir, study)
    station_days = filter_valid_dates(datasets.observed_days(datasets.weather_map))
    return input_audits.station_bias(station_days, study.elements)


def weather_neighbor_fill(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Impute weather from neighboring counties for panel days without a reporting station."""
    datasets = Datasets.from_tables(spark, data_dir, study)
    weather, neighbors = datasets.together("weather", "neighbors")
    observed = weather.join(datasets.panel_counties, "fips_code", "left_semi")
    return fill_from_neighbors(observed, neighbors, datasets.study.years)


def approx_station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and station-day counts per year across the full archive."""
    return sketches.station_estimates(read_table(spark, data_dir, "weather_obs"))
