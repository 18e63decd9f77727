"""Queries for weather stations and the station-to-county mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.operators.stations import parse_catalog
from gridlapse.plans import builds
from gridlapse.plans.datasets import Datasets
from gridlapse.reports import input_audits, output_audits
from gridlapse.runtime import scratch_folder
from gridlapse.sources.inputs import read_table


def station_catalog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each station catalog line into ID, coordinates and state, flagging invalid lines."""
    return parse_catalog(read_table(spark, data_dir, "station_catalog"))


def active_stations(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build and write the table of in-state stations with observations in the study years."""
    data = Datasets.from_tables(spark, data_dir, study)
    return builds.build_active_stations(data, scratch_folder(spark, "stations")).table


def station_geocode(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return every active station with its containing county, writing only the resolved rows."""
    data = Datasets.from_tables(spark, data_dir, study)
    return builds.build_boundary_map(data, scratch_folder(spark, "stations")).table


def station_nearest_centroid(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Map each active station to the in-state county with the nearest centroid."""
    return Datasets.from_tables(spark, data_dir, study).centroid_map


def station_county_map(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build and write the final mapping by point-in-polygon, falling back to nearest centroid."""
    data = Datasets.from_tables(spark, data_dir, study)
    return builds.build_station_map(data, scratch_folder(spark, "stations")).table


def station_activity_by_year(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count in-state stations with observations, per year and across all study years."""
    data = Datasets.from_tables(spark, data_dir, study)
    observations = data.source("weather_obs")
    return input_audits.station_activity(
        observations, data.listed_stations, data.study.years
    )


def centroid_distance_stats(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize the distances from stations to their nearest county centroid."""
    data = Datasets.from_tables(spark, data_dir, study)
    return output_audits.centroid_distances(data.centroid_map)


def mapping_agreement(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the agreement rate between the point-in-polygon and nearest-centroid mappings."""
    data = Datasets.from_tables(spark, data_dir, study)
    return output_audits.mapping_agreement(data.boundary_map, data.centroid_map)


def mapping_disagreements(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return stations whose point-in-polygon and nearest-centroid counties differ."""
    data = Datasets.from_tables(spark, data_dir, study)
    return output_audits.mapping_disagreements(data.boundary_map, data.centroid_map)


def mapping_provenance(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the stations mapped by each method and the distinct counties covered."""
    data = Datasets.from_tables(spark, data_dir, study)
    return output_audits.mapping_provenance(data.station_map)
