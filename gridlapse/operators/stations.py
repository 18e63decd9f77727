"""Parse the weather station catalog, filter to active stations and map them to counties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
    substring,
    trim,
    when,
)

from gridlapse.config import BOUNDARY_SOURCE, CENTROID_SOURCE, State
from gridlapse.functions.codes import pad_code
from gridlapse.functions.numbers import is_finite, parse_decimal
from gridlapse.functions.times import in_years
from gridlapse.operators import spatial

STATION = ("station_id", "lat", "lon")
COUNTY = ("fips_code", "county_name")

# Start and end position (1-based, inclusive) of each field in the fixed-width catalog.
_CATALOG_FIELDS = {
    "station_id": (1, 11),
    "lat": (13, 20),
    "lon": (22, 30),
    "state": (39, 40),
}


def _field(name: str) -> Column:
    start, end = _CATALOG_FIELDS[name]
    text = trim(substring("line", start, end - start + 1))
    return when(text != "", text)


def parse_catalog(catalog: DataFrame) -> DataFrame:
    """Parse fixed-width catalog lines. A line is `valid` if it has an ID and both coordinates."""
    parsed = catalog.select(
        "line_no",
        _field("station_id").alias("station_id"),
        parse_decimal(_field("lat")).alias("lat"),
        parse_decimal(_field("lon")).alias("lon"),
        _field("state").alias("state"),
    )
    is_valid = isnotnull("station_id") & isnotnull("lat") & isnotnull("lon")
    return parsed.withColumn("valid", is_valid)


def listed_stations(catalog: DataFrame, state: State) -> DataFrame:
    """Return stations ever listed in the state, with coordinates from their last valid line."""
    return (
        parse_catalog(catalog)
        .where("valid")
        .groupBy("station_id")
        .agg(
            max_by("lat", "line_no").alias("lat"),
            max_by("lon", "line_no").alias("lon"),
            bool_or(col("state") == state.postal).alias("in_state"),
        )
        .where("in_state")
        .select(*STATION)
    )


def filter_active_stations(
    stations: DataFrame, observations: DataFrame, years: range
) -> DataFrame:
    """Keep stations with at least one observation, valid or not, in the files for `years`."""
    active_ids = observations.where(in_years(col("file_year"), years)).select(
        "station_id"
    )
    return stations.join(active_ids.distinct(), "station_id", "left_semi")


def clean_centroids(centroids: DataFrame) -> DataFrame:
    """Keep centroids with finite coordinates and pad their FIPS codes."""
    return centroids.where(is_finite(col("lat")) & is_finite(col("lng"))).select(
        pad_code("fips_code").alias("fips_code"),
        col("name").alias("county_name"),
        "lat",
        col("lng").alias("lon"),
    )


def geocode(stations: DataFrame, polygons: DataFrame) -> DataFrame:
    """Add the county (in any state) whose boundary contains each station and a `resolved` flag."""
    counties = polygons.withColumn("fips_code", pad_code("fips_code"))
    geocoded = spatial.with_containing_polygon(stations, counties, COUNTY)
    return geocoded.withColumn("resolved", isnotnull("fips_code"))


def apply_external_mapping(stations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Like `geocode`, but use external geocoder results, taking each station's lowest FIPS code."""
    county_lookup = (
        mapping.where(isnotnull("fips_code"))
        .groupBy("station_id")
        .agg(F.min(struct(*COUNTY)).alias("answer"))
    )
    geocoded = stations.join(
        county_lookup.select("station_id", "answer.*"), "station_id", "left"
    )
    return geocoded.withColumn("resolved", isnotnull("fips_code"))


def deduplicate_station_mapping(mapping: DataFrame) -> DataFrame:
    """Keep the lowest FIPS code per station in an external mapping, dropping null IDs and codes."""
    valid_mapping = mapping.dropna(subset=["station_id", "fips_code"])
    return valid_mapping.groupBy("station_id").agg(
        F.min(pad_code("fips_code")).alias("fips_code")
    )


def boundary_mapping(geocoded: DataFrame) -> DataFrame:
    """Return the stations that `geocode` resolved."""
    return geocoded.where("resolved").drop("resolved")


def _state_centroids(centroids: DataFrame, state: State) -> DataFrame:
    return clean_centroids(centroids).where(col("fips_code").startswith(state.fips))


def centroid_mapping(
    stations: DataFrame, centroids: DataFrame, state: State
) -> DataFrame:
    """Add the in-state county with the nearest centroid (planar degrees, no distance limit)."""
    with_nearest = spatial.with_nearest_site(
        stations, _state_centroids(centroids, state), COUNTY
    )
    return with_nearest.where(isnotnull("nearest")).select(
        *stations.columns, *[f"nearest.{name}" for name in (*COUNTY, "distance_deg")]
    )


def merge_mappings(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Union all `primary` rows, regardless of origin, with `fallback` rows for other stations."""

    def with_source(mapping: DataFrame, source: str) -> DataFrame:
        return mapping.select(*STATION, *COUNTY, lit(source).alias("source"))

    fallback_only = fallback.join(primary, "station_id", "left_anti")
    return with_source(primary, BOUNDARY_SOURCE).unionByName(
        with_source(fallback_only, CENTROID_SOURCE)
    )


def map_stations_to_counties(
    geocoded: DataFrame, centroids: DataFrame, state: State
) -> DataFrame:
    """Build the final station map in one pass, searching centroids only for unresolved stations."""
    is_resolved = col("resolved")
    sites = _state_centroids(centroids, state)
    with_nearest = spatial.with_nearest_site(
        geocoded, sites, COUNTY, wanted=~is_resolved
    )
    return with_nearest.select(
        *STATION,
        *[coalesce(name, f"nearest.{name}").alias(name) for name in COUNTY],
        when(is_resolved, BOUNDARY_SOURCE).otherwise(CENTROID_SOURCE).alias("source"),
    ).where(isnotnull("fips_code"))
