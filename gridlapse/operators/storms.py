"""Aggregate county and forecast-zone storm reports into daily county flags and totals.

All operators in this module support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, to_date, when

from gridlapse.config import OTHER_CATEGORY, STORM_CATEGORIES, State
from gridlapse.functions.codes import LOCAL_WIDTH, build_county_fips, lookup, pad_code
from gridlapse.functions.numbers import (
    parse_count_or_zero,
    finite_or_zero,
    flag,
    nan_to_null,
    parse_dollars,
)
from gridlapse.functions.times import parse_storm_time
from gridlapse.sources.file_names import storm_file_year

Taxonomy = Mapping[str, Sequence[str]]

COUNTY_REPORT = "C"
ZONE_REPORT = "Z"


def category_columns(taxonomy: Taxonomy = STORM_CATEGORIES) -> list[str]:
    """Return the category flag columns of the county-day table, in schema order."""
    return sorted([*taxonomy, OTHER_CATEGORY])


def is_in_state(state: State) -> Column:
    """True for reports in the given state. The storm files use uppercase state names."""
    return col("state") == state.name.upper()


def filter_reports_by_file_year(events: DataFrame, years: range) -> DataFrame:
    """Add `file_year` and keep reports from any revision of the files for `years`."""
    with_file_year = events.withColumn("file_year", storm_file_year(col("source_file")))
    return with_file_year.where(col("file_year").isin(list(years)))


def filter_state_reports(events: DataFrame, state: State, years: range) -> DataFrame:
    """Apply `filter_reports_by_file_year` to one state's reports, leaving fields unparsed."""
    return filter_reports_by_file_year(events.where(is_in_state(state)), years)


def parse_reports(events: DataFrame, state: State, years: range) -> DataFrame:
    """Parse `begin_time` (null if malformed), damage and casualties for the state's reports."""
    damage_cols = "damage_property", "damage_crops"
    return (
        filter_state_reports(events, state, years)
        .withColumns({name: parse_dollars(col(name)) for name in damage_cols})
        .withColumns({name: finite_or_zero(col(name)) for name in damage_cols})
        .withColumns(
            {
                "begin_time": parse_storm_time(col("begin_date_time")),
                "magnitude": nan_to_null(col("magnitude")),
                "injuries": parse_count_or_zero(col("injuries_direct")),
                "deaths": parse_count_or_zero(col("deaths_direct")),
            }
        )
        .withColumn("total_damage", col("damage_property") + col("damage_crops"))
    )


def zone_counties(crosswalk: DataFrame, state: State) -> DataFrame:
    """Return the state's crosswalk with padded `zone` and `fips_code`; keep duplicates and nulls."""
    return crosswalk.where(col("state") == state.postal).select(
        pad_code("zone", LOCAL_WIDTH).alias("zone"),
        pad_code("fips").alias("fips_code"),
        "name",
        "county",
    )


def report_zone_code() -> Column:
    """Return the padded zone code for zone reports and null for other reports."""
    return when(col("cz_type") == ZONE_REPORT, pad_code("cz_fips", LOCAL_WIDTH))


def _category(taxonomy: Taxonomy) -> Column:
    category_by_type = {
        event_type: name
        for name, event_types in taxonomy.items()
        for event_type in event_types
    }
    return coalesce(lookup(col("event_type"), category_by_type), lit(OTHER_CATEGORY))


def map_reports_to_counties(
    parsed_reports: DataFrame, zones: DataFrame, taxonomy: Taxonomy = STORM_CATEGORIES
) -> DataFrame:
    """Return one row per report and county with its `category`, dropping null begin times.

    A zone report fans out to every crosswalk row for its zone, with its values copied in full.
    County and zone reports go through the same outer join so the input is scanned only once.
    """
    is_county, is_zone = (
        col("cz_type") == cz_type for cz_type in (COUNTY_REPORT, ZONE_REPORT)
    )
    return (
        parsed_reports.where((is_county | is_zone) & isnotnull("begin_time"))
        .withColumn(
            "own_county", when(is_county, build_county_fips("state_fips", "cz_fips"))
        )
        .join(zones, is_zone & (pad_code("cz_fips", LOCAL_WIDTH) == zones.zone), "left")
        .select(
            "event_id",
            "source_file",
            "cz_type",
            coalesce("own_county", "fips_code").alias("fips_code"),
            "begin_time",
            "event_type",
            _category(taxonomy).alias("category"),
            "magnitude",
            "total_damage",
            "injuries",
            "deaths",
        )
        .where(isnotnull("fips_code"))
    )


def get_latest_revisions(county_reports: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each event's latest revision (max `source_file`), once per county."""
    # After deduplication, an event has at most one row per revision and county.
    latest_file = F.max("source_file").over(Window.partitionBy("event_id"))
    return (
        county_reports.select("event_id", "source_file", "fips_code", *columns)
        .distinct()
        .withColumn("is_latest", col("source_file") == latest_file)
        .where("is_latest")
        .drop("source_file", "is_latest")
    )


def aggregate_county_storms(
    county_reports: DataFrame, taxonomy: Taxonomy = STORM_CATEGORIES
) -> DataFrame:
    """Compute category flags and totals per county and start date.

    Duplicate reports and revisions are each counted separately.
    """
    category = col("category")
    return county_reports.groupBy("fips_code", to_date("begin_time").alias("date")).agg(
        *[
            F.max(flag(category == name)).alias(name)
            for name in category_columns(taxonomy)
        ],
        count("event_type").alias("total_events"),
        F.max("magnitude").alias("max_magnitude"),
        F.sum("total_damage").alias("total_damage"),
        F.sum("injuries").alias("total_injuries"),
        F.sum("deaths").alias("total_deaths"),
        F.max(flag(category != OTHER_CATEGORY)).alias("any_storm"),
    )
