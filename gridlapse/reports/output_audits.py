"""Audits of the processed tables: row counts, schemas, completeness and lookup match rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
    year,
)

from gridlapse.config import (
    BOUNDARY_SOURCE,
    CENTROID_SOURCE,
    ELEMENTS,
    STORM_CATEGORIES,
)
from gridlapse.functions.numbers import percent, sum_as_decimal
from gridlapse.operators.distributions import describe
from gridlapse.operators.frames import aggregate_as_rows, union_all
from gridlapse.operators.weather import element_columns

KM_PER_DEGREE = 111

_CONTROL_TOTAL_COLUMNS = ("sum_customers_out", "station_count", "total_events")


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row, column and county counts, and its date range if it has dates."""

    def summarize_table(name: str, table: DataFrame) -> DataFrame:
        date_col = F.col("date") if "date" in table.columns else lit(None).cast("date")
        return table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
            count_distinct("fips_code").alias("counties"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    return union_all(summarize_table(name, table) for name, table in tables.items())


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts, county counts and a control total per table and year for reconciliation.

    The control total is the sum of the table's main count column. A table without dates uses its
    distinct station count instead.
    """

    def compute_totals(name: str, table: DataFrame) -> DataFrame:
        period = year("date").cast("string") if "date" in table.columns else lit("all")
        sums = (
            sum_as_decimal(col)
            for col in _CONTROL_TOTAL_COLUMNS
            if col in table.columns
        )
        return table.groupBy(lit(name).alias("table_name"), period.alias("period")).agg(
            count("*").alias("row_count"),
            count_distinct("fips_code").alias("counties"),
            next(sums, count_distinct("station_id"))
            .cast("double")
            .alias("control_total"),
        )

    return union_all(compute_totals(name, table) for name, table in tables.items())


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, data type and non-null count of every column in each table."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        rows = [
            {
                "table_name": lit(name),
                "column_name": lit(column),
                "position": lit(position),
                "data_type": lit(dtype),
                "row_count": count("*"),
                "non_null": count(column),
            }
            for position, (column, dtype) in enumerate(table.dtypes, start=1)
        ]
        return aggregate_as_rows(table, rows)

    return union_all(profile_table(name, table) for name, table in tables.items())


def customer_match(panel: DataFrame) -> DataFrame:
    """Report the customer-count lookup's row match rate and the number of unmatched counties."""
    unmatched_fips = when(isnull("total_customers"), F.col("fips_code"))
    return panel.agg(
        count("*").alias("panel_rows"),
        count("total_customers").alias("matched_rows"),
        percent(count("total_customers"), count("*")).alias("matched_pct"),
        count_distinct(unmatched_fips).alias("unmatched_counties"),
    )


def source_gaps(
    rollup: DataFrame,
    station_map: DataFrame,
    weather: DataFrame,
    storm_days: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return per-source counts for every county in the outage, station, weather or storm data."""
    outage_counts = rollup.groupBy("fips_code").agg(
        count_distinct("county").alias("spellings"),
        count_distinct("date").alias("reading_days"),
    )
    other_sources = {
        "stations": station_map,
        "weather_days": weather,
        "storm_days": storm_days,
    }
    source_counts = [
        table.groupBy("fips_code").agg(count("*").alias(name))
        for name, table in other_sources.items()
    ]
    return (
        union_all([outage_counts, *source_counts])
        .fillna(0)
        .groupBy("fips_code")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("spellings", "reading_days", *other_sources)
            ]
        )
        .join(customers, "fips_code", "left")
    )


def geocode_counts(geocoded: DataFrame) -> DataFrame:
    """Count the stations inside a county boundary and those left unresolved."""
    is_resolved = F.col("resolved")
    return geocoded.agg(
        count_if(is_resolved).alias("mapped"),
        count_if(~is_resolved).alias("unresolved"),
    )


def centroid_distances(centroid_map: DataFrame) -> DataFrame:
    """Return the median and max nearest-centroid distance; count stations beyond 0.5 degrees."""
    return describe(centroid_map, F.col("distance_deg"), count_above=0.5).select(
        F.col("count").alias("stations"),
        F.col("median").alias("median_deg"),
        F.col("max").alias("max_deg"),
        (F.col("median") * KM_PER_DEGREE).alias("median_km"),
        (F.col("max") * KM_PER_DEGREE).alias("max_km"),
        F.col("above").alias("beyond_half_degree"),
    )


def _compare_mappings(boundary_map: DataFrame, centroid_map: DataFrame) -> DataFrame:
    primary = boundary_map.select(
        "station_id", F.col("fips_code").alias("fips_code_fcc")
    )
    fallback = centroid_map.select(
        "station_id", F.col("fips_code").alias("fips_code_centroid"), "distance_deg"
    )
    return primary.join(fallback, "station_id")


def _methods_agree() -> Column:
    return coalesce(F.col("fips_code_fcc") == F.col("fips_code_centroid"), lit(False))


def mapping_agreement(boundary_map: DataFrame, centroid_map: DataFrame) -> DataFrame:
    """Report the county agreement rate for stations mapped by both methods."""
    return _compare_mappings(boundary_map, centroid_map).agg(
        count("*").alias("compared"),
        count_if(~_methods_agree()).alias("disagreements"),
        percent(count_if(_methods_agree()), count("*")).alias("agreement_pct"),
    )


def mapping_disagreements(
    boundary_map: DataFrame, centroid_map: DataFrame
) -> DataFrame:
    """Return the stations that the two methods map to different counties."""
    return _compare_mappings(boundary_map, centroid_map).where(~_methods_agree())


def mapping_size(station_map: DataFrame) -> DataFrame:
    """Count the stations and distinct counties in a station-to-county mapping."""
    return station_map.agg(
        count("*").alias("stations"), count_distinct("fips_code").alias("counties")
    )


def mapping_provenance(station_map: DataFrame) -> DataFrame:
    """Count stations overall and per mapping method, and the distinct counties they cover."""
    return station_map.agg(
        count("*").alias("stations"),
        *[
            count_if(F.col("source") == source).alias(f"{source}_stations")
            for source in (BOUNDARY_SOURCE, CENTROID_SOURCE)
        ],
        count_distinct("fips_code").alias("counties"),
    )


def element_completeness(
    weather: DataFrame, elements: Sequence[str] = ELEMENTS
) -> DataFrame:
    """Report non-null county-days per element, along with the mean station count."""
    rows = [
        {
            "element": lit(name),
            "county_days": count("*"),
            "filled_days": count(name),
            "filled_pct": percent(count(name), count("*")),
            "mean_stations": avg("station_count"),
        }
        for name in element_columns(elements)
    ]
    return aggregate_as_rows(weather, rows)


def category_coverage(storm_days: DataFrame) -> DataFrame:
    """Count the county-days flagged for each named storm category."""
    rows = [
        {"category": lit(name), "county_days": count_if(F.col(name) == 1)}
        for name in sorted(STORM_CATEGORIES)
    ]
    return aggregate_as_rows(storm_days, rows)
