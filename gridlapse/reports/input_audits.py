"""Input audits: missing data, invalid records and row counts before and after filtering."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    when,
    year,
)

from gridlapse.config import POLL_MINUTES, Study
from gridlapse.functions.numbers import flag, is_finite, parse_count, snap_to_zero
from gridlapse.functions.times import MICROS_PER_HOUR, in_years, to_micros
from gridlapse.operators import storms, weather
from gridlapse.operators.frames import for_each_key, union_all

_ALL_YEARS = "all"
_MIB = 1024 * 1024


def file_status(
    manifest: DataFrame, landed: DataFrame, expected_files: Sequence[str]
) -> DataFrame:
    """Mark each expected file `missing_upstream`, `current` or `pending`.

    A file is current once its landed size matches the manifest, so a restarted fetch downloads only
    pending files. A name listed twice in the manifest produces two rows.
    """
    listed_files = manifest.where(col("name").isin(list(expected_files))).select(
        "name", "download_url", col("size").alias("listed_size")
    )
    listed_size = col("listed_size")
    landed_size = col("landed_size")
    status = (
        when(listed_size.isNull(), "missing_upstream")
        .when(listed_size == landed_size, "current")
        .otherwise("pending")
    )
    total_mib = listed_files.agg(coalesce(F.sum(listed_size / _MIB), lit(0.0))).scalar()
    return (
        for_each_key(listed_files, "name", expected_files)
        .join(landed.select("name", col("size").alias("landed_size")), "name", "left")
        .withColumns(
            {"status": status, "size_mib": listed_size / _MIB, "total_mib": total_mib}
        )
    )


def _count_by_file_year(df: DataFrame, years: range, **counts: Column) -> DataFrame:
    """Aggregate `counts` per `file_year` and overall, filling in 0 for years with no rows."""
    period = explode(array(col("file_year").cast("string"), lit(_ALL_YEARS)))
    totals = (
        df.where(in_years(col("file_year"), years))
        .withColumn("period", period)
        .groupBy("period")
        .agg(*[expr.alias(name) for name, expr in counts.items()])
    )
    return for_each_key(totals, "period", [*map(str, years), _ALL_YEARS]).fillna(0)


def ingest_funnel(
    readings: DataFrame,
    observations: DataFrame,
    events: DataFrame,
    station_map: DataFrame,
    study: Study,
) -> DataFrame:
    """Count rows read and kept per source and file year. A missing year shows as 0 rows read."""

    def build_funnel(
        source: str, row_counts: DataFrame, **filters: Column
    ) -> DataFrame:
        sums = {name: F.sum(when(cond, col("count"))) for name, cond in filters.items()}
        totals = _count_by_file_year(
            row_counts, study.years, rows_read=F.sum("count"), **sums
        )
        return totals.select(lit(source).alias("source"), "*")

    is_valid = weather.is_valid_observation(study.elements).alias("wanted")
    counts_by_station = (
        observations.groupBy("file_year", "station_id", is_valid)
        .count()
        .join(station_map.select("station_id", "fips_code"), "station_id", "left")
    )
    counts_by_file = events.groupBy("source_file", "state", "cz_type").count()
    in_state = storms.is_in_state(study.state)
    return union_all(
        [
            build_funnel(
                "outage",
                readings.groupBy("file_year", "state").count(),
                rows_kept=col("state") == study.state.name,
            ),
            build_funnel(
                "weather",
                counts_by_station,
                rows_kept=col("wanted") & isnotnull("fips_code"),
            ),
            build_funnel(
                "storm",
                storms.filter_reports_by_file_year(counts_by_file, study.years),
                rows_kept=in_state,
                county_events=in_state & (col("cz_type") == storms.COUNTY_REPORT),
                zone_events=in_state & (col("cz_type") == storms.ZONE_REPORT),
            ),
        ]
    )


def count_reading_quality_issues(readings: DataFrame) -> DataFrame:
    """Count raw readings per file year for each data-quality issue that silently affects the panel.

    Three chained aggregations count both exact duplicates and duplicate keys in a single scan.
    """
    keys = ["file_year", "fips_code", "run_start_time"]
    occurrences = col("count")
    rows_per_key = col("readings")
    has_key = isnotnull("fips_code") & isnotnull("run_start_time")
    poll_micros = MICROS_PER_HOUR * POLL_MINUTES // 60

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    counts_by_key = (
        readings.groupBy(*keys, "county", "state", "customers_out")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum(occurrences).alias("readings"),
            sum_if(occurrences, ~has_key | isnull("county") | isnull("state")).alias(
                "null_key_rows"
            ),
            sum_if(occurrences, parse_count(col("customers_out")).isNull()).alias(
                "unreadable_counts"
            ),
            F.sum(occurrences - 1).alias("exact_repeats"),
        )
    )
    return counts_by_key.groupBy("file_year").agg(
        *[
            F.sum(name).alias(name)
            for name in ("readings", "null_key_rows", "unreadable_counts")
        ],
        sum_if(rows_per_key, to_micros("run_start_time") % poll_micros != 0).alias(
            "off_grid_rows"
        ),
        sum_if(rows_per_key, year("run_start_time") != col("file_year")).alias(
            "other_year_rows"
        ),
        F.sum("exact_repeats").alias("exact_repeats"),
        sum_if(rows_per_key - 1, has_key).alias("repeated_keys"),
    )


def find_feed_gaps(readings: DataFrame, years: range) -> DataFrame:
    """Find runs of consecutive study days with no readings.

    The panel treats these days as outage-free, but a long gap more likely indicates a missing file
    or feed downtime.
    """
    start = date(years[0], 1, 1)
    end = date(years[-1], 12, 31)
    reading_dates = (
        readings.where(col("date").between(start, end)).select("date").distinct()
    )
    sentinels = readings.sparkSession.tvf.explode(
        lit([start - timedelta(1), end + timedelta(1)])
    )
    # The unpartitioned window is small: one row per calendar day.
    next_date = lead("date").over(Window.orderBy("date"))
    return (
        reading_dates.union(sentinels)
        .select(
            date_add("date", 1).alias("start_date"),
            date_sub(next_date, 1).alias("end_date"),
            (datediff(next_date, "date") - 1).alias("days"),
        )
        .where(col("days") > 0)
    )


def coverage_years(coverage: DataFrame, years: range) -> DataFrame:
    """Report whether each year is listed in a state's `coverage_by_year`, with its bounds."""
    return for_each_key(coverage, "year", years).select(
        "year",
        isnotnull("state").alias("listed"),
        "coverage_min",
        "coverage_max",
        flag(isnotnull("coverage_min")).alias("coverage_available"),
    )


def station_activity(
    observations: DataFrame, stations: DataFrame, years: range
) -> DataFrame:
    """Count the `stations` that have observations, per file year and overall."""
    station_years = observations.select("file_year", "station_id").distinct()
    active = station_years.join(stations, "station_id", "left_semi")
    return _count_by_file_year(
        active, years, active_stations=count_distinct("station_id")
    )


def station_bias(station_days: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Measure each station's deviation from the median of its county peers, per element.

    Sorting each county-day once gives every leave-one-out median: excluding a value shifts each
    higher value down one rank. This avoids a self-join on stations.
    """
    window = Window.partitionBy("fips_code", "date", "element")
    value = col("value")
    rank = col("rank")
    deviation = col("deviation")

    def get_nth_peer_value(n: Column) -> Column:
        nth_value, next_value = (
            F.max(when(rank == r, value)).over(window) for r in (n, n + 1)
        )
        return when(n < rank, nth_value).otherwise(next_value)

    lower, upper = (
        get_nth_peer_value(floor((col("stations") + offset) / 2)) for offset in (0, 1)
    )
    metrics = {
        "bias": avg(deviation),
        "mean_abs_deviation": avg(F.abs(deviation)),
        "max_abs_deviation": F.max(F.abs(deviation)),
    }
    keys = ["station_id", "fips_code", "date"]
    return (
        station_days.unpivot(
            keys, weather.element_columns(elements), "element", "value"
        )
        .where(is_finite(value))
        .withColumn("rank", row_number().over(window.orderBy(value)))
        .withColumn("stations", count("*").over(window))
        .withColumn("deviation", value - (lower / 2 + upper / 2))
        .groupBy("station_id", "element", "fips_code")
        .agg(
            count("*").alias("days"),
            count(deviation).alias("compared_days"),
            *[snap_to_zero(expr).alias(name) for name, expr in metrics.items()],
        )
    )


def crosswalk_size(zones: DataFrame) -> DataFrame:
    """Count rows, distinct zones and distinct counties in a state's `zone_counties`."""
    return zones.agg(
        count("*").alias("pairs"),
        count_distinct("zone").alias("zones"),
        count_distinct("fips_code").alias("counties"),
    )


def storm_fanout(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Measure the crosswalk join's fan-out and dropped zone reports without expanding the rows.

    `unmatched` subtracts distinct matched events from all zone reports, so duplicates inflate it;
    `unknown_zone_reports` counts only the reports that the join actually drops.
    """
    fanout_by_zone = zones.groupBy("zone").agg(count("*").alias("copies"))
    zone_reports = count_if(col("cz_type") == storms.ZONE_REPORT)
    matched_events = count_distinct(when(isnotnull("copies"), col("event_id")))
    return (
        reports.withColumn("zone", storms.report_zone_code())
        .join(fanout_by_zone, "zone", "left")
        .agg(
            count_if(col("cz_type") == storms.COUNTY_REPORT).alias("county_events"),
            zone_reports.alias("zone_events"),
            coalesce(F.sum("copies"), lit(0)).alias("expanded_rows"),
            (zone_reports - matched_events).alias("unmatched"),
            (zone_reports - count("copies")).alias("unknown_zone_reports"),
        )
    )
