"""Track the ingest status of each record in the yearly raw files to prevent silent data loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from gridlapse.config import Study
from gridlapse.functions.times import parse_compact_date, parse_storm_time
from gridlapse.operators import storms, weather
from gridlapse.operators.frames import broadcast_if_small, for_each_key

# Maps each input table delivered as yearly files to its source name in reports.
SOURCES = {
    "outage_readings": "outage",
    "weather_obs": "weather",
    "storm_events": "storm",
}

# Ingest statuses: in scope, in scope with an unparseable timestamp, or out of scope for the study.
STORED = "stored"
QUARANTINED = "quarantined"
OUTSIDE = "outside"


def _with_ingest_status(
    records: DataFrame, in_scope: Column, time: Column, raw_time_column: str
) -> DataFrame:
    status = (
        when(in_scope & isnotnull("time"), STORED)
        .when(in_scope, QUARANTINED)
        .otherwise(OUTSIDE)
    )
    unparsed_time = when(isnull("time"), col(raw_time_column))
    return records.withColumn("time", time).withColumns(
        {"time_text": unparsed_time, "fate": status}
    )


def classify_outage_records(records: DataFrame, study: Study) -> DataFrame:
    """Add each reading's ingest status (`fate`), `time`, and raw `time_text` if parsing failed."""
    in_state = col("state") == study.state.name
    return _with_ingest_status(records, in_state, col("run_start_time"), "time_text")


def classify_weather_records(
    records: DataFrame, study: Study, station_map: DataFrame
) -> DataFrame:
    """Add ingest status. Unflagged observations of the study's elements and stations are in scope."""
    mapped_stations = station_map.select("station_id", lit(True).alias("mapped"))
    joined = records.join(broadcast_if_small(mapped_stations), "station_id", "left")
    in_scope = col("mapped") & weather.is_valid_observation(study.elements)
    day_start = parse_compact_date(col("date")).cast("timestamp_ntz")
    return _with_ingest_status(joined, in_scope, day_start, "date").drop("mapped")


def classify_storm_records(records: DataFrame, study: Study) -> DataFrame:
    """Add the ingest status columns and `file_year` to storm reports."""
    reports = storms.filter_reports_by_file_year(records, study.years)
    begin_column = "begin_date_time"
    return _with_ingest_status(
        reports,
        storms.is_in_state(study.state),
        parse_storm_time(col(begin_column)),
        begin_column,
    )


def summarize_ingest_counts(
    classified: DataFrame, source: str, years: range
) -> DataFrame:
    """Summarize read, kept, quarantined and stored counts and stored timestamps per `file_year`."""
    status, time = col("fate"), col("time")
    conditions = {
        "rows_read": lit(True),
        "rows_kept": status != OUTSIDE,
        "rows_quarantined": status == QUARANTINED,
        "rows_stored": status == STORED,
    }
    yearly_counts = (
        classified.groupBy(
            "file_year", status, when(status == STORED, time).alias("time")
        )
        .count()
        .groupBy("file_year")
        .agg(
            *[
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in conditions.items()
            ],
            count(time).alias("distinct_times"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
        )
    )
    filled_counts = for_each_key(yearly_counts, "file_year", years).fillna(0)
    return filled_counts.select(lit(source).alias("source"), "*")
