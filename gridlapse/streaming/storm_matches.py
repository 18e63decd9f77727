"""Match storms to subsequent outages across two streams.

Either side can arrive arbitrarily late. A stream-stream join would have to hold both histories as
state and emit every pair, so both sides are logged in a table instead, and each micro-batch
recomputes only the storms that its rows can affect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    when,
)

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.operators import outages, storms
from gridlapse.operators.features import COUNTY_DAY_KEYS
from gridlapse.operators.frames import union_all
from gridlapse.operators.storm_windows import MATCH_HOURS, STORM_KEY, outage_matches
from gridlapse.plans.incremental import WEEKLY, Filing, open_partitioned_table, upsert
from gridlapse.runtime import materialize
from gridlapse.sources.store import Delivery
from gridlapse.streaming.runner import StreamingTable


def _county_days_in_range(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the distinct county-days that overlap any row's interval from `start` to `end`."""
    days = explode(sequence(to_date(start), to_date(end)))
    return df.select("fips_code", days.alias("date")).distinct()


class StormMatches:
    """The matches table and the log of storms and positive readings used to recompute it."""

    def __init__(self, spark: SparkSession, path: str, filing: Filing = WEEKLY):
        self.table = open_partitioned_table(
            spark, path, col("begin_time"), filing.table_days
        )
        self.arrivals = open_partitioned_table(
            spark, f"{path}/arrivals", col("time"), filing.log_days
        )

    def _logged_on(self, county_days: DataFrame) -> DataFrame:
        periods = self.arrivals.periods_of(
            county_days.withColumnRenamed("date", "time")
        )
        logged = self.arrivals.read(periods).withColumn("date", to_date("time"))
        return logged.join(county_days, COUNTY_DAY_KEYS, "left_semi")

    def merge(self, batch: DataFrame, delivery: Delivery) -> None:
        """Merge rows containing `fips_code`, `time` and either `event_id` or `customers_out`."""
        if self.table.contains(delivery):
            return
        time = col("time")
        is_storm = isnotnull("event_id")
        logged_batch = self.arrivals.log(
            batch.groupBy("fips_code", "time", "event_id")
            .agg(F.max("customers_out").alias("customers_out"))
            .where(is_storm | (col("customers_out") > 0))
        )

        match_window = make_dt_interval(hours=lit(MATCH_HOURS))
        affected_days = _county_days_in_range(
            logged_batch.rows, when(is_storm, time).otherwise(time - match_window), time
        )
        affected_storms = self._logged_on(affected_days).where(is_storm)
        affected_storms = materialize(affected_storms.withColumn("begin_time", time))
        readings = (
            self._logged_on(
                _county_days_in_range(affected_storms, time, time + match_window)
            )
            .where(~is_storm)
            .withColumn("run_start_time", time)
        )
        upsert(
            self.table, outage_matches(affected_storms, readings), STORM_KEY, delivery
        )


def live_storm_matches(
    events: DataFrame,
    readings: DataFrame,
    crosswalk: DataFrame,
    path: str,
    study: Study = DEFAULT_STUDY,
    filing: Filing = WEEKLY,
) -> StreamingTable:
    """Build a streaming table of storms followed by an outage, from raw reports and readings."""
    matches = StormMatches(events.sparkSession, path, filing)
    parsed_reports = storms.parse_reports(events, study.state, study.years)
    county_reports = storms.map_reports_to_counties(
        parsed_reports, storms.zone_counties(crosswalk, study.state)
    )
    valid_readings = outages.filter_valid_readings(readings, [study.state], study.years)
    input_streams = [
        county_reports.select("fips_code", col("begin_time").alias("time"), "event_id"),
        valid_readings.select(
            "fips_code", col("run_start_time").alias("time"), "customers_out"
        ),
    ]
    return StreamingTable(matches.table, union_all(input_streams), matches.merge)
