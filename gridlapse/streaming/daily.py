"""Streaming aggregations into county-day tables.

Rows can arrive months late and must all be included, so there is no watermark. State is still
bounded at one row per county-day, regardless of how many readings or reports arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridlapse.config import DEFAULT_STUDY, Study
from gridlapse.functions.times import in_years
from gridlapse.operators import outages, panel, storms
from gridlapse.operators.features import COUNTY_DAY_KEYS
from gridlapse.plans.incremental import (
    WEEKLY,
    CountyWeather,
    Filing,
    open_partitioned_table,
    upsert,
)
from gridlapse.sources.store import Delivery
from gridlapse.streaming.runner import StreamingTable


def _create_upsert_table(
    agg_df: DataFrame, key_cols: Sequence[str], path: str, filing: Filing
) -> StreamingTable:
    """Create a streaming table that upserts the aggregate rows updated by each micro-batch."""
    table = open_partitioned_table(
        agg_df.sparkSession, path, col("date"), filing.table_days
    )

    def upsert_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        if table.contains(delivery):
            # Spark commits a batch's state only when the batch is evaluated, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            upsert(table, batch_df, key_cols, delivery)

    return StreamingTable(table, agg_df, upsert_batch)


def live_outage_days(
    readings: DataFrame,
    path: str,
    study: Study = DEFAULT_STUDY,
    filing: Filing = WEEKLY,
) -> StreamingTable:
    """Build the daily outage rollup from a stream of raw readings."""
    valid_df = outages.filter_valid_readings(readings, [study.state], study.years)
    return _create_upsert_table(
        outages.daily_rollup(valid_df), outages.DAILY_KEY, path, filing
    )


def live_alerts(
    readings: DataFrame,
    customers: DataFrame,
    path: str,
    study: Study = DEFAULT_STUDY,
    filing: Filing = WEEKLY,
) -> StreamingTable:
    """Emit one alert per county-day, triggered by the first significant outage reading.

    Subsequent and late readings update its times and peak. `customers` is the raw static table.
    """
    year = F.year("date")
    adjusted_customers = panel.adjusted_customers(
        panel.growth_factor(year, study.growth_factors)
    )
    alerts = (
        outages.filter_valid_readings(readings, [study.state], study.years)
        .where(in_years(year, study.years))
        .join(panel.customer_counts(customers), "fips_code")
        .withColumn(
            "outage_pct",
            panel.outage_fraction(col("customers_out"), adjusted_customers),
        )
        .where(panel.is_significant(study.significant_share))
        .groupBy(*COUNTY_DAY_KEYS)
        .agg(
            F.min("run_start_time").alias("first_time"),
            F.max("run_start_time").alias("last_time"),
            F.max("customers_out").alias("peak_customers_out"),
            F.max("outage_pct").alias("outage_pct"),
        )
    )
    return _create_upsert_table(alerts, COUNTY_DAY_KEYS, path, filing)


def live_storm_days(
    events: DataFrame,
    crosswalk: DataFrame,
    path: str,
    study: Study = DEFAULT_STUDY,
    filing: Filing = WEEKLY,
) -> StreamingTable:
    """Aggregate streamed raw reports into county-day storm flags and totals. `crosswalk` is static."""
    parsed_reports = storms.parse_reports(events, study.state, study.years)
    county_reports = storms.map_reports_to_counties(
        parsed_reports, storms.zone_counties(crosswalk, study.state)
    )
    return _create_upsert_table(
        storms.aggregate_county_storms(county_reports), COUNTY_DAY_KEYS, path, filing
    )


def live_weather(
    observations: DataFrame,
    station_map: DataFrame,
    path: str,
    study: Study = DEFAULT_STUDY,
    filing: Filing = WEEKLY,
) -> StreamingTable:
    """Build daily county weather from a stream of raw observations and a static station map.

    Station-days grow with the archive, so they are kept in a table rather than in the state store.
    """
    weather = CountyWeather(observations.sparkSession, path, station_map, study, filing)
    return StreamingTable(weather.table, observations, weather.merge)
