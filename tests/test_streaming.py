"""Test that streaming output matches batch output regardless of micro-batch boundaries and restarts."""

import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gridlapse import StoredTable
from gridlapse.operators.episodes import find_episodes, compute_slot_levels
from gridlapse.operators.storm_windows import outage_matches
from gridlapse.plans.incremental import WEEKLY, YEARLY, Filing
from gridlapse.streaming import daily
from gridlapse.streaming.episodes import live_episodes
from gridlapse.streaming.runner import read_parquet_stream
from gridlapse.streaming.storm_matches import live_storm_matches
from tests.comparing import assert_same_rows
from tests.sample_tables import (
    make_weather_observation,
    make_edge_case_rows,
    make_outage_reading,
    make_storm_event,
    write_table,
)
from tests.stopping import stopped_before_publishing


class StreamingHarness:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.files = 0
        self.output = str(base_dir / "out")

    def stream(self, table):
        (self.folder / table).mkdir()
        return read_parquet_stream(self.spark, str(self.folder / table), table)

    def put(self, table, rows):
        self.files += 1
        write_table(self.folder / table / f"{self.files}.parquet", table, rows)

    def replay(self, streaming_job, *tables):
        """Stream the edge-case rows in random order over three batches, failing and retrying the second."""
        rows = make_edge_case_rows()
        for table in tables:
            random.Random(1).shuffle(rows[table])
        for batch_index in range(3):
            for table in tables:
                self.put(table, rows[table][batch_index::3])
            if batch_index == 1:
                with stopped_before_publishing(streaming_job.table.path):
                    streaming_job.catch_up()
            streaming_job.catch_up()
        return streaming_job.table.read()


@pytest.fixture
def inboxes(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_outage_days_match_batch_output(inboxes, odd):
    streaming_job = daily.live_outage_days(
        inboxes.stream("outage_readings"), inboxes.output
    )
    assert_same_rows(
        inboxes.replay(streaming_job, "outage_readings"), odd.outage_rollup
    )


@pytest.mark.parametrize(("asked", "expected"), [(None, 11), (3, 3)])
def test_state_partition_count_uses_session_config_unless_overridden(
    spark, inboxes, setting, asked, expected
):
    setting("spark.sql.shuffle.partitions", "11")
    streaming_job = daily.live_outage_days(
        inboxes.stream("outage_readings"), inboxes.output
    )
    inboxes.put("outage_readings", [make_outage_reading("2020-05-01 00:00", 3)])
    query = streaming_job.start(asked, availableNow=True)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == "11"


def _make_monthly_rows(table):
    timestamps = [datetime(2020, month, 15, 12) for month in range(1, 13)]
    return {
        "outage_readings": [make_outage_reading(str(ts), 500) for ts in timestamps],
        "weather_obs": [
            make_weather_observation(1, "INSIDE", "TMAX", 5, f"{ts:%Y%m%d}")
            for ts in timestamps
        ],
        "storm_events": [
            make_storm_event(ts.month, f"{ts:%d-%b-%y %H:%M:%S}") for ts in timestamps
        ],
    }[table]


@pytest.mark.parametrize(
    ("job", "tables", "lookup"),
    [
        (daily.live_outage_days, ["outage_readings"], None),
        (daily.live_alerts, ["outage_readings"], "county_customers"),
        (live_episodes, ["outage_readings"], None),
        (daily.live_weather, ["weather_obs"], "station map"),
        (daily.live_storm_days, ["storm_events"], "zone_crosswalk"),
        (live_storm_matches, ["storm_events", "outage_readings"], "zone_crosswalk"),
    ],
)
def test_single_row_batch_scans_and_rewrites_only_affected_partitions(
    inboxes, odd, monkeypatch, job, tables, lookup
):
    lookup_dfs = (
        [odd.weather_map if lookup == "station map" else odd.source(lookup)]
        if lookup
        else []
    )
    streaming_job = job(*map(inboxes.stream, tables), *lookup_dfs, inboxes.output)
    for table in tables:
        inboxes.put(table, _make_monthly_rows(table))
    streaming_job.catch_up()
    initial_dirs = set(streaming_job.table.folders())
    original_scan = StoredTable._scan
    scanned_partitions = set()

    def scan_spy(table, schema, folders):
        scanned_partitions.update(
            (table.path, folder.rpartition("=")[2]) for folder in folders
        )
        return original_scan(table, schema, folders)

    monkeypatch.setattr(StoredTable, "_scan", scan_spy)
    inboxes.put(tables[-1], _make_monthly_rows(tables[-1])[5:6])
    streaming_job.catch_up()
    assert (
        len(initial_dirs) == 12
        and len(initial_dirs - set(streaming_job.table.folders())) == 1
    )
    # At most one output partition and one log partition; episodes also scan the previous partition.
    assert 1 <= len(scanned_partitions) <= (3 if job is live_episodes else 2)


def test_rejects_partition_spec_change_on_existing_table(inboxes):
    readings_stream = inboxes.stream("outage_readings")
    inboxes.put("outage_readings", [make_outage_reading("2020-05-01 00:00", 3)])
    daily.live_outage_days(readings_stream, inboxes.output).catch_up()
    with pytest.raises(ValueError, match="periods of 365 days"):
        daily.live_outage_days(readings_stream, inboxes.output, filing=YEARLY)


def test_batch_retried_after_merge_is_not_double_counted(inboxes):
    streaming_job = daily.live_outage_days(
        inboxes.stream("outage_readings"), inboxes.output
    )

    def merge_then_fail(batch_df, delivery):
        streaming_job.merge(batch_df, delivery)
        raise OSError("stopped on purpose")

    inboxes.put("outage_readings", [make_outage_reading("2020-05-01 00:00", 3)])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replace(streaming_job, merge=merge_then_fail).catch_up()
    inboxes.put("outage_readings", [make_outage_reading("2020-05-01 00:15", 4)])
    streaming_job.catch_up()
    assert streaming_job.table.read().select(
        "sum_customers_out", "outage_intervals"
    ).collect() == [(7, 2)]


def test_alerts_match_county_days_above_threshold(inboxes, odd):
    readings_stream = inboxes.stream("outage_readings")
    streaming_job = daily.live_alerts(
        readings_stream, odd.source("county_customers"), inboxes.output
    )
    alerts_df = inboxes.replay(streaming_job, "outage_readings").drop(
        "first_time", "last_time"
    )
    significant_days_df = odd.county_days.where("outage_pct > 0.05")
    expected_df = significant_days_df.withColumnRenamed(
        "max_customers_out", "peak_customers_out"
    )
    assert_same_rows(alerts_df, expected_df.select(alerts_df.columns))


def test_late_reading_updates_existing_alert(inboxes, odd):
    readings_stream = inboxes.stream("outage_readings")
    streaming_job = daily.live_alerts(
        readings_stream, odd.source("county_customers"), inboxes.output
    )
    # County 48009 has 2,000 customers in 2022, so 100 customers out does not exceed the 5% threshold.
    for counts_by_hour in ({12: 101}, {9: 400, 6: 100}):
        readings = [
            make_outage_reading(f"2022-05-01 {hour:02}:00", n, "48009")
            for hour, n in counts_by_hour.items()
        ]
        inboxes.put("outage_readings", readings)
        streaming_job.catch_up()
    (alert,) = streaming_job.table.read().collect()
    assert alert[2:] == (datetime(2022, 5, 1, 9), datetime(2022, 5, 1, 12), 400, 0.2)


def test_weather_matches_batch_output(inboxes, odd):
    streaming_job = daily.live_weather(
        inboxes.stream("weather_obs"), odd.listed_station_map, inboxes.output
    )
    assert_same_rows(inboxes.replay(streaming_job, "weather_obs"), odd.weather)


def test_storm_days_match_batch_output(inboxes, odd):
    events_stream = inboxes.stream("storm_events")
    streaming_job = daily.live_storm_days(
        events_stream, odd.source("zone_crosswalk"), inboxes.output
    )
    assert_same_rows(inboxes.replay(streaming_job, "storm_events"), odd.storm_days)


def test_episodes_match_batch_output(inboxes, odd):
    streaming_job = live_episodes(inboxes.stream("outage_readings"), inboxes.output)
    result_df = inboxes.replay(streaming_job, "outage_readings")
    assert_same_rows(result_df, find_episodes(compute_slot_levels(odd.readings)))


def test_late_reading_merges_long_episodes_across_year_boundary(inboxes):
    streaming_job = live_episodes(inboxes.stream("outage_readings"), inboxes.output)

    def ingest_and_get_durations(slots):
        timestamps = [
            datetime(2021, 1, 1) + slot * timedelta(minutes=15) for slot in slots
        ]
        inboxes.put(
            "outage_readings", [make_outage_reading(str(ts), 2) for ts in timestamps]
        )
        streaming_job.catch_up()
        return [
            row.hours
            for row in streaming_job.table.read().orderBy("start_time").collect()
        ]

    # The first episode ends on the day the second starts and must remain unchanged.
    assert ingest_and_get_durations(
        [*range(-702, -302), *range(-300, 0), *range(1, 401)]
    ) == [100, 75, 100]
    assert ingest_and_get_durations([0]) == [100, 175.25]


def test_extends_episode_spanning_multiple_partitions(inboxes):
    streaming_job = live_episodes(
        inboxes.stream("outage_readings"), inboxes.output, filing=Filing(1, 1)
    )
    for slots in (range(500), [500]):
        timestamps = [
            datetime(2021, 1, 1) + slot * timedelta(minutes=15) for slot in slots
        ]
        inboxes.put(
            "outage_readings", [make_outage_reading(str(ts), 2) for ts in timestamps]
        )
        streaming_job.catch_up()
    assert [row.hours for row in streaming_job.table.read().collect()] == [125.25]


def test_episodes_handle_sentinel_date_and_batch_without_outages(inboxes):
    streaming_job = live_episodes(inboxes.stream("outage_readings"), inboxes.output)
    for ts, count in (
        ("2020-05-01 00:00", 1),
        ("9999-12-31 00:00", 2),
        ("2020-05-01 00:15", 0),
    ):
        inboxes.put("outage_readings", [(*make_outage_reading(ts, count)[:-1], 2020)])
        streaming_job.catch_up()
    assert sorted(
        row.start_time.year for row in streaming_job.table.read().collect()
    ) == [2020, 9999]


def _stream_storm_matches(harness, datasets):
    streams = harness.stream("storm_events"), harness.stream("outage_readings")
    return live_storm_matches(
        *streams, datasets.source("zone_crosswalk"), harness.output
    )


def test_storm_matches_equal_batch_output(inboxes, odd):
    result_df = inboxes.replay(
        _stream_storm_matches(inboxes, odd), "storm_events", "outage_readings"
    )
    assert_same_rows(result_df, outage_matches(odd.located_storms, odd.readings))


@pytest.mark.parametrize("order", [1, -1], ids=["storm first", "reading first"])
def test_matches_storm_across_log_partitions_in_either_arrival_order(
    inboxes, odd, order
):
    partition_boundary = datetime(1970, 1, 1) + timedelta(days=650 * WEEKLY.table_days)
    storm_start = partition_boundary - timedelta(hours=2)
    batches = [
        ("storm_events", [make_storm_event(1, f"{storm_start:%d-%b-%y %H:%M:%S}")]),
        ("outage_readings", [make_outage_reading(str(partition_boundary), 8)]),
    ]
    streaming_job = _stream_storm_matches(inboxes, odd)
    for batch in batches[::order]:
        inboxes.put(*batch)
        streaming_job.catch_up()
    assert streaming_job.table.read().collect() == [
        (1, "48001", storm_start, partition_boundary, 8)
    ]
