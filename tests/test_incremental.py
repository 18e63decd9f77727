"""Test that incremental merges match batch results despite reordering, replays and interruptions."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridlapse import Delivery
from gridlapse.operators.weather import filter_valid_dates
from gridlapse.plans import incremental
from gridlapse.plans.restate import RestatedWeather
from tests.comparing import assert_same_rows
from tests.sample_tables import (
    create_df,
    create_input_df,
    make_outage_reading,
    make_storm_event,
    make_storm_filename,
)
from tests.stopping import stopped_before_publishing


def _ingest_out_of_order_with_retries(job, source_df):
    """Merge later years, then earlier years with one interrupted attempt, then replay both."""
    late_batch = source_df.where("file_year >= 2021"), Delivery("late")
    early_batch = source_df.where("file_year < 2021"), Delivery("early")
    job.merge(*late_batch)
    with stopped_before_publishing(job.table.path):
        job.merge(*early_batch)
    for batch in (early_batch, early_batch, late_batch):
        job.merge(*batch)
    return job.table.read()


def test_incremental_daily_outages_match_batch(spark, odd, tmp_path):
    job = incremental.DailyOutages(spark, str(tmp_path))
    merged_df = _ingest_out_of_order_with_retries(job, odd.source("outage_readings"))
    key_cols = ["fips_code", "county", "date"]
    file_years_df = odd.readings.groupBy(key_cols).agg(
        F.min("file_year").alias("first_file_year"),
        F.max("file_year").alias("last_file_year"),
    )
    assert_same_rows(merged_df, odd.outage_rollup.join(file_years_df, key_cols))


def test_overlapping_runs_skip_merged_files_and_load_late_arrivals(spark, tmp_path):
    rows = [
        make_outage_reading("2014-05-01 00:00", 3),
        make_outage_reading("2015-05-01 00:00", 4),
    ]
    job = incremental.DailyOutages(spark, str(tmp_path))
    folders_by_run = []
    for landed_rows in (rows[:1], rows):
        readings_df = create_input_df(spark, "outage_readings", landed_rows)
        incremental.merge_by_year(job.merge, readings_df, range(2014, 2016))
        folders_by_run.append(job.table.folders())
    assert sorted(row.sum_customers_out for row in job.table.read().collect()) == [3, 4]
    assert set(folders_by_run[0]) < set(folders_by_run[1])


def test_incremental_county_weather_matches_batch(spark, odd, tmp_path):
    job = incremental.CountyWeather(spark, str(tmp_path), odd.listed_station_map)
    assert_same_rows(
        _ingest_out_of_order_with_retries(job, odd.source("weather_obs")), odd.weather
    )
    total = F.sum("observations")
    assert (
        job.set_aside.read().agg(total).first()
        == odd.weather_set_aside.agg(total).first()
    )


def test_restated_weather_matches_full_rebuild_with_corrected_map(spark, odd, tmp_path):
    original = {
        "INSIDE": "48001",
        "SECOND": "48001",
        "HOLE": "48003",
        "FAR": "48005",
        "GAP": "48007",
    }
    corrected = {**original, "SECOND": "48003", "CORNER": "48001"}
    del corrected["FAR"]
    schema = {"station_id": "string", "fips_code": "string"}
    station_maps = [
        create_df(spark, mapping.items(), **schema) for mapping in (original, corrected)
    ]
    job = RestatedWeather(odd, str(tmp_path))
    assert job.apply(station_maps[0]).reports == {"station_map": [(5, 4)]}
    with stopped_before_publishing(job.table.path):
        job.apply(station_maps[1])
    restated_df = job.apply(station_maps[1]).table
    folders = job.table.folders()
    assert_same_rows(
        restated_df.drop("restated"), odd.with_stored_map(station_maps[1]).weather
    )

    key_cols = "station_id", "fips_code", "date"
    before, after = (
        filter_valid_dates(odd.observed_days(m)).select(*key_cols).collect()
        for m in station_maps
    )
    changed_keys = {row[1:] for row in set(before) ^ set(after)}
    assert all(
        row.restated == (row[:2] in changed_keys) for row in restated_df.collect()
    )
    job.apply(station_maps[1])
    assert job.table.folders() == folders


def test_incremental_station_map_matches_batch(odd, tmp_path):
    is_new_station = col("station_id") == "HOLE"
    observations_df = odd.source("weather_obs").where(
        ~is_new_station | (col("file_year") < 2021)
    )
    merged_df = _ingest_out_of_order_with_retries(
        incremental.StationMap(odd, str(tmp_path)), observations_df
    )
    assert_same_rows(merged_df.drop("added_by"), odd.station_map)
    assert merged_df.where("added_by = 'early'").select("station_id").collect() == [
        ("HOLE",)
    ]


def test_storm_revisions_insert_update_delete_and_restore_events(spark, tmp_path):
    job = incremental.CurrentStormEvents(spark, str(tmp_path))
    file_v1, file_v2, file_v3 = (
        make_storm_filename(2014, revision) for revision in (1, 2, 3)
    )
    other_year_row = (9, "1K", make_storm_filename(2015), make_storm_filename(2015))

    def merge_file(filename, damage_by_event):
        rows = [
            make_storm_event(i, None, damage_property=d, source_file=filename)
            for i, d in damage_by_event.items()
        ]
        job.merge(create_input_df(spark, "storm_events", rows * 2))
        output_cols = "event_id", "damage_property", "source_file", "first_source_file"
        return sorted(job.table.read().select(*output_cols).collect())

    merge_file(make_storm_filename(2015), {9: "1K"})
    merge_file(file_v1, {1: "1K", 2: "2K"})
    with stopped_before_publishing(job.table.path):
        merge_file(file_v2, {1: None, 3: "3K"})
    expected = [
        (1, None, file_v2, file_v1),
        (3, "3K", file_v2, file_v2),
        other_year_row,
    ]
    assert merge_file(file_v2, {1: None, 3: "3K"}) == expected
    assert merge_file(file_v1, {1: "1K", 2: "2K"}) == expected
    assert merge_file(make_storm_filename(2013), {4: "4K"}) == expected
    assert merge_file(file_v3, {2: "5K"}) == [
        (2, "5K", file_v3, file_v1),
        other_year_row,
    ]
