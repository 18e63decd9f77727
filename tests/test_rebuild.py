"""Test the ingest and rebuild jobs that read from a raw data folder."""

from datetime import datetime

import pytest

from gridlapse import Datasets, RawFolder, StoredTable, Study, schemas
from gridlapse.plans import builds
from gridlapse.plans.ingest import ingest, ingest_yearly_files
from gridlapse.plans.rebuild import rebuild
from gridlapse.queries.audits_sql import PROCESSED_TABLE_SUMMARY, PROCESSED_TABLES
from tests.comparing import assert_same_rows, run_sql
from tests.sample_tables import (
    make_catalog_line,
    create_df,
    make_weather_observation,
    make_edge_case_rows,
    make_outage_reading,
    make_storm_event,
    make_storm_filename,
    write_raw_folder,
    write_tables,
)
from tests.stopping import stopped_before_publishing


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = write_raw_folder(tmp_path_factory.mktemp("raw"), **make_edge_case_rows())
    return RawFolder(spark, folder, multiline=True)


@pytest.fixture(scope="module")
def same_as_tables(tmp_path_factory):
    """Write tables matching the raw files: "" and NA become null, and weather is ordered by year."""
    rows_by_table = {
        table: [
            [None if value in ("", "NA") else value for value in row]
            for row in table_rows
        ]
        for table, table_rows in make_edge_case_rows().items()
    }
    sorted_observations = sorted(rows_by_table["weather_obs"], key=lambda row: row[-1])
    rows_by_table["weather_obs"] = [
        (seq, *row[1:]) for seq, row in enumerate(sorted_observations)
    ]
    return write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)


def test_interrupted_rebuild_resumes_and_matches_full_run(
    spark, raw, same_as_tables, tmp_path
):
    tables = {
        name: StoredTable(spark, f"{tmp_path}/{name}") for name in PROCESSED_TABLES
    }
    rebuild(Datasets(raw), str(tmp_path), stop_after=builds.STATION_MAP)
    published_folders = {
        name: table.folders() for name, table in tables.items() if table.exists()
    }
    assert set(published_folders) == {builds.OUTAGE_PANEL, builds.STATION_MAP}

    weather_table = tables[builds.COUNTY_WEATHER]
    with stopped_before_publishing(weather_table.path):
        rebuild(Datasets(raw), str(tmp_path))
    assert weather_table.superseded_folders() and not weather_table.exists()

    summary = rebuild(Datasets(raw), str(tmp_path))
    assert {
        name: tables[name].folders() for name in published_folders
    } == published_folders
    assert_same_rows(summary, run_sql(same_as_tables, PROCESSED_TABLE_SUMMARY))
    for name, sql in PROCESSED_TABLES.items():
        assert_same_rows(tables[name].read(), run_sql(same_as_tables, sql))

    single_year_datasets = Datasets(raw, Study(years=range(2021, 2022)))
    rebuild(single_year_datasets, str(tmp_path), stop_after=builds.OUTAGE_PANEL)
    assert tables[builds.OUTAGE_PANEL].read().select("year").distinct().collect() == [
        (2021,)
    ]


def test_ingested_tables_match_sql_and_support_partition_pruning(
    raw, same_as_tables, tmp_path, capsys
):
    datasets = Datasets(ingest(Datasets(raw), str(tmp_path)))
    output_dfs = datasets.together(
        "outage_panel", "station_map", "weather", "storm_days"
    )
    for df, sql in zip(output_dfs, PROCESSED_TABLES.values(), strict=True):
        assert_same_rows(df, run_sql(same_as_tables, sql))
    datasets.source("outage_readings").where("file_year = 2021").explain("formatted")
    assert "PartitionFilters: [isnotnull(file_year" in capsys.readouterr().out


def _create_small_study(spark, folder, customers_out=11) -> Datasets:
    """Write one year of raw files, each with a valid, an invalid-timestamp and an out-of-scope row."""
    valid_reading = make_outage_reading("2014-01-06 00:15", customers_out)
    rows_by_table = dict.fromkeys(schemas.INPUTS, ()) | {
        "outage_readings": [
            (*valid_reading[:4], "1/6/14 0:15", 2014),
            (*valid_reading[:4], "soon", 2014),
            ("40001", "Adair", "Oklahoma", *valid_reading[3:]),
        ],
        "weather_obs": [
            make_weather_observation(1, "A", "TMAX", 100),
            make_weather_observation(2, "A", "TMAX", 100, day="20140231"),
            make_weather_observation(3, "Z", "TMAX", 100, day="never"),
        ],
        "storm_events": [
            make_storm_event(1, "06-JAN-14 10:00:00"),
            make_storm_event(2, None),
            make_storm_event(3, "x", state=""),
        ],
        "station_catalog": [(1, make_catalog_line("A", 30, -100))],
        "county_centroids": [("48001", "Alpha", 30.0, -100.0)],
    }
    raw_folder = RawFolder(spark, write_raw_folder(folder, **rows_by_table))
    return Datasets(raw_folder, Study(years=range(2014, 2015)))


def test_interrupted_rebuild_restarts_when_input_changes_with_same_file_size(
    spark, tmp_path
):
    panel_table = StoredTable(spark, f"{tmp_path}/out/{builds.OUTAGE_PANEL}")
    for customers_out in (11, 99):
        rebuild(
            _create_small_study(spark, tmp_path, customers_out),
            f"{tmp_path}/out",
            builds.STATION_MAP,
        )
        assert panel_table.read().groupBy().max("max_customers_out").first() == (
            customers_out,
        )


def test_rebuild_restarts_after_primary_map_change_or_completed_run(spark, tmp_path):
    datasets = _create_small_study(spark, tmp_path)
    output_dir = f"{tmp_path}/out"
    station_map_table = StoredTable(spark, f"{output_dir}/{builds.STATION_MAP}")
    rebuild(datasets, output_dir, stop_after=builds.STATION_MAP)
    primary_map_df = create_df(
        spark, [("A", 30.0, -100.0, "48009", "Delta")], **schemas.STATION_MAPPING
    )
    rebuild(Datasets(datasets.inputs, datasets.study, primary_map_df), output_dir)
    weather_df = StoredTable(spark, f"{output_dir}/{builds.COUNTY_WEATHER}").read()
    assert weather_df.first().fips_code == "48009"
    published_folders = station_map_table.folders()
    rebuild(
        Datasets(datasets.inputs, datasets.study, primary_map_df),
        output_dir,
        stop_after=builds.STATION_MAP,
    )
    assert station_map_table.folders() != published_folders


def test_record_counts_reconcile_and_invalid_records_are_quarantined(spark, tmp_path):
    datasets = _create_small_study(spark, tmp_path / "raw")
    times_of_day = {"outage": (0, 15), "storm": (10, 0), "weather": (0, 0)}
    timestamps = {
        source: datetime(2014, 1, 6, *hour_minute)
        for source, hour_minute in times_of_day.items()
    }
    expected = [
        (source, 2014, 3, 2, 1, 1, 1, ts, ts) for source, ts in timestamps.items()
    ]
    assert (
        sorted(ingest_yearly_files(datasets, str(tmp_path)).reports["files"])
        == expected
    )
    jobs = builds.build_outage_panel, builds.build_storms, builds.build_weather
    assert [
        job(datasets, f"{tmp_path}/out").reports["files"][0] for job in jobs
    ] == expected

    expected_quarantined = {
        "outage_readings": ("eaglei_outages_2014.csv", "soon"),
        "weather_obs": ("2014.csv", "20140231"),
        "storm_events": (make_storm_filename(2014), None),
    }
    for table, record in expected_quarantined.items():
        quarantined_df = spark.read.parquet(
            f"{tmp_path}/{table}.parquet/fate=quarantined"
        )
        assert quarantined_df.select("file_name", "time_text").collect() == [record]
