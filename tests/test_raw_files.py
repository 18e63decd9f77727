"""The readers of the publishers' files. All file contents are made up for the tests."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from gridlapse.config import ELEMENTS
from gridlapse.operators.weather import deduplicate_observations
from gridlapse.reports.input_audits import file_status
from gridlapse.sources import raw
from tests.comparing import assert_same_rows
from tests.sample_tables import create_input_df, make_storm_filename, write_csv, zone

HEADER = ["fips_code", "county", "state", "customers_out", "run_start_time"]
YEARS = range(2014, 2024)


def _make_csv_row(customers_out, county="Alpha"):
    return ["05001", county, "Texas", customers_out, "2021-03-14 02:30:00.000001"]


def test_outage_reader_handles_misspelled_filenames_and_schema_drift(
    spark, tmp_path, caplog
):
    files = {
        "eaglei_outages_2013.csv": [HEADER, _make_csv_row(13)],
        "eaglei_outages_2015.csv": [],
        "eaglei_outages_2016.csv": [HEADER],
        "eaglei_outages_2018.csv/part-2001.csv": [HEADER, _make_csv_row(18)],
        "eaglei_outages_2019.csv": [
            ["\ufefffips_code", *HEADER[1:]],
            _make_csv_row(19),
        ],
        "eaglei_otuages_2019.csv": [HEADER, _make_csv_row(-1)],
        "eaglei_outages_2020.csv": [HEADER[::-1], _make_csv_row(20)[::-1]],
        "eaglei_otuages_2021.csv": [HEADER, _make_csv_row(21)],
        "eaglei_outages_2022.csv": [["sum", *HEADER], [-1, *_make_csv_row(22)]],
        "eaglei_outages_2023.csv": [[*HEADER[:3], "sum", HEADER[4]], _make_csv_row(23)],
    }
    for name, lines in files.items():
        write_csv(tmp_path / name, lines)
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 1)
    expected = [
        ("05001", "Alpha", "Texas", str(n), timestamp, 2000 + n) for n in range(18, 24)
    ]
    assert (
        sorted(raw.read_outage_readings(spark, str(tmp_path), YEARS).collect())
        == expected
    )
    assert "[2014, 2017]; skipped" in caplog.text


def test_strings_are_preserved_and_only_empty_and_na_become_null(spark, tmp_path):
    names = [' Peña, "La" ', "back\\slash", "#1", "N/A", "null", "NA", ""]
    lines = [_make_csv_row(i, name) for i, name in enumerate(names)]
    write_csv(
        tmp_path / "eaglei_outages_2014.csv",
        [HEADER, *lines, [*_make_csv_row(9)[:4], "never"]],
    )
    rows = (
        raw.read_outage_readings(spark, str(tmp_path), YEARS)
        .orderBy("customers_out")
        .collect()
    )
    assert [row.county for row in rows] == [*names[:5], None, None, "Alpha"]
    assert rows[-1].run_start_time is None


def test_outage_reader_parses_mixed_iso_and_month_first_timestamps(spark, tmp_path):
    cases = {
        "2014-01-06T00:15": datetime(2014, 1, 6, 0, 15),
        "1/6/2014 00:15": datetime(2014, 1, 6, 0, 15),
        "3/9/2014 2:30:05": datetime(2014, 3, 9, 2, 30, 5),
        "12/31/99 23:45": datetime(2099, 12, 31, 23, 45),
        "01/06/14 0:15:59": datetime(2014, 1, 6, 0, 15, 59),
        "1/6/2014": datetime(2014, 1, 6),
        **dict.fromkeys(
            ["2/30/2014 0:15", "13/1/14 0:15", "1/6/14 24:00", "1/6/014 0:15", "n/a"]
        ),
    }
    lines = [[*_make_csv_row(1, text)[:4], text] for text in cases]
    write_csv(tmp_path / "eaglei_outages_2014.csv", [HEADER, *lines])
    readings_df = raw.read_outage_readings(spark, str(tmp_path), YEARS)
    assert dict(readings_df.select("county", "run_start_time").collect()) == cases


def test_outage_reader_raises_on_unrecognized_header(spark, tmp_path):
    write_csv(tmp_path / "eaglei_outages_2014.csv", [["<html>"], ["Not found"]])
    with pytest.raises(ValueError, match="has the header"):
        raw.read_outage_readings(spark, str(tmp_path), YEARS)


@pytest.mark.parametrize(
    "read", [raw.read_outage_readings, raw.read_weather_obs, raw.read_storm_events]
)
def test_empty_folder_returns_no_rows(spark, tmp_path, read):
    assert read(spark, str(tmp_path), YEARS).collect() == []


def test_weather_deduplication_keeps_first_row_across_years_part_files_and_splits(
    spark, tmp_path, setting
):
    def make_row(station, value, quality_flag=""):
        return [f"S{station}", "20140106", "TMAX", value, "", quality_flag, "7", ""]

    def make_rows(first_value):
        return [make_row(i % 50, first_value + i) for i in range(500)]

    invalid_rows = [
        make_row(0, "NaN"),
        make_row(0, "NA"),
        make_row(0, 1, quality_flag=" "),
    ]
    write_csv(tmp_path / "2014.csv" / "part-0", invalid_rows + make_rows(1000))
    write_csv(tmp_path / "2014.csv" / "part-1 +5%", make_rows(100_000))
    write_csv(tmp_path / "2016.csv", make_rows(0))
    setting("spark.sql.files.maxPartitionBytes", "2000")
    setting("spark.sql.files.openCostInBytes", "1")

    observations_df = raw.read_weather_obs(spark, str(tmp_path), YEARS)
    deduplicated_rows = (
        deduplicate_observations(observations_df, ELEMENTS).orderBy("value").collect()
    )
    assert deduplicated_rows == [
        (f"S{i}", "20140106", "TMAX", 1000 + i, 2014, 30) for i in range(50)
    ]

    expected_values = [
        None,
        None,
        1,
        *range(1000, 1500),
        *range(100_000, 100_500),
        *range(500),
    ]
    yearly_dfs = [
        raw.read_weather_obs(spark, str(tmp_path), range(y, y + 1))
        for y in (2016, 2014)
    ]
    for df in (observations_df, yearly_dfs[0].union(yearly_dfs[1])):
        value_by_seq = dict(df.select("obs_seq", "value").collect())
        assert [value_by_seq[seq] for seq in sorted(value_by_seq)] == expected_values


def test_catalog_line_numbers_are_preserved_across_splits(spark, tmp_path, setting):
    lines = ["" if i % 7 == 0 else f" line {i} " for i in range(1, 400)]
    (tmp_path / "stations.txt").write_text("\n".join(lines))
    setting("spark.sql.files.maxPartitionBytes", "500")
    catalog_df = raw.read_station_catalog(spark, str(tmp_path / "stations.txt"))
    assert sorted(catalog_df.collect()) == list(enumerate(lines[:-1], 1))
    assert catalog_df.where(col("line") == " line 300 ").first().line_no == 300


def test_storm_reader_filters_by_filename_and_preserves_narratives(spark, tmp_path):
    narrative = ' A "wall", see B\\7.\r\nThen – ñ\n\n\\'
    header = ["EVENT_NARRATIVE", "EXTRA", "EVENT_ID", "MAGNITUDE"]
    expected_files = [
        make_storm_filename(2021, 1),
        make_storm_filename(2021, 2).replace(".csv", " +5%.csv"),
    ]
    for name in (*expected_files, make_storm_filename(2013), "notes.csv"):
        write_csv(tmp_path / name, [header, [narrative, "x", 7, "NaN"]])
    events_df = raw.read_storm_events(spark, str(tmp_path), YEARS)
    actual_df = events_df.select(
        "source_file", "event_id", "magnitude", "cz_type", "event_narrative"
    )
    assert sorted(actual_df.collect()) == [
        (name, 7, None, None, narrative) for name in expected_files
    ]


def test_crosswalk_round_trip(spark, tmp_path):
    rows = [zone("a\rb", "c\r\nd"), *[zone("007", "05001")] * 2, zone(None, None, None)]
    write_csv(tmp_path / "zones.dbx", rows, "|")
    crosswalk_df = raw.read_zone_crosswalk(spark, str(tmp_path / "zones.dbx"))
    assert_same_rows(crosswalk_df, create_input_df(spark, "zone_crosswalk", rows))


def test_crosswalk_with_windows_line_endings(spark, tmp_path):
    (tmp_path / "zones.dbx").write_bytes(
        b"TX|7|||||48001|||30|-99.5\r\nTX|8|||||48003|||30|\r\n"
    )
    crosswalk_df = raw.read_zone_crosswalk(spark, str(tmp_path / "zones.dbx"))
    rows = crosswalk_df.select("state", "zone", "lon").collect()
    assert rows == [("TX", "7", -99.5), ("TX", "8", None)]


def test_file_status_reconciles_manifest_with_landing_folder(spark, tmp_path):
    entries = [
        {"name": name, "size": 3, "download_url": name, "id": 1} for name in "abcz"
    ]
    (tmp_path / "manifest.json").write_text(json.dumps(entries, indent=1))
    (tmp_path / "a").write_text("123")
    (tmp_path / "b").write_text("")
    manifest_df = raw.read_manifest(spark, str(tmp_path / "manifest.json"))
    status_df = file_status(
        manifest_df, raw.list_landed_files(spark, str(tmp_path)), list("abcd")
    )
    assert sorted(status_df.select("name", "landed_size", "status").collect()) == [
        ("a", 3, "current"),
        ("b", 0, "pending"),
        ("c", None, "pending"),
        ("d", None, "missing_upstream"),
    ]
