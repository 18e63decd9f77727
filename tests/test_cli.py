import json

import pytest

from gridlapse import StoredTable
from gridlapse.cli import main
from gridlapse.plans.report_pack import get_report_builders
from gridlapse.queries import analysis_sql, audits_sql, outages_sql, weather_sql
from gridlapse.schemas import STATION_MAPPING
from tests.comparing import assert_same_rows, run_sql
from tests.sample_tables import make_edge_case_rows, write_csv, write_table


@pytest.fixture
def run(spark, capsys):
    def run_cli(command_line):
        main(command_line.split())
        return capsys.readouterr().out.strip()

    return run_cli


def test_report_pack_from_csv_export_end_to_end(spark, run, odd_dir, tmp_path):
    run(f"build panel --input {odd_dir} --output {tmp_path}")
    assert len(run(f"folders --table {tmp_path}/outage_daily_panel").split()) == 10
    export_dir = tmp_path / "csv"
    run(f"export --table {tmp_path}/outage_daily_panel --output {export_dir}")
    assert "top_burden_fips" in run(
        f"report-pack --csv --panel {export_dir} --output {tmp_path}/pack"
    )

    for name in get_report_builders().keys() - {"outage_day_sample"}:
        expected = run_sql(odd_dir, getattr(analysis_sql, name.upper()))
        assert_same_rows(StoredTable(spark, f"{tmp_path}/pack/{name}").read(), expected)


def test_query_with_custom_state_years_and_growth(spark, run, odd_dir, tmp_path):
    study_options = '--state AR --years 2021 --growth {"Arkansas":{"2021":2}}'
    run(
        f"query outage_daily_panel {study_options} --input {odd_dir} --output {tmp_path}"
    )
    panel_df = StoredTable(spark, f"{tmp_path}/outage_daily_panel").read()
    county_counts_df = panel_df.groupBy("fips_code", "total_customers_adj").count()
    assert county_counts_df.collect() == [("05001", 6000.0, 365)]


def test_significant_share_is_configurable(spark, run, odd_dir, tmp_path):
    name = "monthly_outage_frequency"
    run(f"query {name} --significant-share 0.5 --input {odd_dir} --output {tmp_path}")
    sql = analysis_sql.MONTHLY_OUTAGE_FREQUENCY.replace("> 0.05", "> 0.5")
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/{name}").read(), run_sql(odd_dir, sql)
    )


def test_primary_map_replaces_polygon_geocoding(spark, run, odd_dir, tmp_path):
    mapping_rows = [
        ["INSIDE", 0, 0, fips_code, "Given"] for fips_code in ("5009", "48001")
    ]
    write_csv(
        tmp_path / "given.csv",
        [STATION_MAPPING, *mapping_rows, ["SECOND", 0, 0, "", ""]],
    )
    io_options = f"--input {odd_dir} --output {tmp_path}"
    run(f"build station-map --primary-map {tmp_path}/given.csv {io_options}")
    stored_df = StoredTable(spark, f"{tmp_path}/station_county_map").read()
    station_mapping = {
        row.station_id: (row.fips_code, row.source) for row in stored_df.collect()
    }
    assert len(station_mapping) == stored_df.count()
    assert (station_mapping["INSIDE"], station_mapping["SECOND"]) == (
        ("05009", "fcc"),
        ("48003", "centroid"),
    )


def test_weather_with_stored_station_map_requires_only_observations(
    spark, run, odd_dir, tmp_path
):
    run(f"build station-map --input {odd_dir} --output {tmp_path}")
    run(f"export --table {tmp_path}/station_county_map --output {tmp_path}/map.csv")
    write_table(
        tmp_path / "in" / "weather_obs.parquet",
        "weather_obs",
        make_edge_case_rows()["weather_obs"],
    )
    options = f"--input {tmp_path}/in --station-map {tmp_path}"
    run(f"build weather {options}/station_county_map --output {tmp_path}")
    run(f"restate-weather {options}/map.csv --output {tmp_path}/restated")
    for name in ("weather_county_daily", "restated"):
        stored_df = StoredTable(spark, f"{tmp_path}/{name}").read().drop("restated")
        assert_same_rows(stored_df, run_sql(odd_dir, weather_sql.WEATHER_COUNTY_DAILY))


def test_published_tables_are_readable_as_plain_parquet(spark, run, odd_dir, tmp_path):
    assert "control_total" in run(f"publish --input {odd_dir} --output {tmp_path}")
    for name, sql in audits_sql.PROCESSED_TABLES.items():
        expected = run_sql(odd_dir, sql)
        actual_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_streaming_from_inbox_matches_sql(spark, run, odd_dir, tmp_path):
    table = "outage_readings"
    write_table(tmp_path / table / "first.parquet", table, make_edge_case_rows()[table])
    options = "--table-days 100 --state-partitions 2"
    run(
        f"stream outages {options} --inbox {tmp_path} --input {odd_dir} --output {tmp_path}/days"
    )
    stored_df = StoredTable(spark, f"{tmp_path}/days").read()
    assert_same_rows(stored_df, run_sql(odd_dir, outages_sql.OUTAGE_DAILY_ROLLUP))


def test_merging_overlapping_years(spark, run, odd_dir, tmp_path):
    for years in ("2014-2021", "2021-2023"):
        run(f"merge outages --years {years} --input {odd_dir} --output {tmp_path}")
    stored_df = (
        StoredTable(spark, str(tmp_path))
        .read()
        .drop("first_file_year", "last_file_year")
    )
    assert_same_rows(stored_df, run_sql(odd_dir, outages_sql.OUTAGE_DAILY_ROLLUP))


def test_multi_state_panel_matches_sql(spark, run, odd_dir, tmp_path):
    run(
        f"multi-state TX OK NM AR LA --years 2014-2024 --input {odd_dir} --output {tmp_path}"
    )
    stored_df = StoredTable(spark, f"{tmp_path}/multi_state_outage_panel").read()
    assert_same_rows(stored_df, run_sql(odd_dir, outages_sql.MULTI_STATE_OUTAGE_PANEL))


def test_sync_logs_missing_upstream_files_and_pending_downloads(run, tmp_path, caplog):
    manifest = [
        {"name": n, "size": 1, "download_url": n} for n in ("MCC.csv", "DQI.csv")
    ]
    (tmp_path / "manifest.json").write_text(json.dumps(manifest))
    (tmp_path / "MCC.csv").write_text("1")
    run(f"sync --years 2014 --manifest {tmp_path}/manifest.json --landing {tmp_path}")
    assert sorted(caplog.messages) == [
        "missing_upstream: name=coverage_history.csv",
        "missing_upstream: name=eaglei_outages_2014.csv",
        "to_fetch: name=DQI.csv",
    ]


@pytest.mark.parametrize("option", ["--state Atlantis", "--years 2020-2019"])
def test_rejects_invalid_study_options(run, option):
    with pytest.raises(SystemExit):
        run(f"build panel --input in --output out {option}")
