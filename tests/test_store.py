import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor

from gridlapse import Delivery, StoredTable
from gridlapse.plans import builds
from gridlapse.plans.builds import export_csv
from gridlapse.runtime import scratch_folder, shared_root
from gridlapse.sources import store
from gridlapse.sources.releases import publish_parquet
from tests.comparing import assert_same_rows
from tests.sample_tables import create_df


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), floor(col("id") / 10))


def _ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_preserves_previous_version(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(50).where("assert_true(id < 49) IS NULL"), Delivery("bad")
        )
    assert _ids(table.read()) == [0, 1, 2] and not table.contains(Delivery("bad"))


def test_replace_supersedes_files_without_deleting_them(spark, table):
    table.replace(spark.range(3), Delivery("first"))
    previous_df, (partition_dir,) = table.read(), table.folders()
    table.replace(spark.range(1))
    assert _ids(table.read()) == [0] and not table.contains(Delivery("first"))
    assert table.superseded_folders() == [str(Path(partition_dir).parent)]
    table.replace(spark.range(0))
    assert _ids(table.read()) == [] and _ids(previous_df) == [0, 1, 2]


def test_replace_periods_overwrites_only_specified_partitions(spark, table):
    table.replace(spark.range(30))
    unchanged_dir = table.folders()[0]
    table.replace_periods(spark.range(25, 26), [1, 2])
    assert _ids(table.read()) == [*range(10), 25]
    assert _ids(table.read([2, 7])) == [25]
    assert unchanged_dir in table.folders()


def test_append_is_idempotent_per_batch(spark, table):
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), Delivery("feed", batch_id))
    assert _ids(table.read()) == [0, 1]


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(ValueError, match="cannot also take"):
        table.append(spark.range(3).selectExpr("int(id) AS id"), Delivery("narrower"))


def test_log_compacts_fragmented_partitions(spark, table, monkeypatch):
    monkeypatch.setattr(store, "_FOLDERS_PER_PERIOD", 2)
    for row_id in range(4):
        appended = table.log(spark.range(row_id, row_id + 1))
        assert (_ids(appended.rows), appended.periods) == ([row_id], [0])
    assert _ids(table.read()) == [0, 1, 2, 3] and len(table.folders()) == 2


def test_export_csv_sorts_across_part_files_and_overwrites_previous_export(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [' Peña, "La" ', "", None, "NA", "two\nlines"]
    rows = [
        (f"0{code}", names[d % 5], date(2014, 1, d))
        for d in range(1, 29)
        for code in "957"
    ]
    county_days_df = create_df(
        spark, rows, fips_code="string", county="string", date="date"
    )
    export_csv(county_days_df.limit(5), str(tmp_path))
    assert_same_rows(export_csv(county_days_df, str(tmp_path)), county_days_df)

    part_files = sorted(tmp_path.rglob("*.csv"))
    csv_rows = [
        row
        for p in part_files
        for row in csv.DictReader(p.read_text("utf-8").splitlines(True))
    ]
    assert len(part_files) > 1
    assert [(row["fips_code"], row["date"]) for row in csv_rows] == sorted(
        (c, str(d)) for c, _, d in rows
    )


def _create_county_days_df(spark, years):
    rows = [("48001", date(year, 5, 1)) for year in years]
    return create_df(spark, rows, fips_code="string", date="date")


def test_reading_one_year_of_daily_table_prunes_partitions(spark, tmp_path):
    all_years_df = builds.write_table(
        _create_county_days_df(spark, range(2014, 2018)), str(tmp_path), "days"
    )
    one_year_df = StoredTable(spark, f"{tmp_path}/days").read([2015])
    assert one_year_df.collect() == [("48001", date(2015, 5, 1))]
    assert (len(one_year_df.inputFiles()), len(all_years_df.inputFiles())) == (1, 4)


def test_parquet_reader_sees_only_latest_complete_release(spark, tmp_path):
    path = str(tmp_path / "days")
    publish_parquet(_create_county_days_df(spark, [2014, 2015]), path)
    publish_parquet(_create_county_days_df(spark, [2015, 2016]), path)
    with pytest.raises(PySparkException):
        publish_parquet(
            _create_county_days_df(spark, [2017]).where("assert_true(false) IS NULL"),
            path,
        )
    assert sorted(pq.read_table(path)["year"].to_pylist()) == [2015, 2016]

    publish_parquet(_create_county_days_df(spark, []), path)
    assert spark.read.parquet(path).select("fips_code", "date", "year").isEmpty()
    assert len(list(tmp_path.glob("_superseded/*/year=*"))) == 4


def test_publish_parquet_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        publish_parquet(_create_county_days_df(spark, [2014]), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_scratch_folders_are_unique_and_under_shared_root(spark):
    assert scratch_folder(spark, "test").startswith(shared_root(spark))
    assert scratch_folder(spark, "test") != scratch_folder(spark, "test")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
