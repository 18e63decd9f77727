"""Convert raw files to Parquet inputs so the text is parsed once for all downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlapse import schemas
from gridlapse.operators import intake
from gridlapse.operators.frames import union_all
from gridlapse.plans.builds import JobResult, log_reports
from gridlapse.plans.datasets import Datasets
from gridlapse.runtime import map_concurrently, materialize
from gridlapse.sources.inputs import TableFolder

_FILE_LISTINGS = ("file_manifest", "landed_files")


def ingest(datasets: Datasets, output_dir: str) -> TableFolder:
    """Write a study's raw inputs to `output_dir` as Parquet. The tables must not already exist."""

    def ingest_table(table_name: str) -> None:
        datasets.source(table_name).write.parquet(f"{output_dir}/{table_name}.parquet")

    map_concurrently(
        datasets.spark,
        ingest_table,
        schemas.INPUTS.keys() - {*intake.SOURCES, *_FILE_LISTINGS},
    )
    ingest_yearly_files(datasets, output_dir)
    return TableFolder(datasets.spark, output_dir)


def ingest_yearly_files(datasets: Datasets, output_dir: str) -> JobResult:
    """Write the outage, weather and storm records in one scan each, and report ingest counts.

    Each table is partitioned by `fate` (ingest status) and `file_year`. `fate=stored` holds the
    study's records with a typed `time`. `fate=quarantined` holds those whose time cannot be parsed,
    with their `file_name` and `time_text`. All other records go to `fate=outside`, so the tables
    can be reused for other studies.
    """

    def ingest_table(table_name: str) -> DataFrame:
        records = datasets.fates(table_name)
        path = f"{output_dir}/{table_name}.parquet"
        records.write.partitionBy("fate", "file_year").parquet(path)
        written = datasets.spark.read.schema(records.schema).parquet(path)
        return intake.summarize_ingest_counts(
            written, intake.SOURCES[table_name], datasets.study.years
        )

    file_counts = materialize(
        union_all(map_concurrently(datasets.spark, ingest_table, intake.SOURCES))
    )
    return JobResult(file_counts, log_reports(files=file_counts))
