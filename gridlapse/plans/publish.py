"""Publish the four processed tables to fixed paths for external consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlapse.plans.builds import processed_tables
from gridlapse.plans.datasets import Datasets
from gridlapse.reports.output_audits import control_totals
from gridlapse.runtime import map_concurrently
from gridlapse.sources.releases import publish_parquet


def publish(datasets: Datasets, output_dir: str) -> DataFrame:
    """Publish each table to `<output_dir>/<table>`, read it back and return control totals."""
    spark = datasets.spark
    tables = processed_tables(datasets)

    def publish_table(name: str) -> tuple[str, DataFrame]:
        publish_parquet(tables[name], f"{output_dir}/{name}")
        return name, spark.read.parquet(f"{output_dir}/{name}")

    return control_totals(dict(map_concurrently(spark, publish_table, tables)))
