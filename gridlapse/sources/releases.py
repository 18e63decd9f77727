"""Publish tables to fixed paths, so that consumers need only a path and a file format.

A release is written to a staging directory and renamed into place, so readers never see partial or
mixed output. The previous release is archived under `_superseded`. Directory renames are atomic on
HDFS and local disks; on object stores, publish only when there are no active readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from gridlapse.sources import filesystem

_RELEASE_MARKER = "_RELEASE"


def publish_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call `write_fn` with a new staging directory, then rename that directory to `path`.

    Only a previous release or an empty directory is replaced. Anything else at `path` is an error.
    """
    path = filesystem.qualify_path(spark, path)
    parent, _, name = path.rpartition("/")
    has_release = filesystem.exists(spark, f"{path}/{_RELEASE_MARKER}")
    if not has_release and filesystem.list_folder(spark, path):
        raise FileExistsError(f"{path} holds files that are not an earlier release")
    release_id = f"{name}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{parent}/_drafts/{release_id}"
    write_fn(staging_dir)
    filesystem.publish_marker(spark, f"{staging_dir}/{_RELEASE_MARKER}", "")
    if filesystem.exists(spark, path):
        filesystem.rename(spark, path, f"{parent}/_superseded/{release_id}")
    filesystem.rename(spark, staging_dir, path)


def publish_parquet(df: DataFrame, path: str) -> None:
    """Publish `df` as Parquet, partitioned by `year` if it has a `date` column."""

    def write_parquet(folder: str) -> None:
        if "date" not in df.columns:
            df.write.parquet(folder)
            return
        df_with_year = df.withColumn("year", year("date"))
        df_with_year.hint("rebalance", "year").write.partitionBy("year").parquet(folder)
        if not filesystem.list_folder(df.sparkSession, folder):
            # An empty DataFrame writes no partitions, so add an empty file to preserve the schema.
            df_with_year.limit(0).write.parquet(folder, mode="append")

    publish_folder(df.sparkSession, path, write_parquet)
