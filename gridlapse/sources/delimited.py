"""Readers for the publishers' CSV dialect: quotes escaped by doubling, and empty or `NA` for null.

A path may be a file or a directory of part files. Each path is scanned separately, because Spark
applies a schema by position and headers vary between files. Two metadata columns are added:

- `published_name`: the path's base name. It is a literal in each scan, so filtering on it is free.
- `split`: the `file_path` and `file_block_start` of the file split that the row was read from.

`multiline` allows line breaks inside quotes, at the cost of reading each file in a single task.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from gridlapse.functions.numbers import nan_to_null, parse_count
from gridlapse.runtime import map_concurrently
from gridlapse.schemas import ColumnTypes

log = logging.getLogger(__name__)

SPLIT = "struct(_metadata.file_path, _metadata.file_block_start) AS split"

_CSV_OPTIONS = {"escape": '"', "nullValue": "NA", "emptyValue": "NA"}


def _scan_text(
    spark: SparkSession, path: str | None, columns: Sequence[str], **options: str | bool
) -> DataFrame:
    """Read one path with all columns as strings. Return an empty DataFrame if `path` is None."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    file_name = (path or "").rstrip("/").rpartition("/")[2]
    return spark.read.csv(path or [], schema, **_CSV_OPTIONS, **options).select(
        "*", lit(file_name).alias("published_name"), expr(SPLIT)
    )


def _union_and_cast(
    spark: SparkSession, dfs: Sequence[DataFrame], schema: ColumnTypes
) -> DataFrame:
    """Union `dfs` and cast them to `schema`. Invalid values become null; no rows are dropped."""

    def cast_column(col: Column, dtype: str) -> Column:
        if dtype == "bigint":
            return parse_count(col)
        return (
            nan_to_null(col.try_cast(dtype))
            if dtype == "double"
            else col.try_cast(dtype)
        )

    raw_df = reduce(
        DataFrame.unionByName, dfs or [_scan_text(spark, None, list(schema))]
    )
    typed_cols = [
        cast_column(F.col(name), dtype).alias(name) for name, dtype in schema.items()
    ]
    return raw_df.select(*typed_cols, "published_name", "split")


def read_csv_by_position(
    spark: SparkSession,
    paths: Sequence[str],
    schema: ColumnTypes,
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read headerless CSV files, matching columns to `schema` by position."""
    options = {"sep": separator, "multiLine": multiline}
    if multiline:
        # Otherwise Spark infers the line separator from the first line break, even inside quotes.
        options["lineSep"] = "\n"
    return _union_and_cast(
        spark, [_scan_text(spark, p, list(schema), **options) for p in paths], schema
    )


def read_csv_by_header(
    spark: SparkSession,
    paths: Sequence[str],
    schema: ColumnTypes,
    aliases: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, matching columns to `schema` by header name, ignoring case and order.

    A missing column falls back to its alias if the file has one, and is null otherwise.
    Part files in a directory must have the same header. An empty file yields no rows.
    """
    aliases = aliases or {}
    options = {"header": True, "enforceSchema": False, "multiLine": multiline}

    def read_path(path: str) -> DataFrame | None:
        header = spark.read.csv(path, header=True, **_CSV_OPTIONS).columns
        if not header:
            return None
        header_map = {name.lower(): name for name in header}
        source_cols = {
            name: header_map.get(name) or header_map.get(aliases.get(name))
            for name in schema
        }
        if not any(source_cols.values()):
            raise ValueError(
                f"{path} has the header {header}, with none of {list(schema)}"
            )
        if missing_cols := [name for name in schema if not source_cols[name]]:
            log.warning("%s has no column %s; read as null", path, missing_cols)
        raw_df = _scan_text(spark, path, header, **options)
        select_exprs = [
            f"{source_cols[name] or 'string(NULL)'} AS {name}" for name in schema
        ]
        return raw_df.selectExpr(*select_exprs, "published_name", "split")

    dfs = map_concurrently(spark, read_path, paths)
    return _union_and_cast(spark, [df for df in dfs if df is not None], schema)
