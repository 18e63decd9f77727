"""Sorted CSV exports for spreadsheets and notebooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridlapse.sources.releases import publish_folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Reading with a null token that never occurs distinguishes quoted empty strings from null fields.
_UNUSED_NULL_TOKEN = "\0null\0"


def read_export(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read exported CSV with `schema`, failing on a mismatched header or a malformed record."""
    return spark.read.schema(schema).csv(
        paths,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=_UNUSED_NULL_TOKEN,
        **_CSV_OPTIONS,
    )


def publish_csv(df: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Publish `df` as CSV with headers, sorted by `sort_cols` across part files in name order."""
    writer = df.orderBy(*sort_cols).write
    publish_folder(
        df.sparkSession, path, lambda folder: writer.csv(folder, **_CSV_OPTIONS)
    )
