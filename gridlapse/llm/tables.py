"""Corpus table schemas and helpers for selecting rows by key, fold or label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, make_valid_utf8, xxhash64

from gridlapse.llm.columns import document_key, get_unused_column_name
from gridlapse.operators.frames import broadcast_if_small

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, selecting and casting the columns in its schema."""
    columns = [
        col(name).cast(data_type) for name, data_type in SCHEMAS[table_name].items()
    ]
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(*columns)


def filter_by_key(documents: DataFrame, keys_df: DataFrame, keep: bool) -> DataFrame:
    """Semi-join documents to `keys_df` on `document_key() == key`, or anti-join if `keep` is false."""
    key_col_name = get_unused_column_name(documents)
    lookup_df = broadcast_if_small(keys_df.select(col("key").alias(key_col_name)))
    return documents.join(
        lookup_df, document_key() == col(key_col_name), "semi" if keep else "anti"
    )


def in_fold(n_folds: int, fold_index: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `n_folds` is `fold_index`; null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold_index


def sample_labelled_examples(
    documents: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents, returning `doc_id`, `text` and a 0/1 `label`.

    Sampling is deterministic and depends only on the ids. Rows with a null id, text or label are
    excluded, as are ids with conflicting labels. If an id has several texts, the first in sort
    order is used. Examples are deduplicated by text and label, keeping the smallest id.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", col(label_col).cast("int").alias("label"))
        .where(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(col("label") == col("highest"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", "text")
        .where(col("text").isNotNull())
        .join(broadcast_if_small(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(make_valid_utf8(F.min("text")).alias("text"))
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
