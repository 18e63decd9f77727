"""Helpers for running vectorized code on executors over size-bounded batches of text."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import gridlapse
from gridlapse.llm.arrays import get_bytes_and_offsets, iter_chunks
from gridlapse.runtime import scratch_folder
from gridlapse.sources.filesystem import hadoop_path

SLICE_BYTES = 5 << 20

# Spark defaults to 64 MiB batches, and every task holds several copies across the JVM and Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_PREPARED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size if none is configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute the zipped package source via the shared scratch directory, once per SparkContext."""
    package_dir = Path(gridlapse.__file__).parent
    if spark.sparkContext in _PREPARED_CONTEXTS or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    fs, path = hadoop_path(spark, f"{scratch_folder(spark, 'package')}.zip")
    stream = fs.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def plain_texts(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Convert a text column to a contiguous string array, replacing nulls with empty strings."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.cast(pa.string()).fill_null("")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most `slice_bytes`. A longer text gets its own slice."""
    return iter_chunks(get_bytes_and_offsets(texts)[1], slice_bytes)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of `text` as an Arrow UDF, producing a column of `return_type`.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """
    prepare_executors(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in map(plain_texts, batches):
            for chunk in iter_text_slices(texts, slice_bytes):
                yield func(texts[chunk])
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)(make_valid_utf8("text"))


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run `mapInArrow` over size-bounded slices of rows, sanitizing `text` as in `apply_text_udf`."""
    prepare_executors(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"], slice_bytes)
        )
        for result in func(sliced_batches):
            yield result
            pa.default_memory_pool().release_unused()

    sanitized_text = make_valid_utf8(coalesce("text", lit("")))
    return df.withColumn("text", sanitized_text).mapInArrow(process_batches, schema)
