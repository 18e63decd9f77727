"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Entry(NamedTuple):
    name: str
    is_folder: bool
    size: int


@lru_cache(maxsize=256)
def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_folder(spark: SparkSession, folder: str) -> list[Entry]:
    """List non-hidden entries sorted by name. Return an empty list if `folder` does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    entries = (
        Entry(status.getPath().getName(), status.isDirectory(), status.getLen())
        for status in fs.listStatus(jvm_path)
    )
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list non-empty files' `path`, `length` and `modificationTime` (metadata only)."""
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if `target` already exists."""
    fs, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def read_marker(spark: SparkSession, file: str) -> str:
    """Read a marker file as text."""
    fs, jvm_path = hadoop_path(spark, file)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_marker(spark: SparkSession, file: str, text: str) -> None:
    """Atomically create a marker file, failing if it already exists."""
    fs, jvm_path = hadoop_path(spark, file)
    _, temp_path = hadoop_path(
        spark, f"{file.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(jvm_path) or not fs.rename(temp_path, jvm_path):
        raise FileExistsError(f"{file} was written by another job")
