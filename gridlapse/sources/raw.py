"""Readers for the publishers' raw files. Each returns the columns of the matching input table.

Wherever a file is expected, a directory of part files with the same name is also accepted.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    substring,
)

from gridlapse import schemas
from gridlapse.functions.codes import pad_code
from gridlapse.functions.times import parse_reading_time
from gridlapse.runtime import materialize
from gridlapse.sources import file_names
from gridlapse.sources.delimited import SPLIT, read_csv_by_header, read_csv_by_position
from gridlapse.sources.filesystem import list_files, list_folder, qualify_path

log = logging.getLogger(__name__)

# `obs_seq` packs the year, the split index within that year, and the row index within the task.
_FIRST_YEAR = 1700
_SPLIT_BITS = 21
_ROW_BITS = 33


class YearlyFiles(NamedTuple):
    paths: list[str]
    skipped_years: list[int]


def find_yearly_files(
    spark: SparkSession, folder: str, templates: Sequence[str], years: range
) -> YearlyFiles:
    """Find each year's file using the first matching template, and report years with no file."""
    existing_names = {entry.name for entry in list_folder(spark, folder)}
    result = YearlyFiles([], [])
    for year in years:
        names = [
            name
            for name in (t.format(year=year) for t in templates)
            if name in existing_names
        ]
        if names:
            result.paths.append(f"{folder}/{names[0]}")
        else:
            result.skipped_years.append(year)
    if result.skipped_years:
        log.warning(
            "%s has no %s for %s; skipped", folder, templates[0], result.skipped_years
        )
    return result


def _year_from_file_name() -> Column:
    return (
        substring("published_name", -len("YYYY.csv"), 4)
        .try_cast("int")
        .alias("file_year")
    )


def read_outage_records(
    spark: SparkSession, folder: str, years: range, multiline: bool = False
) -> DataFrame:
    """Read outage readings with their source `file_name` and unparsed timestamp (`time_text`)."""
    paths = find_yearly_files(spark, folder, file_names.OUTAGE_FILES, years).paths
    schema = {**schemas.raw_file_schema("outage_readings"), "run_start_time": "string"}
    raw_time = col("run_start_time")
    file_name = col("published_name")
    return (
        read_csv_by_header(spark, paths, schema, {"customers_out": "sum"}, multiline)
        .select(
            *schema,
            _year_from_file_name(),
            file_name.alias("file_name"),
            raw_time.alias("time_text"),
        )
        .withColumn("run_start_time", parse_reading_time(raw_time))
    )


def read_outage_readings(
    spark: SparkSession, folder: str, years: range, multiline: bool = False
) -> DataFrame:
    """Read yearly outage files. Column order and time format vary; some name the count `sum`."""
    return read_outage_records(spark, folder, years, multiline).drop(
        "file_name", "time_text"
    )


def read_weather_obs(
    spark: SparkSession,
    folder: str,
    years: range,
    multiline: bool = False,
    where: Column | bool = True,
) -> DataFrame:
    """Read headerless yearly weather files. `obs_seq` increases by year, then line, but has gaps.

    Spark cannot push a filter down past the row numbering, so pass it as `where` for pushdown.
    """
    paths = find_yearly_files(spark, folder, [file_names.WEATHER_FILE], years).paths
    schema = schemas.raw_file_schema("weather_obs")
    split_index = col("first_split") + expr("split.file_block_start DIV split_bytes")
    year_offset = (col("file_year") - _FIRST_YEAR).cast("bigint")
    obs_seq = (year_offset * 2**_SPLIT_BITS + split_index) * 2**_ROW_BITS + col("row")
    return (
        read_csv_by_position(spark, paths, schema, multiline=multiline)
        .withColumn("file_year", _year_from_file_name())
        .where(lit(where))
        .withColumn("row", monotonically_increasing_id() % 2**_ROW_BITS)
        .join(
            _split_numbers(spark, folder, paths),
            expr("split.file_path = piece"),
            "left",
        )
        .select(obs_seq.alias("obs_seq"), *schema, "file_year")
    )


def _split_numbers(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    """Build a lookup of the first split index and the bytes per index for each part file (`piece`).

    Each year's bytes are mapped onto the full index range, so indexes are unique unless a year has
    over two million splits. The lookup has one row per file, like the listing Spark already holds.
    """
    files = (
        list_files(spark, paths)
        .select("_metadata.file_path", "path", "length")
        .collect()
    )
    root = qualify_path(spark, folder)
    sizes_by_year = defaultdict(dict)
    rows = []
    for part_file, path, size in sorted(files):
        sizes_by_year[path.removeprefix(root).split("/")[1]][part_file] = size
    for sizes in sizes_by_year.values():
        split_bytes = sum(sizes.values()) // (2**_SPLIT_BITS - len(sizes)) + 1
        first_split = 0
        for part_file, size in sizes.items():
            rows.append(
                {
                    "piece": part_file,
                    "first_split": first_split,
                    "split_bytes": split_bytes,
                }
            )
            first_split += size // split_bytes + 1
    schema = pa.schema(
        {"piece": pa.string(), "first_split": pa.int64(), "split_bytes": pa.int64()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def read_storm_events(spark: SparkSession, folder: str, years: range) -> DataFrame:
    """Read all revisions of the storm detail files for `years`, preserving multiline narratives."""
    pattern = file_names.STORM_FILE_PATTERN
    matches = (
        re.fullmatch(pattern, entry.name) for entry in list_folder(spark, folder)
    )
    year_by_file = {
        match[0]: int(match[1]) for match in matches if match and int(match[1]) in years
    }
    if skipped_years := sorted(set(years) - set(year_by_file.values())):
        log.warning("%s has no storm file for %s; skipped", folder, skipped_years)
    schema = schemas.raw_file_schema("storm_events")
    events = read_csv_by_header(
        spark, [f"{folder}/{name}" for name in year_by_file], schema, multiline=True
    )
    return events.select(*schema, col("published_name").alias("source_file"))


def read_station_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the fixed-width station catalog as lines numbered from 1.

    This avoids a global sort: positions are consecutive within a file split, so line numbers are
    derived from the row counts of preceding splits. The lines are materialized because they are used
    twice, and a second scan could split the files differently if the executor count changes.
    """
    position_expr = "monotonically_increasing_id() AS position"
    lines = materialize(
        spark.read.text(path).selectExpr(SPLIT, position_expr, "value AS line")
    )
    # This unpartitioned window holds only one row per split, not per line.
    cumulative_count = F.sum(count("*")).over(Window.orderBy("split"))
    offsets = lines.groupBy("split").agg(
        (cumulative_count - F.max("position")).alias("shift")
    )
    return lines.join(offsets, "split").selectExpr(
        "position + shift AS line_no", "line"
    )


def read_zone_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless, pipe-delimited mapping of forecast zones to counties."""
    schema = schemas.raw_file_schema("zone_crosswalk")
    return read_csv_by_position(
        spark, [path], schema, separator="|", multiline=True
    ).select(*schema)


def read_lookup(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read `county_customers`, `coverage_history` or `county_centroids` from CSV with a header."""
    schema = schemas.raw_file_schema(table_name)
    return read_csv_by_header(spark, [path], schema, multiline=True).select(*schema)


def read_station_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read a station-to-county CSV with a header, produced by a geocoder or an earlier export."""
    schema = schemas.STATION_MAPPING
    mapping = read_csv_by_header(spark, [path], schema, multiline=True).select(*schema)
    return mapping.withColumn("fips_code", pad_code("fips_code"))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the publisher's manifest, a JSON array. Malformed input fails instead of being empty."""
    schema = schemas.to_ddl(schemas.INPUTS["file_manifest"])
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the name and size of each landed file, including empty ones, without opening them."""
    files = [(e.name, e.size) for e in list_folder(spark, folder) if not e.is_folder]
    return spark.createDataFrame(files, schemas.to_ddl(schemas.INPUTS["landed_files"]))
