"""Resumable full rebuild of the four processed tables."""

from __future__ import annotations

import hashlib
import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, xxhash64

from gridlapse.plans import builds
from gridlapse.plans.builds import (
    COUNTY_STORMS,
    COUNTY_WEATHER,
    OUTAGE_PANEL,
    STATION_MAP,
)
from gridlapse.plans.datasets import Datasets
from gridlapse.reports.output_audits import table_summary
from gridlapse.runtime import map_concurrently
from gridlapse.sources.filesystem import list_files, qualify_path
from gridlapse.sources.store import Delivery, StoredTable

log = logging.getLogger(__name__)

# Tables within a stage are built concurrently. County weather depends on the stored station map.
_STAGES = ((OUTAGE_PANEL, STATION_MAP), (COUNTY_WEATHER, COUNTY_STORMS))


def _checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28,0)")
    return tuple(df.agg(count("*"), F.sum(row_hash)).first())


def _fingerprint(datasets: Datasets, output_dir: str) -> str:
    """Hash the build's dependencies: study and input options, supplied map and file metadata."""
    output_pattern = (
        re.escape(qualify_path(datasets.spark, output_dir)) + "/[^/]+/(data|versions)/"
    )
    input_files = list_files(datasets.spark, [datasets.inputs.path]).where(
        ~col("path").rlike(output_pattern)
    )
    options = {
        name: value for name, value in vars(datasets.inputs).items() if name != "spark"
    }
    checksums = [
        _checksum(df) for df in (input_files, datasets.primary_map) if df is not None
    ]
    return hashlib.sha256(
        repr((datasets.study, options, checksums)).encode()
    ).hexdigest()[:16]


def rebuild(
    datasets: Datasets, output_dir: str, stop_after: str | None = None
) -> DataFrame:
    """Build all four tables and return a summary of the stored output.

    An interrupted run is resumed if the options are the same and no input file's name, size or
    modification time has changed. Otherwise, including after a completed run, all tables are
    rebuilt. `stop_after` ends the run once the stage containing that table completes.
    """
    tables = {
        name: StoredTable(datasets.spark, f"{output_dir}/{name}")
        for stage in _STAGES
        for name in stage
    }
    if stop_after not in (None, *tables):
        raise ValueError(
            f"stop_after must be one of {list(tables)}, got {stop_after!r}"
        )
    fingerprint = _fingerprint(datasets, output_dir)
    run_numbers = {table.last_number(fingerprint) for table in tables.values()}
    should_resume = len(run_numbers) > 1
    delivery = Delivery(
        fingerprint, max(run_numbers) if should_resume else max(run_numbers) + 1
    )

    def build_weather() -> builds.JobResult:
        return builds.build_weather(
            datasets.with_stored_map(tables[STATION_MAP].read()), output_dir, delivery
        )

    jobs = {
        OUTAGE_PANEL: lambda: builds.build_outage_panel(datasets, output_dir, delivery),
        STATION_MAP: lambda: builds.build_station_map(datasets, output_dir, delivery),
        COUNTY_WEATHER: build_weather,
        COUNTY_STORMS: lambda: builds.build_storms(datasets, output_dir, delivery),
    }

    def load_or_build(name: str) -> DataFrame:
        if tables[name].contains(delivery):
            log.info("%s is already finished", name)
            return tables[name].read()
        return jobs[name]().table

    completed: dict[str, DataFrame] = {}
    for stage in _STAGES:
        completed.update(
            zip(
                stage,
                map_concurrently(datasets.spark, load_or_build, stage),
                strict=True,
            )
        )
        if stop_after in stage:
            break
    return table_summary(completed)
