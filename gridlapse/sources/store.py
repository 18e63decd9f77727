"""Versioned output tables with atomic commits, so an interrupted job never exposes partial results.

Spark writes each change to a new directory under `data/`. A commit marker under `versions/` then
lists the table's data directories and applied deliveries. Readers use the latest marker, so
uncommitted directories are never read. No files are overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridlapse.sources import filesystem

Periods = Collection[int | str]

_PERIOD = "period"
_WHOLE_TABLE = "all"
_FOLDERS_PER_PERIOD = 32


@dataclass(frozen=True)
class Delivery:
    """Idempotency key for an input batch. A stream uses one `name` and an increasing `number`."""

    name: str
    number: int = 0


class AppendedBatch(NamedTuple):
    rows: DataFrame
    periods: list[int]


@dataclass
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    deliveries: dict[str, int] = field(default_factory=dict)
    period_days: int | None = None


class StoredTable:
    """A versioned Parquet table that supports one writer at a time.

    If `period` is set to an integer expression such as `F.year("date")`, rows are partitioned by
    it, and a change reads and rewrites only the affected partitions. If the period length is
    configurable, pass it as `period_days`; opening the table with a different length then fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Column | None = None,
        period_days: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.period = period
        self.period_days = period_days
        if (
            period_days is not None
            and self.exists()
            and self._current().period_days != period_days
        ):
            raise ValueError(
                f"{self.path} is not filed in periods of {period_days} days"
            )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def contains(self, delivery: Delivery) -> bool:
        """Return whether the delivery has already been applied."""
        return self.last_number(delivery.name) >= delivery.number

    def last_number(self, name: str) -> int:
        """Return the latest committed delivery number for `name`, or -1 if there is none."""
        return self._current().deliveries.get(name, -1)

    def folders(self) -> list[str]:
        """Return the current version's data directories, for external readers."""
        return self._locate(self._current(), None)

    def superseded_folders(self) -> list[str]:
        """Return unreferenced data directories. They may be deleted while no job reads or writes."""
        entries = filesystem.list_folder(self.spark, f"{self.path}/data")
        active = {
            name.split("/")[0]
            for names in self._current().folders.values()
            for name in names
        }
        return [
            f"{self.path}/data/{entry.name}"
            for entry in entries
            if entry.name not in active
        ]

    def periods_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of `rows`."""
        return sorted(row[0] for row in rows.select(self.period).distinct().collect())

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read the current snapshot, optionally only `periods`. Later writes do not affect it."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._scan(
            StructType.fromJson(version.schema), self._locate(version, periods)
        )

    def replace(self, rows: DataFrame, delivery: Delivery | None = None) -> None:
        """Overwrite the table with `rows` and reset its delivery history."""
        self._publish(_Version(self._current().number), rows, delivery)

    def append(self, rows: DataFrame, delivery: Delivery) -> None:
        """Append `rows`, unless the delivery is already applied."""
        if not self.contains(delivery):
            self._publish(self._gathered(), rows, delivery)

    def log(self, rows: DataFrame) -> AppendedBatch:
        """Append `rows` and return the stored batch. Readers must tolerate duplicates."""
        new_folders = self._publish(self._gathered(), rows, None)
        stored_df = self._scan(
            rows.schema, [f"{self.path}/data/{name}" for name in new_folders.values()]
        )
        return AppendedBatch(stored_df, [int(period) for period in new_folders])

    def replace_periods(
        self, rows: DataFrame, periods: Periods, delivery: Delivery | None = None
    ) -> None:
        """Overwrite the given partitions with `rows`, unless the delivery is already applied."""
        if delivery is not None and self.contains(delivery):
            return
        version = self._current()
        for period in periods:
            version.folders.pop(str(period), None)
        self._publish(version, rows, delivery)

    def _publish(
        self, version: _Version, rows: DataFrame, delivery: Delivery | None
    ) -> dict[str, str]:
        """Write `rows` and commit on top of `version`. Return the new directories by partition."""
        if version.folders:
            table_schema = StructType.fromJson(version.schema)
            new_schema = rows.schema
            if table_schema.simpleString() != new_schema.simpleString():
                raise ValueError(
                    f"{self.path} holds {table_schema}, and cannot also take {new_schema}"
                )
        version.number += 1
        version.period_days = self.period_days
        version.schema = rows.schema.toNullable().jsonValue()
        if delivery is not None:
            version.deliveries[delivery.name] = delivery.number
        name = f"{version.number:010d}-{uuid.uuid4().hex[:8]}"
        self._write(rows, f"{self.path}/data/{name}")
        new_folders = {_WHOLE_TABLE: name}
        if self.period is not None:
            entries = filesystem.list_folder(self.spark, f"{self.path}/data/{name}")
            new_folders = {
                e.name.removeprefix(f"{_PERIOD}="): f"{name}/{e.name}" for e in entries
            }
        for period, folder in new_folders.items():
            version.folders.setdefault(period, []).append(folder)
        marker_path = self._marker(version.number)
        filesystem.publish_marker(self.spark, marker_path, json.dumps(asdict(version)))
        return new_folders

    def _write(self, rows: DataFrame, folder: str) -> None:
        if self.period is None:
            rows.write.parquet(folder)
        else:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            rebalanced_df = rows.withColumn(_PERIOD, self.period).hint(
                "rebalance", _PERIOD
            )
            rebalanced_df.write.partitionBy(_PERIOD).parquet(folder)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _marker(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010d}.json"

    def _current(self) -> _Version:
        """Load the latest version. Numbers are contiguous, so galloping search avoids a listing."""
        latest, step = 0, 1
        while step:
            if filesystem.exists(self.spark, self._marker(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest == 0:
            return _Version()
        return _Version(
            **json.loads(filesystem.read_marker(self.spark, self._marker(latest)))
        )

    def _gathered(self) -> _Version:
        """Compact partitions fragmented by many appends, then return the current version."""
        folders = self._current().folders
        if fragmented := [
            p for p, names in folders.items() if len(names) >= _FOLDERS_PER_PERIOD
        ]:
            self.replace_periods(self.read(fragmented), fragmented)
        return self._current()

    def _locate(self, version: _Version, periods: Periods | None) -> list[str]:
        selected = (
            version.folders if periods is None else sorted({str(p) for p in periods})
        )
        return [
            f"{self.path}/data/{name}"
            for p in selected
            for name in version.folders.get(p, ())
        ]
