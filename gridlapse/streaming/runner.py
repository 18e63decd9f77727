"""Write a stream to a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridlapse import schemas
from gridlapse.sources.store import Delivery, StoredTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the declared schema for `table_name`."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.INPUTS[table_name]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


@dataclass(frozen=True)
class StreamingTable:
    """A stored table and its source stream.

    Spark replays an unfinished batch with the same batch ID, and the table records its committed
    batch IDs, so no batch is lost or applied twice. The checkpoint is stored in the table's
    directory because neither is valid without the other.
    """

    table: StoredTable
    stream: DataFrame
    merge: Callable[[DataFrame, Delivery], None]

    def start(
        self, state_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the query, with a trigger such as `processingTime="15 minutes"`.

        The first run fixes the number of state stores at `state_partitions`, which defaults to the
        session's shuffle partition count. Each store adds a small overhead to every batch.
        """
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}/checkpoint")
            .foreachBatch(
                lambda batch, batch_id: self.merge(batch, Delivery("stream", batch_id))
            )
        )
        conf = self.stream.sparkSession.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, state_partitions or original_partitions)
        try:
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all currently available data, then stop."""
        query = self.start(state_partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
