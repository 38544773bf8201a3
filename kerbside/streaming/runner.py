"""Shared streaming utilities: file sources, checkpointing, and backfilling from a table.

No job sets a watermark, because complaints can arrive years late and none may be dropped. State
is therefore kept on disk in RocksDB. Every job writes absolute values rather than increments, so
reprocessing a micro-batch after a restart is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside import schemas
from kerbside.session import temporary_settings
from kerbside.storage import files
from kerbside.storage.scratch import new_scratch_folder
from kerbside.storage.tables import ParquetTables
from kerbside.storage.warehouse import Warehouse

PROGRESS_TABLE = "stream_progress"

STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}
_START_LOCK = Lock()


def read_feed(
    source: ParquetTables, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's incoming Parquet files as a stream, using its declared schema."""
    reader = source.spark.readStream.schema(schemas.TABLES[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source.path(table_name))


@dataclass(frozen=True)
class Runner:
    """Starts streaming queries that store their output and checkpoints in one warehouse.

    With a trigger interval in ``every``, such as ``"5 minutes"``, queries keep running. Otherwise
    they process the available data and stop, and the next run resumes from the checkpoint.
    ``state_partitions`` defaults to the session's shuffle partition count and cannot be changed
    after the first run.
    """

    warehouse: Warehouse
    every: str | None = None
    state_partitions: int | None = None

    def update(
        self, name: str, stream_df: DataFrame, batch_fn: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new and updated rows to ``batch_fn``."""
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: batch_fn(batch_df)
        )
        return self._start(name, writer)

    def append(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Start a query that appends each row to a table exactly once."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.warehouse.path(name)
        )
        return self._start(name, writer)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_uri = files.join_uri(self.warehouse.path(PROGRESS_TABLE), name)
        settings = dict(STREAM_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session configuration when it starts.
        with _START_LOCK, temporary_settings(self.warehouse.spark, settings):
            return (
                writer.option("checkpointLocation", checkpoint_uri)
                .trigger(**trigger)
                .start()
            )


def await_all_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def backfill(
    spark: SparkSession,
    start_job: Callable[..., Sequence[StreamingQuery]],
    loads: Mapping[str, Sequence[DataFrame]],
) -> Warehouse:
    """Replay each table's loads through a streaming job into a new warehouse.

    ``start_job`` takes a :class:`Runner` and one streaming DataFrame per table. The job stops after
    each load and restarts from its checkpoint for the next.
    """
    num_cores = spark.sparkContext.defaultParallelism
    runner = Runner(Warehouse.scratch(spark), state_partitions=num_cores)
    source = ParquetTables(spark, new_scratch_folder(spark, "inbox"))
    for load_dfs in zip(*loads.values(), strict=True):
        for table_name, load_df in zip(loads, load_dfs):
            load_df.write.mode("append").parquet(source.path(table_name))
        await_all_streams(
            start_job(runner, *[read_feed(source, table_name) for table_name in loads])
        )
    return runner.warehouse
