"""Filesystem, broadcast and Arrow batching helpers for Python tasks."""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4_000_000
ROW_OVERHEAD_BYTES = 256
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session sets its own limit.

    Each batch is copied several times off-heap, and neither the JVM nor Python releases that
    memory. The setting is not restored, because lazy evaluation runs after the operator returns.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI."""
    if not re.match(r"(?!file:)\w+://", uri):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object via cloudpickle, so that its class need not be installed on executors."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform``, in Arrow batches of a few megabytes."""
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_rows_by_size(
            transform(row for b in batches for row in b.to_pylist()), arrow_schema
        )

    return df.mapInArrow(map_partition, schema)


def batch_rows_by_size(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Batch rows by estimated byte size, since row sizes can vary by six orders of magnitude."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += ROW_OVERHEAD_BYTES + sum(
            len(v) for v in row.values() if isinstance(v, bytes | str)
        )
        if buffer_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
