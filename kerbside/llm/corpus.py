"""Shared helpers for corpus operators: table loading, document keys and deterministic sampling.

Each operator reads only the columns it needs. Operators that pass rows through wrap them in a
struct, so all other columns are preserved regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from kerbside.storage.files import join_uri

# Bytes of text a task processes at a time. Kept small because intermediate arrays are much larger.
SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join_uri(data_dir, f"{name}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and malformed UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a compact, non-null struct key that identifies a document.

    Rows share a key if they match on ``doc_id``, text and ``extra_cols``. Keys sort by id, with
    null ids last.
    """
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id"),
        xxhash64(sanitize_text(), *extra_cols).alias("content"),
    ).alias("key")


def row_struct() -> Column:
    """Wrap all columns in a struct that can be expanded with ``select("row.*")``."""
    return struct("*").alias("row")


def uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def sample_rows(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return a deterministic random sample of ``max_rows`` rows, or all rows if there are fewer.

    The input is first filtered to about twice the sample size, so the final sort and limit stay
    small regardless of the number of partitions.
    """
    random_value = uniform(lit(seed), *df.columns)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(max_rows)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each about ``target_bytes`` plus at most one text.

    Python workers are reused across tasks, so unused Arrow memory is released after each slice.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    for bounds in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield slice(*bounds)
        pa.default_memory_pool().release_unused()
