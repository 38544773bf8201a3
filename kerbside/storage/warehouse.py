"""Named Parquet tables that support full overwrites and partition-level updates."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    pmod,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from kerbside.operators.relational import create_literal_df
from kerbside.operators.spine import Period
from kerbside.session import parallelism, run_concurrently
from kerbside.storage import files
from kerbside.storage.publishing import commit_pending, publish
from kerbside.storage.scratch import new_scratch_folder

# Partition values are yyyymmdd (dd is 00 for monthly partitions) followed by a three-digit bucket
# number. The column is dropped on read.
PARTITION_COLUMN = "stored_part"
MAX_BUCKETS = 1000
CHANGES_DIR = "_changes"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme: by day or month, then optionally by hash bucket of a key."""

    day: Column
    monthly: bool = False
    key: str | None = None
    buckets: int = 1

    def part(self) -> Column:
        """Return the partition value expression. Rows with a null date get the lowest values."""
        month_key = year(self.day).cast("bigint") * 100 + month(self.day)
        date_key = coalesce(
            month_key * 100 + (0 if self.monthly else dayofmonth(self.day)), lit(0)
        )
        num_buckets = lit(min(self.buckets, MAX_BUCKETS))
        return date_key * MAX_BUCKETS + (
            pmod(xxhash64(self.key), num_buckets) if self.key else 0
        )


@dataclass(frozen=True)
class Warehouse:
    """The tables under a root URI. Overwriting a table also creates a temp view of the same name.

    Updatable tables are partitioned by day, and each day into ``key_buckets`` hash buckets. Choose
    that number so that a bucket fits one task, and do not change it once the tables exist.
    """

    spark: SparkSession
    root: str
    key_buckets: int = 1

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        return files.join_uri(self.root, name)

    def exists(self, name: str) -> bool:
        """Return whether a table exists, after finishing any interrupted commit."""
        commit_pending(self.spark, self.path(name))
        return files.exists(self.spark, self.path(name))

    def daily(self, day: Column, key: str) -> PartitionLayout:
        """Return the daily, bucketed partition layout for an updatable table."""
        return PartitionLayout(day, key=key, buckets=self.key_buckets)

    def layout_of(self, name: str, day: Column) -> PartitionLayout:
        """Infer the daily or monthly partition layout of an existing unbucketed table."""
        entries = files.names(self.spark, self.path(name)) if self.exists(name) else []
        partitions = [
            int(entry.partition("=")[2])
            for entry in entries
            if entry.startswith(PARTITION_COLUMN)
        ]
        return PartitionLayout(
            day,
            monthly=not any(partition // MAX_BUCKETS % 100 for partition in partitions),
        )

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        period: Period | None = None,
    ) -> DataFrame:
        """Read a table, dropping the partition column and underscore-prefixed metadata columns.

        Passing ``schema`` skips schema inference. With a ``period``, a partitioned table is pruned
        to the months that overlap it.
        """
        commit_pending(self.spark, self.path(name))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(self.path(name))
        if period and PARTITION_COLUMN in df.columns:
            start = PartitionLayout(lit(period.start), monthly=True)
            end = PartitionLayout(lit(period.end))
            df = df.filter(
                (col(PARTITION_COLUMN) >= start.part())
                & (col(PARTITION_COLUMN) < end.part())
            )
        return df.drop(
            PARTITION_COLUMN,
            *[column for column in df.columns if column.startswith("_")],
        )

    def read_all(
        self, names: Sequence[str], period: Period | None = None
    ) -> list[DataFrame]:
        """Read several tables, listing their files concurrently."""
        return run_concurrently(
            self.spark, *[partial(self.read, name, None, period) for name in names]
        )

    def create_views(self, names: Sequence[str]) -> None:
        """Create temp views for tables written by an earlier session, skipping missing ones."""
        existing_names = [name for name in names if self.exists(name)]
        for name, df in zip(existing_names, self.read_all(existing_names)):
            df.createOrReplaceTempView(name)

    def register(self, names: Sequence[str]) -> None:
        """Register the tables in the current database for all sessions that share the catalog.

        Each is registered as a view over the table's directory, so it reflects later overwrites.
        """
        database = _quote_identifier(self.spark.catalog.currentDatabase())
        for name, df in zip(names, self.read_all(names)):
            columns = ", ".join(map(_quote_identifier, df.columns))
            location = _quote_identifier(self.path(name))
            view_definition = f"{database}.{_quote_identifier(name)} AS SELECT {columns} FROM parquet.{location}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {view_definition}")

    def replace(
        self, name: str, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back. If the write fails, the old table is preserved.

        The rows are not repartitioned, so with a layout each task should hold few table partitions.
        """
        write_fn = (
            rows.write.parquet
            if layout is None
            else partial(_write_parts, rows, layout)
        )
        publish(self.spark, self.path(name), write_fn)
        written_df = self.read(name, rows.schema)
        written_df.createOrReplaceTempView(name)
        return written_df

    def replace_load(self, name: str, load_id: str, rows: DataFrame) -> None:
        """Overwrite the partition for ``load_id``, so that rerunning a load is idempotent."""
        writer = rows.withColumn("load_id", lit(load_id)).write.partitionBy("load_id")
        publish(self.spark, self.path(name), writer.parquet, parts_only=True)

    def parts_touched(
        self,
        name: str,
        schema: StructType,
        changes_df: DataFrame,
        layout: PartitionLayout,
    ) -> DataFrame:
        """Read the existing partitions affected by the changes, without listing any others."""
        # Safe to collect: the result is bounded by the number of dates times the number of buckets.
        partitions = (
            changes_df.select(layout.part()).distinct().collect()
            if self.exists(name)
            else []
        )
        partition_uris = [
            files.join_uri(self.path(name), f"{PARTITION_COLUMN}={value}")
            for (value,) in partitions
        ]
        existing_uris = [uri for uri in partition_uris if files.exists(self.spark, uri)]
        return self.spark.read.schema(schema).parquet(*existing_uris)

    def replace_parts(
        self, name: str, rows: DataFrame, layout: PartitionLayout, gather: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows``, which may be read from the table itself.

        With ``gather=False`` the rows are not repartitioned, so each table partition should
        already be concentrated in a few tasks.
        """
        output_df = repartition_for_write(rows, layout) if gather else rows
        write_fn = partial(_write_parts, output_df, layout, if_empty=False)
        publish(self.spark, self.path(name), write_fn, parts_only=True)
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)

    @contextmanager
    def staged(self, changes_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the changes from a staging directory that is deleted when the ``with`` block exits.

        Staging computes them only once and gives Spark accurate size statistics for join planning.
        """
        staging_uri = files.join_uri(self.root, CHANGES_DIR, uuid.uuid4().hex)
        try:
            changes_df.write.parquet(staging_uri)
            yield self.spark.read.schema(changes_df.schema).parquet(staging_uri)
        finally:
            files.remove(self.spark, staging_uri)

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        layout: PartitionLayout,
        merge_fn: MergeFunction,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        The merge function may insert and update rows. The table is created if it does not exist.
        """
        with self.staged(changes_df) as staged_df:
            self.merge_staged(name, staged_df, layout, merge_fn)

    def merge_staged(
        self,
        name: str,
        changes_df: DataFrame,
        layout: PartitionLayout,
        merge_fn: MergeFunction,
    ) -> None:
        """Like :meth:`merge`, for changes that the caller has already staged for reuse."""
        existing_df = self.parts_touched(name, changes_df.schema, changes_df, layout)
        self.replace_parts(name, merge_fn(existing_df, changes_df), layout)

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """Return ``(table_name, row_count, failure)`` per table; read errors go in ``failure``."""

        def count_rows(name: str) -> tuple[str, int | None, str | None]:
            try:
                return name, self.read(name).count(), None
            except (PySparkException, Py4JJavaError) as error:
                return name, None, " ".join(str(error).splitlines()[:2])

        counts = run_concurrently(
            self.spark, *[partial(count_rows, name) for name in names]
        )
        schema = "table_name string, row_count bigint, failure string"
        return create_literal_df(self.spark, counts, schema)


def upsert_by(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function for :meth:`Warehouse.merge` that upserts rows on ``keys``."""
    return lambda existing_df, changes_df: changes_df.unionByName(
        existing_df.join(changes_df, list(keys), "anti")
    )


def repartition_for_write(rows: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Repartition by the table's partition value to avoid small files. Large months are split."""
    keyed_df = rows.withColumn(PARTITION_COLUMN, layout.part())
    if layout.monthly:
        return keyed_df.hint("rebalance", PARTITION_COLUMN).drop(PARTITION_COLUMN)
    return keyed_df.repartition(parallelism(rows.sparkSession), PARTITION_COLUMN).drop(
        PARTITION_COLUMN
    )


def _write_parts(
    rows: DataFrame, layout: PartitionLayout, folder: str, if_empty: bool = True
) -> None:
    """Write partitioned Parquet. With ``if_empty``, an empty table gets a schema-only file."""
    rows.withColumn(PARTITION_COLUMN, layout.part()).write.parquet(
        folder, partitionBy=PARTITION_COLUMN, compression="zstd"
    )
    if if_empty and not any(
        PARTITION_COLUMN in name for name in files.names(rows.sparkSession, folder)
    ):
        rows.limit(0).write.parquet(files.join_uri(folder, f"{PARTITION_COLUMN}=0"))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
