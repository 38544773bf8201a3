"""General-purpose DataFrame helpers for schemas, aggregation, joins and partitioning."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from kerbside.functions.numbers import parse_as
from kerbside.functions.text import classify, empty_as_null
from kerbside.session import parallelism


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Inline a few rows in the query plan. ``createDataFrame`` would start Python workers."""
    structs = [struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.tvf.inline(array(*structs))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, resolving names case-insensitively.

    Missing columns are null, extra columns are dropped, and values that fail to cast become null.
    """
    source_fields = {field.name.lower(): field for field in df.schema}

    def cast_field(target_field: StructField) -> Column:
        source_field = source_fields.get(target_field.name.lower())
        if source_field is None:
            return lit(None).cast(target_field.dataType)
        if isinstance(source_field.dataType, StringType):
            return parse_as(quoted_col(source_field.name), target_field.dataType)
        return quoted_col(source_field.name).try_cast(target_field.dataType)

    return df.select([cast_field(field).alias(field.name) for field in schema])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    first, *rest = dfs
    # spark.range returns a typed Dataset, which accepts no extra columns until after a select.
    return reduce(lambda acc, df: acc.unionByName(df, True), rest, first.select("*"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    This is an aggregation, so each task shuffles one row per key however often the key occurs.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("last")
    return df.groupBy(*keys).agg(latest).select(*keys, "last.*").select(df.columns)


def count_by(df: DataFrame, keys: Sequence[Column | str], name: str) -> DataFrame:
    """Count the rows per key into the column ``name``."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def sum_by(
    df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per key, keeping their column names."""
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def fill_nulls_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with zero in the given columns only."""
    return df.withColumns({name: coalesce(name, lit(0)) for name in columns})


def split_valid(
    df: DataFrame, checks: Sequence[tuple[Column, str]]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows. Rejected rows get their first failure as ``reason``."""
    checked_df = df.withColumn("reason", classify(checks))
    is_valid = col("reason").isNull()
    return checked_df.filter(is_valid).drop("reason"), checked_df.filter(~is_valid)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def exclude_keys(aggregated_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the aggregated rows whose key is not in ``keys_df``, which must be distinct.

    Spark may push an anti join below the aggregation, which would shuffle every row of a hot key
    to one task. An outer join is not pushed down, so one is used instead.
    """
    flagged_df = aggregated_df.join(
        keys_df.withColumn("_is_listed", lit(True)), keys_df.columns, "left"
    )
    return flagged_df.filter(isnull("_is_listed")).select(aggregated_df.columns)


def fill_from_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    column: str,
    default: str | None = None,
) -> DataFrame:
    """Fill null or empty values of ``column`` from a lookup table with one row per key.

    A null lookup value yields null. ``default`` applies only to keys missing from the lookup.
    """
    wrapped_df = lookup_df.select(on, struct(column).alias("_answer"))
    lookup_struct = col("_answer")
    lookup_value = when(lookup_struct.isNull(), default).otherwise(
        lookup_struct[column]
    )
    filled_value = coalesce(empty_as_null(column), lookup_value)
    return (
        df.join(wrapped_df, on, "left")
        .withColumn(column, filled_value)
        .select(df.columns)
    )


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Force the given columns (all by default) to be evaluated before any downstream filter.

    Spark pushes a filter below a projection by inlining the projected expression, including for
    the null checks it infers from joins. That would parse each date or JSON body several times.
    A single-row generator blocks predicate pushdown at negligible cost.
    """
    columns = columns or df.columns
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns))))


def spread(df: DataFrame) -> DataFrame:
    """Repartition evenly across the cluster ahead of an expensive per-row step."""
    return df.repartition(parallelism(df.sparkSession))


def compute_num_partitions(df: DataFrame, rows_per_task: int) -> int:
    """Return the partition count for at most ``rows_per_task`` rows each, at least one per core.

    Spark coalesces small shuffle partitions but does not split large ones for a sort or an
    aggregation. This triggers a count, which is cheap for a stored table.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / rows_per_task))
