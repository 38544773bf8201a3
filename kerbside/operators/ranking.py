"""Per-group ordering: skew-safe ranking, top-k and run detection (gaps and islands)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, spark_partition_id, when

from kerbside.operators.relational import count_by, join_null_safe
from kerbside.storage.scratch import materialize


def add_rank_counts(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``ahead`` and ``tied``, the counts of group rows sorting before and equal to each row.

    In ascending order, ``ahead + 1`` is the rank and ``ahead + (tied + 1) / 2`` the average rank.
    A window function would sort an entire group in one task. Instead, ties are counted first, the
    distinct values are range-partitioned, and each range is offset by the total of earlier ranges.
    """
    keys = [*group_by, *order_by]
    # Range bounds are sampled, so materialize to give both reads below the same partitioning.
    value_counts = materialize(
        count_by(df, keys, "tied")
        .repartitionByRange(*keys)
        .withColumn("range_no", spark_partition_id())
    )
    range_keys = [*group_by, "range_no"]
    range_window = Window.partitionBy(*group_by).orderBy("range_no")
    value_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    offsets = (
        value_counts.groupBy(*range_keys)
        .agg(F.sum("tied").alias("size"))
        .select(
            *range_keys,
            (F.sum("size").over(range_window) - col("size")).alias("offset"),
        )
    )
    local_ranks = value_counts.withColumn(
        "ahead", F.sum("tied").over(value_window) - col("tied")
    )
    global_ranks = join_null_safe(local_ranks, offsets, range_keys, "inner").select(
        *keys, (col("ahead") + col("offset")).alias("ahead"), "tied"
    )
    return join_null_safe(df, global_ranks, keys, "inner")


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``name``.

    Spark limits each group to ``k`` rows per task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= k)


def assign_run_ids(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    continues_run: Callable[[Callable[[str], Column]], Column],
    name: str = "run_no",
) -> DataFrame:
    """Number the runs of consecutive rows in each group, starting from 1.

    ``continues_run(lag)`` returns whether a row extends the current run, where ``lag(column)`` is
    that column's value in the previous row. Each group is sorted in a single task, so aggregate to
    one row per time step first; group size is then bounded by the length of the time range.
    """
    window = Window.partitionBy(*group_by).orderBy(order_by)
    is_same_run = continues_run(lambda column: lag(column).over(window))
    flagged_df = df.withColumn(name, when(is_same_run, 0).otherwise(1))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged_df.withColumn(name, F.sum(name).over(cumulative_window).cast("int"))
