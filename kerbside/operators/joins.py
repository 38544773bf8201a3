"""Join helpers for skewed keys and broadcast hints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kerbside.operators.relational import union_all
from kerbside.session import parallelism
from kerbside.storage.scratch import materialize

ROWS_PER_SALT_BUCKET = 2_000
MOST_BROADCAST_ROWS = 200_000


def choose_join_hint(row_count: int) -> str:
    """Return the join hint for a DataFrame with at most ``row_count`` narrow rows.

    Without a hint, Spark broadcasts whichever side it estimates to be small. The estimate is based
    on compressed file sizes and ignores ``explode``, so that side may not fit in memory.
    """
    return "broadcast" if row_count <= MOST_BROADCAST_ROWS else "merge"


def prepare_lookup_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize a narrow, usually small lookup for reuse in joins, or return None if it is empty.

    The broadcast hint is applied only if a row count confirms that the lookup is small.
    """
    row_count = df.count()
    if not row_count:
        return None
    return materialize(df).hint(choose_join_hint(row_count))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    keep_unmatched: bool = False,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a many-to-many equi-join with skewed keys salted: inner, or left if ``keep_unmatched``.

    Spark's skew handling looks at the size of the join input, so it misses keys that are moderate
    on both sides but produce a huge output. Here the rows of a skewed key are salted into buckets
    on both sides, and each pair of buckets is joined separately. The salt is a hash of the row, so
    each side should include an ID that distinguishes otherwise identical rows.

    Detecting skew takes one pass over the key columns. If there is none, this is a plain join.
    """
    keys, how = list(keys), "left" if keep_unmatched else "inner"
    skewed_keys = prepare_lookup_if_nonempty(
        _find_skewed_keys(left, right, keys, rows_per_slice)
    )
    if skewed_keys is None:
        return left.join(right, keys, how)

    salted_keys = [*keys, "left_slice", "right_slice"]
    shared_skewed_keys = skewed_keys.filter(
        (col("left_slices") > 0) & (col("right_slices") > 0)
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), col(f"{side}_slices"))
        other_salts = explode(sequence(lit(0), col(f"{other_side}_slices") - 1))
        return (
            df.join(shared_skewed_keys, keys)
            .withColumn(f"{side}_slice", salt)
            .withColumn(f"{other_side}_slice", other_salts)
            .drop("left_slices", "right_slices")
            .repartition(parallelism(df.sparkSession), *salted_keys)
        )

    unsalted_df = left.join(shared_skewed_keys, keys, "anti").join(
        right.join(skewed_keys, keys, "anti"), keys, how
    )
    salted_df = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), salted_keys
    )
    return unsalted_df.unionByName(salted_df.drop("left_slice", "right_slice"))


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: list[str], rows_per_slice: int
) -> DataFrame:
    """Return keys that need multiple salt buckets on either side, with each side's bucket count."""
    is_left = col("is_left")
    keys_df = union_all(
        df.select(*keys, lit(flag).alias("is_left"))
        for df, flag in ((left, True), (right, False))
    )
    return (
        keys_df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            ceil(count_if(is_left) / rows_per_slice).alias("left_slices"),
            ceil(count_if(~is_left) / rows_per_slice).alias("right_slices"),
        )
        .filter(greatest("left_slices", "right_slices") > 1)
    )
