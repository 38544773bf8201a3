"""Fuzzy string join on edit distance that avoids a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from kerbside.operators.joins import salted_join


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    text_cols: tuple[str, str],
    max_edits: int,
) -> DataFrame:
    """Return distinct pairs that match on ``keys`` and are at most ``max_edits`` edits apart.

    The Levenshtein distance between the ``text_cols`` is added as ``edits``.

    Each right string is split into ``max_edits + 1`` segments, at least one of which must appear
    unchanged and at a nearby offset in a matching left string (Li, Deng, Wang and Feng,
    "Pass-Join", 2011). Candidate pairs come from a join on the right string's length and one
    segment, with frequent segments salted. The distance is computed only for those candidates.
    """

    def hash_segment(text_col: str, length_diff: int, index: int, shift: int) -> Column:
        length = F.length(text_col) - length_diff
        start, end = (
            floor(length * n / (max_edits + 1)).cast("int") for n in (index, index + 1)
        )
        return xxhash64(
            length, lit(index), substring(text_col, start + shift + 1, end - start)
        )

    # Some unchanged segment has no more edits than segments before it, and likewise after it.
    # This bounds the shifts that need to be probed.
    left_hashes = [
        hash_segment(text_cols[0], length_diff, index, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for index in range(max_edits + 1)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]
    right_hashes = [
        hash_segment(text_cols[1], 0, index, 0) for index in range(max_edits + 1)
    ]
    candidates_df = salted_join(
        left.withColumn("segment", explode(array_distinct(array(*left_hashes)))),
        right.withColumn("segment", explode(array(*right_hashes))),
        [*keys, "segment"],
    )
    scored_df = candidates_df.drop("segment").withColumn(
        "edits", levenshtein(*text_cols, max_edits)
    )
    return scored_df.filter(col("edits") >= 0).distinct()
