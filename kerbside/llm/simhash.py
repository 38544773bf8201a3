"""Near-duplicate document detection with SimHash and pigeonhole blocking.

Two fingerprints that differ in at most d bits agree on at least one of any d + 1 disjoint blocks
(Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Fingerprints are
therefore self-joined on each block, and candidate pairs are verified by Hamming distance.

The same property holds for the remaining bits within a bucket. Oversized buckets are therefore
split recursively, which bounds the join size without missing any pair. This handles both large
clusters of near duplicates and corpora so large that every first-level bucket is oversized.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from kerbside.llm.corpus import document_key, read_table, row_struct, sanitize_text
from kerbside.llm.shingles import iter_shingle_hashes
from kerbside.llm.task_io import configure_arrow_batch_size
from kerbside.operators.components import connected_components
from kerbside.operators.joins import salted_join
from kerbside.operators.relational import count_by, union_all
from kerbside.storage.scratch import materialize_to_table

FINGERPRINT_BITS = 64
WORDS_PER_SHINGLE = 3
MAX_DISTANCE = 2
ROWS_PER_BUCKET = 256


def simhash(text: Column, words_per_shingle: int = WORDS_PER_SHINGLE) -> Column:
    """Return the bits set in over half of a text's shingle hashes as a bigint, or 0 if no words."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _majority_bits(text.as_py() or b"", words_per_shingle) for text in texts
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def find_similar_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Return ``(source, target)`` for distinct ``fingerprint`` values within the Hamming distance.

    A pair appears once per bucket that contains it. ``rows_per_bucket`` only affects performance.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    fingerprint = col("fingerprint")
    num_blocks = max_distance + 1
    bucketed_df = fingerprints_df.select(
        fingerprint, lit(0).alias("bucket"), fingerprint.alias("free")
    )
    remaining_bits = FINGERPRINT_BITS
    small_bucket_dfs = []
    while remaining_bits >= num_blocks:
        block_bits = remaining_bits // max(num_blocks, 2)
        bucketed_df = _split_buckets(bucketed_df, num_blocks, block_bits)
        remaining_bits = remaining_bits - block_bits
        sizes_df = count_by(bucketed_df, ["bucket"], "size")
        oversized_df = materialize_to_table(
            sizes_df.filter(col("size") > rows_per_bucket).select("bucket")
        )
        if oversized_df.isEmpty():
            break
        small_bucket_dfs.append(bucketed_df.join(oversized_df, "bucket", "anti"))
        bucketed_df = materialize_to_table(
            bucketed_df.join(oversized_df, "bucket", "semi")
        )

    members_df = union_all([*small_bucket_dfs, bucketed_df]).select(
        "bucket", "fingerprint"
    )
    source, target = col("source"), col("target")
    return (
        members_df.toDF("bucket", "source")
        .join(members_df.toDF("bucket", "target"), "bucket")
        .filter(
            (source < target) & (bit_count(source.bitwiseXOR(target)) <= max_distance)
        )
        .select(source, target)
    )


def group_near_duplicates(
    docs_df: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates, returning ``(key, fingerprint, leader)`` per ``(doc_id, text)`` row.

    ``leader`` is the minimum document key in the connected component of similar fingerprints. Null
    and blank texts have fingerprint 0 and are clustered like any other. Duplicate rows are
    preserved, a null ID is the leader only if its cluster has no other IDs, and empty input gives
    empty output.
    """
    configure_arrow_batch_size(docs_df.sparkSession)
    fingerprint = simhash(sanitize_text(), words_per_shingle).alias("fingerprint")
    fingerprints_df = materialize_to_table(docs_df.select(document_key(), fingerprint))
    distinct_df = materialize_to_table(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components_df = connected_components(find_similar_pairs(distinct_df, max_distance))
    clustered_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    clustered_df = materialize_to_table(
        clustered_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    leaders_df = clustered_df.groupBy("component").agg(F.min("first").alias("leader"))
    leader_lookup_df = materialize_to_table(
        salted_join(clustered_df, leaders_df, ["component"]).select(
            "fingerprint", "leader"
        )
    )
    return salted_join(fingerprints_df, leader_lookup_df, ["fingerprint"]).select(
        "key", "fingerprint", "leader"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster, with all its columns."""
    clusters_df = group_near_duplicates(docs_df, words_per_shingle, max_distance)
    leaders_df = materialize_to_table(
        clusters_df.select(col("leader").alias("key")).distinct()
    )
    # Match the materialized key's type, as a cast in the join would shuffle the texts again.
    key = document_key().cast(leaders_df.schema["key"].dataType).alias("key")
    deduplicated_df = docs_df.select(key, row_struct()).dropDuplicates(["key"])
    return deduplicated_df.join(leaders_df, "key").select("row.*")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ID in its near-duplicate cluster."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "key.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def _majority_bits(text: bytes, words_per_shingle: int) -> bytes:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for hashes in iter_shingle_hashes(text, words_per_shingle):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _split_buckets(df: DataFrame, num_blocks: int, block_bits: int) -> DataFrame:
    """Explode to one row per block of ``free``, with its sub-bucket and that block removed."""
    remaining = col("free")

    def build_sub_bucket(block_index: int) -> Column:
        start = block_index * block_bits
        block_value = shiftrightunsigned(remaining, start).bitwiseAND(
            (1 << block_bits) - 1
        )
        low_mask = (1 << start) - 1
        high_bits = shiftrightunsigned(remaining, block_bits).bitwiseAND(~low_mask)
        return struct(
            xxhash64("bucket", lit(block_index), block_value).alias("bucket"),
            high_bits.bitwiseOR(remaining.bitwiseAND(low_mask)).alias("free"),
        )

    return df.select(
        "fingerprint", inline(array(*map(build_sub_bucket, range(num_blocks))))
    )
