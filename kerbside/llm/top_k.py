"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Vector components are partitioned round-robin across m shards, so each score is the sum of m partial
scores computed in separate tasks (Cao and Wang, "Efficient top-k query calculation in distributed
networks", 2004).

1. Each task emits its top partial scores. These can be negative, so a partial sum is not a lower
   bound. Instead, the emitted candidates are scored exactly, and the k-th best is a safe cutoff.
2. The cutoff is sent to all tasks, which emit every partial score of at least cutoff / m. A
   candidate that no task emits cannot reach the cutoff.
3. Candidates emitted by every shard raise the cutoff. The rest are pruned if their upper bound
   falls short of it, and are otherwise scored exactly in the task that holds their block.

Each task processes a tile: one shard of a query block and a candidate block. Task memory is bounded
by the block size, and vectors and cutoffs are never collected on one node. Every pair is still
scored, so the cost is O(queries * candidates). Entries are shuffled as one list per query and tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    inline,
    isnotnull,
    lit,
    max_by,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.corpus import read_table
from kerbside.operators.ranking import top_k_per_group
from kerbside.storage.scratch import materialize_to_table

SHARDS = 2
ROWS_PER_BLOCK = 4096
QUERY_BATCH_SIZE = 128
SHORTLIST_FACTOR = 16
QUERY_SPACING = 50

PAIR_KEYS = ["query_id", "vec_id"]
TILE_QUERY_FIELDS = {"query_id": pa.int64(), "block": pa.int32(), "shard": pa.int32()}
ENTRY_COLUMNS = ["vec_id", "score", "threshold"]
ENTRY_LISTS_SCHEMA = pa.schema(
    TILE_QUERY_FIELDS | dict.fromkeys(ENTRY_COLUMNS, pa.list_(pa.int64()))
)
EXACT_SCORES_SCHEMA = pa.schema(dict.fromkeys([*PAIR_KEYS, "score"], pa.int64()))
MAX_SCORE = 2**62


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shards: int = SHARDS,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top k candidates as ``(query_id, rank, vec_id, score)``.

    Both inputs have an integer ``vec_id`` and an integer array ``vector``. A query never matches
    its own ID, ties are broken by smaller ID, and a query with fewer than k candidates gets them
    all. Rows with a null ID, vector or component are ignored. Duplicate IDs are deduplicated,
    keeping the minimum vector. Shorter vectors are zero-padded, empty input gives empty output, and
    scores that could exceed 2^62 raise an error.
    """
    # Among identical vectors, only the first k + 1 by ID can appear in any query's results.
    candidates = top_k_per_group(
        _prepare_vectors(candidates), ["vector"], ["vec_id"], k + 1, "copy_no"
    )
    grid = _TileGrid.of(_prepare_vectors(queries), candidates, shards, rows_per_block)

    local_top_k_df = _explode_entries(
        grid.ask(grid.queries, partial(_select_top_entries, k))
    )
    shortlist_df = _select_top_k(local_top_k_df, SHORTLIST_FACTOR * k, "shard")
    top_k_df = materialize_to_table(_select_top_k(grid.resolve(shortlist_df, k), k))

    query_cutoffs_df = grid.queries.join(_compute_cutoffs(top_k_df), "query_id")
    partial_sums_df = _sum_partial_scores(
        grid.ask(query_cutoffs_df, partial(_select_entries_by_threshold, shards))
    )

    missing_shards = shards - col("seen")
    top_k_df = materialize_to_table(
        _merge_top_k(top_k_df, partial_sums_df.filter(missing_shards == 0), k)
    )
    upper_bound = col("score") + missing_shards * (col("threshold") - 1)
    required_score = col("cutoff") + (col("vec_id") > col("cutoff_id")).cast("int")
    incomplete_df = partial_sums_df.filter(missing_shards > 0).join(
        _compute_cutoffs(top_k_df), "query_id"
    )
    exact_scores_df = grid.resolve(
        incomplete_df.filter(upper_bound >= required_score), k
    )
    return _merge_top_k(top_k_df, exact_scores_df, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of every 50th embedding, by quantized inner product."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select("vec_id", quantize("embedding").alias("vector"))
    return find_top_inner_products(
        vectors_df.filter(col("vec_id") % QUERY_SPACING == 0), vectors_df
    )


@dataclass(frozen=True)
class _TileGrid:
    """Queries and candidates, partitioned into tiles of one query block by one candidate block."""

    queries: DataFrame
    candidates: DataFrame
    shards: int
    query_blocks: int
    blocks: int

    @classmethod
    def of(
        cls, queries: DataFrame, candidates: DataFrame, shards: int, rows_per_block: int
    ) -> _TileGrid:
        materialized_dfs = [
            materialize_to_table(df.select("vec_id", "vector"))
            for df in (queries, candidates)
        ]
        block_counts = [
            max(ceil(df.count() / rows_per_block), 1) for df in materialized_dfs
        ]
        return cls(
            materialized_dfs[0].withColumnRenamed("vec_id", "query_id"),
            materialized_dfs[1],
            shards,
            *block_counts,
        )

    def ask(self, queries: DataFrame, choose: Callable) -> DataFrame:
        """Compute partial scores and return the entries ``choose`` selects per query and tile."""
        requests = self._sharded(queries).withColumn(
            "block", _explode_range(self.blocks)
        )
        candidates = self._sharded(self.candidates)
        score_fn = partial(_score_tile, choose)
        return self._in_tiles(
            requests, candidates, score_fn, ENTRY_LISTS_SCHEMA, "shard"
        )

    def resolve(self, pairs_df: DataFrame, k: int) -> DataFrame:
        """Compute exact scores for the given pairs and return the top k per query and block."""
        candidate_ids_df = pairs_df.groupBy("query_id", "block").agg(
            collect_list("vec_id").alias("wanted")
        )
        requests = candidate_ids_df.join(self.queries, "query_id")
        return self._in_tiles(
            requests,
            self.candidates,
            partial(_lookup_tile_scores, k),
            EXACT_SCORES_SCHEMA,
        )

    def _sharded(self, df: DataFrame) -> DataFrame:
        subvector = F.filter(
            "vector", lambda _, position: position % self.shards == col("shard")
        )
        return df.withColumn("shard", _explode_range(self.shards)).withColumn(
            "vector", subvector
        )

    def _in_tiles(
        self,
        requests: DataFrame,
        candidates: DataFrame,
        score_fn: Callable,
        schema: pa.Schema,
        *extra_keys: str,
    ) -> DataFrame:
        requests = requests.withColumn(
            "query_block", _block_index("query_id", self.query_blocks)
        )
        candidates = candidates.withColumn("block", _block_index("vec_id", self.blocks))
        candidates = candidates.withColumn(
            "query_block", _explode_range(self.query_blocks)
        )

        def process_tile(tile_requests: pa.Table, block: pa.Table) -> pa.Table:
            if not tile_requests.num_rows or not block.num_rows:
                return schema.empty_table()
            block = block.sort_by("vec_id")
            ids = block["vec_id"].to_numpy()
            candidate_matrix = _to_matrix(block["vector"].combine_chunks())
            results = (
                score_fn(batch, ids, candidate_matrix)
                for batch in tile_requests.to_batches(QUERY_BATCH_SIZE)
            )
            return pa.Table.from_batches(results, schema)

        tile_keys = ["query_block", "block", *extra_keys]
        cogrouped = requests.groupBy(*tile_keys).cogroup(candidates.groupBy(*tile_keys))
        return cogrouped.applyInArrow(process_tile, from_arrow_schema(schema))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vec_id = col("vec_id").cast("bigint")
    vector = col("vector").cast("array<bigint>")
    valid_df = df.filter(vec_id.isNotNull() & forall(vector, isnotnull))
    return valid_df.groupBy(vec_id.alias("vec_id")).agg(F.min(vector).alias("vector"))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _block_index(id_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(id_col), lit(num_blocks)).cast("int")


def _explode_entries(entry_lists_df: DataFrame) -> DataFrame:
    return entry_lists_df.select(*TILE_QUERY_FIELDS, inline(arrays_zip(*ENTRY_COLUMNS)))


def _sum_partial_scores(entry_lists_df: DataFrame) -> DataFrame:
    """Sum each pair's partial scores, and count the shards that emitted one as ``seen``.

    The lists are repartitioned before being exploded, so the aggregation needs no further shuffle.
    """
    entries_df = _explode_entries(entry_lists_df.repartition("query_id", "block"))
    return materialize_to_table(
        entries_df.groupBy(*PAIR_KEYS, "block").agg(
            F.sum("score").alias("score"),
            F.count("*").alias("seen"),
            F.max("threshold").alias("threshold"),
        )
    )


def _select_top_k(scores: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    return top_k_per_group(
        scores, ["query_id", *extra_keys], [desc("score"), "vec_id"], k, "rank"
    )


def _merge_top_k(top_k_df: DataFrame, exact_scores_df: DataFrame, k: int) -> DataFrame:
    """Merge additional exact scores into each query's current top k."""
    return _select_top_k(
        top_k_df.drop("rank")
        .union(exact_scores_df.select(*PAIR_KEYS, "score"))
        .distinct(),
        k,
    )


def _compute_cutoffs(top_k_df: DataFrame) -> DataFrame:
    return top_k_df.groupBy("query_id").agg(
        F.min("score").alias("cutoff"), max_by("vec_id", "rank").alias("cutoff_id")
    )


def _score_tile(
    choose: Callable, requests: pa.RecordBatch, ids: np.ndarray, candidates: np.ndarray
) -> pa.RecordBatch:
    query_ids = requests["query_id"].to_numpy()
    scores = _inner_products(_to_matrix(requests["vector"]), candidates)
    scores[query_ids[:, None] == ids] = -MAX_SCORE
    rows, columns, thresholds = choose(requests, ids, scores)
    is_not_self = query_ids[rows] != ids[columns]
    offsets = np.searchsorted(rows[is_not_self], np.arange(len(query_ids) + 1))
    entries = ids[columns], scores[rows, columns], thresholds
    entry_lists = [
        pa.ListArray.from_arrays(offsets, values[is_not_self]) for values in entries
    ]
    key_arrays = [requests[name] for name in TILE_QUERY_FIELDS]
    return pa.record_batch(
        [*key_arrays, *entry_lists], schema=ENTRY_LISTS_SCHEMA
    ).filter(np.diff(offsets) > 0)


def _select_top_entries(
    k: int, requests: pa.RecordBatch, ids: np.ndarray, scores: np.ndarray
) -> tuple:
    """Phase 1: select each query's top k partial scores, breaking ties by column (ID) order."""
    k = min(k, len(ids))
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_scores
    is_tied = scores == kth_scores
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    rows, columns = np.nonzero(
        is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
    return rows, columns, kth_scores[rows, 0]


def _select_entries_by_threshold(
    shards: int, requests: pa.RecordBatch, ids: np.ndarray, scores: np.ndarray
) -> tuple:
    """Phase 2: select the partial scores that meet the per-shard threshold.

    IDs above ``cutoff_id`` must strictly exceed the cutoff, which avoids emitting many ties.
    """
    cutoff, cutoff_id = (
        requests[name].to_numpy()[:, None] for name in ("cutoff", "cutoff_id")
    )
    thresholds = np.where(ids > cutoff_id, cutoff // shards + 1, -(-cutoff // shards))
    rows, columns = np.nonzero(scores >= thresholds)
    return rows, columns, thresholds[rows, columns]


def _lookup_tile_scores(
    k: int, requests: pa.RecordBatch, ids: np.ndarray, candidates: np.ndarray
) -> pa.RecordBatch:
    """Compute exact top-k scores for phases 1 and 3. The stable sort breaks ties by smaller ID."""
    query_ids = requests["query_id"].to_numpy()
    vectors = _to_matrix(requests["vector"])
    results = []
    for query_id, vector, requested_ids in zip(query_ids, vectors, requests["wanted"]):
        candidate_ids = np.unique(requested_ids.values.to_numpy())
        [scores] = _inner_products(
            vector[None], candidates[np.searchsorted(ids, candidate_ids)]
        )
        top_indices = np.argsort(-scores, kind="stable")[:k]
        results.append(
            [
                np.full(len(top_indices), query_id),
                candidate_ids[top_indices],
                scores[top_indices],
            ]
        )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*results)], schema=EXACT_SCORES_SCHEMA
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using faster float64 matmul when 53-bit precision suffices."""
    num_dims = min(left.shape[1], right.shape[1])
    left = left[:, :num_dims]
    right = right[:, :num_dims]
    score_bound = (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    )
    if score_bound >= MAX_SCORE:
        raise OverflowError(
            "the inner products of these vectors may not fit in 64 bits"
        )
    dtype = np.float64 if score_bound < 2**52 else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)
