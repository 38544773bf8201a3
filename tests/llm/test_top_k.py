"""Test the three-phase top-k inner product search against a brute-force reference."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

from kerbside.llm.top_k import nearest_embeddings, find_top_inner_products
from tests.llm.corpora import create_df, write_corpus

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("shards, largest, k", [(2, 200, 5), (3, 1, 4), (5, 2**28, 1)])
def test_search_matches_brute_force(spark, shards, largest, k):
    """Components in [-1, 1] cause frequent ties; those up to 2^28 give scores beyond double precision."""
    rng = random.Random(shards)
    vectors = [[rng.randint(-largest, largest) for _ in range(8)] for _ in range(300)]
    vectors += [vectors[0]] * 150 + [[0] * 8] * 9 + [[], [largest], [-largest] * 11] * 3
    rng.shuffle(vectors)
    candidates = list(enumerate(vectors, -20))
    queries = candidates[::6] + [(900, [0] * 8), (901, []), (902, [1])]
    input_dfs = (
        create_df(spark, rows, VECTORS_SCHEMA) for rows in (queries, candidates)
    )
    actual_df = find_top_inner_products(*input_dfs, k, shards, rows_per_block=50)
    assert sorted(map(tuple, actual_df.collect())) == brute_force_top_k(
        queries, candidates, k
    )


def test_handles_few_candidates_negative_scores_and_invalid_vectors(spark, tmp_path):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [-0.5, 0.0]),
        (1, [-0.5, 0.0]),
        (2, [0.0, 0.0039]),
    ]
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
    ]
    corpus_dir = write_corpus(
        tmp_path, embeddings=[*valid_rows, *invalid_rows, (None, [1.0, 1.0])]
    )
    actual = nearest_embeddings(spark, corpus_dir).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 2, 0), (0, 2, 1, -128 * 256)]


def test_raises_on_int64_score_overflow(spark):
    vectors_df = create_df(spark, [(0, [2**40]), (1, [2**41])], VECTORS_SCHEMA)
    with pytest.raises(PySparkException, match="64 bits"):
        find_top_inner_products(vectors_df, vectors_df).collect()
