"""Tests for one-permutation MinHash, validated against exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbside.llm.minhash import EMPTY_BIN, MinHasher, densify, fingerprint_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def jaccard(left: str, right: str) -> float:
    a, b = (set(zip(*[text.split()[n:] for n in range(5)])) for text in (left, right))
    return len(a & b) / len(a | b)


def estimate_similarities(
    spark, pairs: list[tuple[str, str]], hasher: MinHasher
) -> np.ndarray:
    fingerprints = [hasher.fingerprint(col(name)) for name in "ab"]
    estimates_df = create_df(spark, pairs, "a string, b string").select(
        hasher.likeness(*fingerprints)
    )
    return np.array([row[0] for row in estimates_df.collect()])


@pytest.mark.parametrize(
    "bits_per_bin, words", [(4, 1500), (4, 24), (1, 200), (32, 200)]
)
def test_similarity_estimate_is_unbiased(spark, bits_per_bin, words):
    """With 24 words, densification fills nearly every bin; with one bit, half match by chance."""
    shared_prefixes = [generate_text(n, words * 3 // 4) for n in range(150)]
    pairs = [
        (
            f"{text} {generate_text(1000 + n, words // 4)}",
            f"{text} {generate_text(2000 + n, words // 4)}",
        )
        for n, text in enumerate(shared_prefixes)
    ]
    estimates = estimate_similarities(
        spark, pairs, MinHasher(bits_per_bin=bits_per_bin)
    )
    errors = estimates - [jaccard(*pair) for pair in pairs]
    assert abs(errors.mean()) < 0.012
    assert errors.std() < (0.07 if bits_per_bin == 1 else 0.045)


def test_unrelated_short_texts_have_low_similarity(spark):
    pairs = [(f"word{n}", f"other{n}") for n in range(200)] + [("", "word")]
    assert estimate_similarities(spark, pairs, MinHasher()).max() < 0.1


def test_densify_fills_empty_bins_uniformly_from_non_empty_bins():
    minima = np.full(1024, EMPTY_BIN)
    minima[[7, 8]] = 11, 22
    modified = minima.copy()
    modified[8] = 33
    dense = densify(minima)
    assert (dense != EMPTY_BIN).all() and dense[[7, 8]].tolist() == [11, 22]
    assert 0.45 < (dense == densify(modified)).mean() < 0.55


def test_fingerprints_full_text_of_every_edge_case_row(spark):
    long_text = generate_text(0, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        f"{long_text} {generate_text(1, 20_000)}",
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*enumerate(texts), (None, "one"), (None, "one")])
    )
    result_df = fingerprint_documents(docs_df)
    fingerprints = [tuple(row.fingerprint) for row in result_df.collect()]
    assert [fingerprints.index(fp) for fp in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        4,
        7,
        8,
        3,
        3,
    ]
    assert {len(fp) for fp in fingerprints} == {16}
    assert "Exchange" not in get_executed_plan(result_df)
    assert fingerprint_documents(create_df(spark, [])).collect() == []


def test_rejects_bin_count_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        MinHasher(bins=10)
