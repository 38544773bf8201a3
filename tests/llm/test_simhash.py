"""Test SimHash fingerprints and connected components against a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm.shingles import iter_shingle_hashes
from kerbside.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    simhash_components,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def reference_shingle_hashes(text: str | None, size: int = 3) -> list[int]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - size + 1, bool(words)))
    return [
        xxhash.xxh64_intdigest(" ".join(words[n : n + size]).encode(), 42)
        for n in starts
    ]


def reference_fingerprint(text: str | None) -> int:
    hashes = reference_shingle_hashes(text)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@given(st.text(" \t\nabAÉ", max_size=60), st.integers(1, 5), st.integers(1, 20))
def test_shingle_hashes_are_independent_of_block_size(text, size, block_bytes):
    blocks = iter_shingle_hashes(text.encode(), size, block_bytes)
    assert [int(h) for block in blocks for h in block] == reference_shingle_hashes(
        text, size
    )


@pytest.mark.parametrize(
    "max_distance, rows_per_bucket", [(0, 4), (1, 1), (2, 8), (3, 60)]
)
def test_splitting_skewed_buckets_preserves_all_pairs(
    spark, max_distance, rows_per_bucket
):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 4)) for n in range(240)
    ]
    unsigned_values = {centres[n % 3] ^ mask for n, mask in enumerate(flip_masks)}
    values = sorted(np.array(list(unsigned_values), np.uint64).view(np.int64).tolist())
    fingerprints_df = create_df(spark, zip(values), "fingerprint bigint")
    pairs_df = find_similar_pairs(fingerprints_df, max_distance, rows_per_bucket)
    assert set(map(tuple, pairs_df.collect())) == {
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def test_components_match_brute_force(spark, tmp_path):
    words = generate_text(0, 900).split()
    overlapping_texts = [" ".join(words[3 * n : 3 * n + 700]) for n in range(40)]
    texts = [
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 30)] * 20,
        generate_text(1, 30).upper(),
        generate_text(2, 30_000),
    ]
    docs = [(1000 - 7 * n, text) for n, text in enumerate(texts)]
    docs += [docs[0], (None, overlapping_texts[5]), (None, generate_text(3, 9))]

    fingerprints = [reference_fingerprint(text) for _, text in docs]
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(set(fingerprints), 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fingerprint: int) -> int | None:
        doc_ids = [
            doc[0]
            for doc, other in zip(docs, fingerprints)
            if other in components[fingerprint]
        ]
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    actual_df = simhash_components(spark, write_corpus(tmp_path, documents=docs))
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        (doc[0], f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc, fingerprint in zip(docs, fingerprints)
    )


def test_deduplication_keeps_one_row_per_component_of_any_size(spark):
    rows = [(n, generate_text(1, 20)) for n in range(5, 3000)] + [
        (1, None),
        (2, ""),
        (None, generate_text(4, 20)),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows + [(3, generate_text(2, 20))] * 3)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(
        (row.doc_id, row.key) for row in deduplicated_df.collect()
    ) == Counter((doc_id, "key") for doc_id in (1, 3, 5, None))
