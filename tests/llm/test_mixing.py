"""Tests for resampling sources to match target mixture weights."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, lit

from kerbside.llm.mixing import (
    MOST_BROADCAST_BYTES,
    pivotal_round,
    plan_mixture,
    source_mixture,
    compute_source_targets,
    apply_mixture_plan,
)
from tests.llm.corpora import create_df, with_conflicting_columns, write_corpus

SOURCE_SIZES_SCHEMA = "source string, source_size bigint"


def make_document(doc_id: int | None, num_words: int, source: str | None) -> tuple:
    return doc_id, "word\N{NO-BREAK SPACE}\x1c\x0b" * num_words, "en", source


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    """Z, a, é and null have weights 5, 2, 1 and 5. Z is capped first, a after redistribution."""
    sizes_df = create_df(
        spark, [(None, 440), ("é", 500), ("a", 50), ("Z", 10)], SOURCE_SIZES_SCHEMA
    )
    targets = (
        compute_source_targets(sizes_df, (5, 2, 1), 1.0, 3)
        .select("source", "target")
        .collect()
    )
    assert dict(targets) == pytest.approx(
        {"Z": 30, "a": 150, "é": 820 / 6, None: 820 * 5 / 6}
    )


def test_caps_targets_with_weights_table_and_infeasible_budget(spark):
    sizes_df = create_df(spark, [("a", 10), ("b", 20), (None, 30)], SOURCE_SIZES_SCHEMA)
    weights_df = create_df(
        spark, [("a", 1.0), (None, 9.0), ("z", 5.0)], "source string, weight double"
    )
    targets = (
        compute_source_targets(sizes_df, weights_df, 10.0, 2)
        .select("source", "target")
        .collect()
    )
    assert dict(targets) == {"a": 20, "b": 0, None: 60}


def test_pivotal_rounding_preserves_inclusion_probabilities_and_total(spark):
    """Round many sources with the same six items each, using a three-level tree."""
    probabilities = [0.1, 0.9, 0.5, 0.25, 0.75, 0.5]
    num_sources = 3000
    items_df = spark.range(6 * num_sources).select(
        floor(col("id") / 6).alias("source"),
        (col("id") % 3).alias("node"),
        col("id").alias("key"),
        lit(4).alias("words"),
        (4 * lit(probabilities)[col("id") % 6]).alias("mass"),
    )
    rounded_up_keys = [
        row.key for row in pivotal_round(items_df, 3, seed=1, fan_in=2).collect()
    ]
    assert Counter(key // 6 for key in rounded_up_keys) == dict.fromkeys(
        range(num_sources), 3
    )
    selection_counts = Counter(key % 6 for key in rounded_up_keys)
    assert [selection_counts[n] / num_sources for n in range(6)] == pytest.approx(
        probabilities, abs=0.03
    )


@pytest.mark.parametrize(
    "hot, other, most_bytes", [("hot", None, MOST_BROADCAST_BYTES), (None, "other", 0)]
)
def test_sampled_source_sizes_are_within_half_a_document_of_targets(
    spark, tmp_path, monkeypatch, hot, other, most_bytes
):
    monkeypatch.setattr("kerbside.llm.mixing.MOST_BROADCAST_BYTES", most_bytes)
    rng = random.Random(0)
    sources = rng.choices([hot, "b", "c", "small", other], [60, 15, 15, 1, 9], k=6000)
    docs = [
        make_document(n, rng.randint(1, 60), source) for n, source in enumerate(sources)
    ]
    docs += [
        (-1, None, None, "b"),
        (-2, " ", None, "blank"),
        *[make_document(None, 20, "c")] * 2,
    ]
    results = source_mixture(spark, write_corpus(tmp_path, documents=docs)).collect()
    assert Counter((row.doc_id, row.size) for row in results) == Counter(
        (doc[0], (doc[1] or "").count("word")) for doc in docs
    )
    for source in {*sources, "blank"}:
        source_rows = [row for row in results if row.source == source]
        size, target = source_rows[0].source_size, source_rows[0].target
        assert size == sum(row.size for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 30
        assert all(
            abs(row.copies - target / size) < 1 for row in source_rows if row.size
        )
    assert max(row.copies for row in results) == 3
    assert sum({row.source: row.target for row in results}.values()) == pytest.approx(
        sum(row.size for row in results)
    )


def test_mixture_matches_plan_regardless_of_partitioning(spark):
    rows = [make_document(n, 1 + n % 7, "abc"[n % 3]) for n in range(200)] + [
        make_document(0, 1, "a")
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, make_document(200, 200_000, "long")])
    )
    planned_copies = Counter()
    for row in plan_mixture(docs_df, share=0.01, fan_in=8).collect():
        planned_copies[row.key.doc_id] += row.copies
    mixed_df = apply_mixture_plan(
        docs_df, plan_mixture(docs_df.repartition(5), share=0.01, fan_in=8)
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == +planned_copies
