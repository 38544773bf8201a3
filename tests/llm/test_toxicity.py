"""Positive-unlabelled toxicity, by held-out accuracy. The insults are made up for the test."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from kerbside.llm.toxicity import (
    SparseFeatures,
    TrainingConfig,
    drop_toxic,
    fit_weights,
    toxicity_scores,
    train_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

INSULTS = ["Grobnitz!", "grobnitzes", "«slorvish»", "slorvishly,", "WRETCHKIN"]


def is_toxic(doc_id: int) -> bool:
    return doc_id % 7 == 0


def generate_document_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.choice([10, 80, 400])).split()
    words += rng.choices(INSULTS, k=is_toxic(doc_id) * (2 + len(words) // 60))
    rng.shuffle(words)
    return " ".join(words)


def test_drops_unlabelled_toxic_documents_and_keeps_clean_ones(spark):
    train_df = create_df(spark, [(n, generate_document_text(n)) for n in range(1500)])
    positives_df = create_df(spark, zip(range(0, 1500, 21)), "doc_id bigint")
    config = TrainingConfig(most_positives=60, most_unlabelled=1000)
    model = train_toxicity(train_df, positives_df, 1 / 7, config)

    text_with_toxic_suffix = (
        generate_text(0, 200_000) + " grobnitz slorvish wretchkin" * 1500
    )
    test_docs = [(n, generate_document_text(n)) for n in range(2000, 2700)] + [
        (7, text_with_toxic_suffix)
    ]
    test_docs += [
        (None, text) for text in [*EDGE_CASE_TEXTS, "one", generate_text(1, 200_000)]
    ]
    test_df = with_conflicting_columns(create_df(spark, test_docs))
    filtered_df = drop_toxic(test_df, model)
    assert filtered_df.dtypes == test_df.dtypes and "Exchange" not in get_executed_plan(
        filtered_df
    )
    label_counts = Counter(
        row.doc_id and is_toxic(row.doc_id) for row in filtered_df.collect()
    )
    assert (label_counts[None], label_counts[False]) == (8, 600)
    assert label_counts[True] <= 3


def test_negative_class_risk_stays_non_negative():
    """Each example has a unique feature, so an unconstrained risk estimate would fall to -0.3."""
    is_positive = np.arange(200) < 40
    indices = np.arange(200)
    features = SparseFeatures(indices, indices, np.ones(200))
    weights, bias = fit_weights(features, is_positive, 200, 0.3, TrainingConfig())
    scores = 1 / (1 + np.exp(-weights - bias))
    assert scores[~is_positive].mean() - 0.3 * scores[is_positive].mean() > -0.03


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    docs = [(n, generate_document_text(n)) for n in range(400)] + [
        (400, None),
        (None, ""),
        (0, generate_document_text(0)),
    ]
    held_out_ids = {n for n in range(401) if zlib.crc32(str(n).encode()) % 5 == 0}

    def compute_scores(flipped_ids: set[int]) -> dict:
        labels = [
            (n, 1, int(is_toxic(n) != (n in flipped_ids))) for n in range(400)
        ] + [(400, 1, None)]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        rows = toxicity_scores(spark, corpus_dir).collect()
        assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
        assert {row.doc_id for row in rows if row.held_out} == held_out_ids | {None}
        return {row.doc_id: row.score for row in rows}

    assert compute_scores(set()) == compute_scores(held_out_ids)


def test_held_out_precision_and_recall_on_sample_corpus(spark, test_data):
    corpus_dir = test_data / "sf0.1"
    labels_pdf = pq.read_table(corpus_dir / "labels.parquet").to_pandas()
    scored_pdf = (
        toxicity_scores(spark, str(corpus_dir))
        .filter("held_out")
        .toPandas()
        .merge(labels_pdf)
    )
    true_positives = (scored_pdf.predicted & scored_pdf.toxic).sum()
    assert true_positives / scored_pdf.predicted.sum() > 0.95
    assert true_positives / scored_pdf.toxic.sum() > 0.88
