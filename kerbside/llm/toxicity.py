"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms toxic documents but rarely clean ones. The negative-class risk can still be
estimated as the risk on unlabelled text minus the prior-weighted contribution of the positives. A
flexible model overfits by driving that estimate below zero, so it is constrained to be non-negative
(Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk
estimator", 2017).

The model is linear in term frequency features. Terms are words and their prefixes (stems), which
generalise to unseen inflected forms. Spark selects the terms associated with toxic text, NumPy fits
their weights on a bounded sample, and scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    sqrt,
)

from kerbside.llm.corpus import sample_rows, read_table, iter_text_slices, sanitize_text
from kerbside.llm.task_io import configure_arrow_batch_size
from kerbside.operators.relational import sum_by
from kerbside.storage.scratch import materialize_to_table

FOLDS = 5
STEM_LENGTHS = (4, 5, 6, 7)
# Lower bound on the word count used for normalisation, so one word cannot dominate a short text.
MIN_WORDS = 100
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
OTHER_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first three fields bound memory use during fitting.

    A term is selected as a feature if it occurs in at least ``least_examples`` toxic examples, that
    count has a z-score of at least ``least_surprise``, and the term's estimated precision is at
    least ``least_precision``.
    """

    most_positives: int = 5_000
    most_unlabelled: int = 15_000
    most_terms: int = 5_000
    least_examples: int = 3
    least_surprise: float = 3.0
    least_precision: float = 0.5
    steps: int = 400
    learning_rate: float = 0.1
    weight_decay: float = 1e-5
    seed: int = 0


class SparseFeatures(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, row_count: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], row_count)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per term and a bias."""

    terms: list[str]
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Score each full text independently, from 0 to 1.

        A score of 0.5 or more means toxic. Null is scored as an empty string.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            terms = pa.array(self.terms, pa.string())
            chunks = (texts[text_slice] for text_slice in iter_text_slices(texts))
            margins = [
                extract_term_features(chunk, terms)[0].times(self.weights, len(chunk))
                for chunk in chunks
            ]
            return pa.array(_sigmoid(np.concatenate(margins) + self.bias))

        return arrow_udf(score_batch, "double")(coalesce(text, lit("")).cast("binary"))


def extract_term_features(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[SparseFeatures, pa.Array]:
    """Return the document-term matrix of UTF-8 texts and its vocabulary.

    Each value is the square root of the term's frequency per 100 words. If ``terms`` is omitted,
    the vocabulary is built from the texts. Each distinct word is analysed only once.
    """
    cleaned_texts = [text.translate(PUNCTUATION_TO_SPACE) for text in texts.to_pylist()]
    words = pc.ascii_split_whitespace(
        pa.array(cleaned_texts, pa.binary()).view(pa.string())
    )
    encoded_words = words.flatten().dictionary_encode()
    word_to_terms, terms = _lookup_term_indices(encoded_words.dictionary, terms)
    word_codes = encoded_words.indices.to_numpy()
    in_vocabulary = (word_to_terms >= 0).any(axis=1)[word_codes]
    term_indices = word_to_terms[word_codes[in_vocabulary]]
    flat_indices = (
        pc.list_parent_indices(words).to_numpy()[in_vocabulary, None] * len(terms)
        + term_indices
    )
    flat_indices, counts = np.unique(
        flat_indices[term_indices >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, max(len(terms), 1))
    lengths = np.maximum(pc.list_value_length(words).to_numpy(), MIN_WORDS)
    return SparseFeatures(rows, columns, np.sqrt(100 * counts / lengths[rows])), terms


def fit_weights(
    features: SparseFeatures,
    is_positive: np.ndarray,
    term_count: int,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam, minimising the non-negative PU risk with sigmoid loss."""
    pos_risk_coefs = prior * is_positive / max(is_positive.sum(), 1)
    neg_risk_coefs = ~is_positive / max((~is_positive).sum(), 1) - pos_risk_coefs
    parameters = np.append(np.zeros(term_count), np.log(prior / (1 - prior)))
    momentum = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        weights, bias = parameters[:-1], parameters[-1]
        scores = _sigmoid(features.times(weights, len(is_positive)) + bias)
        # If the negative-class risk falls below zero, use gradient ascent to raise it again.
        score_grads = (
            neg_risk_coefs - pos_risk_coefs
            if neg_risk_coefs @ scores >= 0
            else -neg_risk_coefs
        )
        margin_grads = score_grads * scores * (1 - scores)
        weight_grads = np.bincount(
            features.columns, features.values * margin_grads[features.rows], term_count
        )
        gradient = np.append(
            weight_grads + config.weight_decay * weights, margin_grads.sum()
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.001 * (gradient**2 - variance)
        scale = np.sqrt(variance / (1 - 0.999**step)) + 1e-9
        parameters -= config.learning_rate * momentum / (1 - 0.9**step) / scale
    return parameters[:-1], float(parameters[-1])


def train_toxicity(
    docs: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on ``(doc_id, text)`` rows and the ``doc_id`` of each confirmed toxic document.

    ``prior`` is the fraction of all documents that are toxic. Null ids are excluded and identical
    texts are deduplicated. With no training examples, the model predicts the prior for every text.
    """
    configure_arrow_batch_size(docs.sparkSession)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    examples = _sample_training_examples(docs, confirmed_toxic, config)
    terms = _select_feature_terms(examples, prior, config)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            features, _ = extract_term_features(
                batch["text"], pa.array(terms, pa.string())
            )
            offsets = np.searchsorted(features.rows, np.arange(batch.num_rows + 1))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in features[1:]
            ]
            yield pa.record_batch(
                [batch["is_positive"], *list_arrays], ["is_positive", "terms", "values"]
            )

    schema = "is_positive boolean, terms array<bigint>, values array<double>"
    feature_table = examples.mapInArrow(featurize, schema).toArrow()
    is_positive, columns, values = (
        column.combine_chunks() for column in feature_table.columns
    )
    arrays = pc.list_parent_indices(columns), columns.flatten(), values.flatten()
    features = SparseFeatures(*map(np.asarray, arrays))
    parameters = fit_weights(
        features, np.asarray(is_positive, bool), len(terms), prior, config
    )
    return ToxicityModel(terms, *parameters)


def is_held_out() -> Column:
    """Flag one in five documents, by id hash, whose label and text are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def train_on_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``(doc_id, toxic)`` labels outside the holdout set.

    Rows labelled 1 are the positive examples. Rows labelled 0 are only used to estimate the prior.
    """
    train_labels = labels.filter(~is_held_out())
    is_toxic = col("toxic").cast("int") == 1
    prior = train_labels.agg(avg(is_toxic.cast("int"))).first()[0] or 0.0
    return train_toxicity(
        docs.filter(~is_held_out()), train_labels.filter(is_toxic), prior, config
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose text scores below the threshold, preserving all columns and duplicates."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score(sanitize_text()) < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score, prediction and holdout flag.

    Null or empty text scores the same as text with no vocabulary terms. Duplicate rows are each
    scored, null ids count as held out, and empty input returns an empty result.
    """
    docs = read_table(spark, data_dir, "documents")
    model = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    held_out = coalesce(is_held_out(), lit(True)).alias("held_out")
    scored = docs.select(
        "doc_id", held_out, model.score(sanitize_text()).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _sample_training_examples(
    docs: DataFrame, confirmed_toxic: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample ``(is_positive, text)`` rows. Ids are sampled first to avoid shuffling other texts."""
    confirmed_toxic = confirmed_toxic.select("doc_id").distinct()
    all_ids = docs.select("doc_id")
    positives = sample_rows(confirmed_toxic, config.most_positives, config.seed)
    unlabelled = sample_rows(all_ids, config.most_unlabelled, config.seed + 1)
    sampled_ids = positives.withColumn("is_positive", lit(True)).union(
        unlabelled.withColumn("is_positive", lit(False))
    )
    texts = docs.select("doc_id", sanitize_text().cast("binary").alias("text"))
    sampled_texts = texts.join(broadcast(sampled_ids.distinct()), "doc_id")
    deduplicated = sampled_texts.groupBy("is_positive", "doc_id").agg(
        F.min("text").alias("text")
    )
    return materialize_to_table(deduplicated.select("is_positive", "text").distinct())


def _select_feature_terms(
    examples: DataFrame, prior: float, config: TrainingConfig
) -> list[str]:
    class_sizes = dict(examples.groupBy("is_positive").count().collect())
    counts = examples.mapInArrow(
        _count_terms, "term string, positives bigint, unlabelled bigint"
    )
    observed = col("positives")
    expected = (
        (col("unlabelled") + 1) * class_sizes.get(True, 1) / class_sizes.get(False, 1)
    )
    z_score = (observed - expected) / sqrt(expected)
    candidates = sum_by(counts, ["term"], ["positives", "unlabelled"]).filter(
        (observed >= config.least_examples)
        & (z_score >= config.least_surprise)
        & (prior * observed / expected >= config.least_precision)
    )
    return [
        row.term
        for row in candidates.orderBy(z_score.desc(), "term").take(config.most_terms)
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        features, terms = extract_term_features(batch["text"])
        in_positive = np.asarray(batch["is_positive"], bool)[features.rows]
        indices_by_class = features.columns[in_positive], features.columns[~in_positive]
        counts = [
            np.bincount(indices, minlength=len(terms)) for indices in indices_by_class
        ]
        yield pa.record_batch([terms, *counts], ["term", "positives", "unlabelled"])


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    )


def _lookup_term_indices(
    words: pa.Array, terms: pa.Array | None
) -> tuple[np.ndarray, pa.Array]:
    """Look up the index in ``terms`` of each word and its stems, using -1 for missing terms.

    Whole words have a trailing space to distinguish them from stems.
    """
    normalized = pc.utf8_trim(pc.utf8_lower(words), OTHER_PUNCTUATION)
    stems = [pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS]
    forms = pa.concat_arrays([pc.binary_join_element_wise(normalized, "", " "), *stems])
    terms = forms.unique() if terms is None else terms
    indices = (
        pc.index_in(forms, terms).fill_null(-1).to_numpy().reshape(1 + len(stems), -1).T
    )
    is_long_enough = pc.utf8_length(normalized).to_numpy()[:, None] >= (
        1,
        *STEM_LENGTHS,
    )
    return np.where(is_long_enough, indices, -1), terms


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
