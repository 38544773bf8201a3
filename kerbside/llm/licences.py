"""Licence notice detection with a paragraph classifier evaluated in built-in Spark functions.

A multinomial logistic regression on unigrams and bigrams predicts each paragraph's licence family.
It is trained on notice templates, augmented with term dropout and mixed into background paragraphs,
and on a bounded corpus sample labelled as the unknown class. The probability of that class is
calibrated on a holdout set. A prediction is confirmed only if the paragraph also contains most of
the terms of one of the predicted family's templates.

The vocabulary is limited to template terms, so the model is small enough to embed in the query
plan. Each paragraph is scored in the task that reads it, and no text is shuffled.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise
from operator import add

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    lower,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    tanh,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kerbside.llm.corpus import sample_rows, read_table, uniform, sanitize_text
from kerbside.llm.licence_templates import FAMILIES, UNKNOWN_FAMILY, LicenceFamily
from kerbside.operators.relational import add_pushdown_barrier
from kerbside.storage.scratch import materialize_to_table

# Paragraph separators for extracted web text and hard-wrapped files (e.g. source), respectively.
LINE_BREAK = r"\n"
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"

MAX_BACKGROUND_PARAGRAPHS = 2_000
EXAMPLES_PER_FAMILY = 150
TERM_DROPOUT_RATE = 0.15
HOLDOUT_FRACTION = 0.2
MIN_TEMPLATE_MATCH = 0.7


@dataclass(frozen=True)
class LicenceModel:
    """Linear classifier whose terms each have one weight per family, then one for ``unknown``.

    The log-odds of the unknown class are scaled by ``slope`` and shifted by ``offset``.
    """

    families: Sequence[LicenceFamily]
    weights: dict[str, list[float]]
    intercepts: list[float]
    slope: float = 1.0
    offset: float = 0.0

    def predict(self, terms: Column) -> Column:
        """Score an array of in-vocabulary terms.

        The returned struct includes the index of the most likely family (``best``), its probability
        (``chance``) and the probability of the unknown class (``unknown``).
        """
        vocabulary = _nested_literal(list(self.weights), "array<string>")
        weights = _nested_literal(list(self.weights.values()), "array<array<double>>")

        def add_term_weights(acc: Column, term: Column) -> Column:
            return zip_with(acc, weights[array_position(vocabulary, term) - 1], add)

        def compute_raw_scores(logits: Column) -> Column:
            family_logits = F.slice(logits, 1, len(self.families))
            max_logit = array_max(family_logits)
            exp_logits = _let(
                max_logit, lambda m: transform(family_logits, lambda z: exp(z - m))
            )
            sum_exp = aggregate(exp_logits, lit(0.0), add)
            margin = logits[len(self.families)] - max_logit - log(sum_exp)
            best_idx = array_position(family_logits, max_logit).cast("int") - 1
            return struct(
                best_idx.alias("best"), sum_exp.alias("spread"), margin.alias("margin")
            )

        def apply_calibration(raw: Column) -> Column:
            p_unknown = _sigmoid(self.slope * raw.margin + self.offset)
            return raw.withField("unknown", p_unknown).withField(
                "chance", (1 - p_unknown) / raw.spread
            )

        return _let(
            aggregate(
                terms, lit(self.intercepts), add_term_weights, compute_raw_scores
            ),
            apply_calibration,
        )

    def template_match(self, terms: Column, family_idx: Column) -> Column:
        """Return the highest fraction of any one family template's terms found in ``terms``."""
        templates = [
            list(map(terms_of, family.templates())) for family in self.families
        ]
        family_templates = _nested_literal(templates, "array<array<array<string>>>")[
            family_idx
        ]

        def compute_coverage(template: Column) -> Column:
            return size(array_intersect(template, terms)) / size(template)

        return array_max(transform(family_templates, compute_coverage))


def terms_of(text: str) -> list[str]:
    """Return the distinct lower-case unigrams and bigrams of a template."""
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return list(dict.fromkeys([*words, *map(" ".join, pairwise(words))]))


def train_licence_model(
    docs: DataFrame,
    families: Sequence[LicenceFamily] = FAMILIES,
    separator: str = LINE_BREAK,
    most_background: int = MAX_BACKGROUND_PARAGRAPHS,
    seed: int = 0,
) -> LicenceModel:
    """Train and calibrate a licence classifier.

    Background text is one paragraph from each of at most ``most_background`` documents.
    """
    vocabulary = _build_vocabulary(families)
    background = _sample_background_paragraphs(
        docs, families, separator, most_background, seed
    )
    examples = _build_training_examples(background, families, seed)
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features", binary=True
    )
    lr = LogisticRegression(
        family="multinomial", regParam=2e-5, standardization=False, maxIter=80, tol=1e-4
    )
    lr_model = lr.fit(vectorizer.transform(examples.filter(~col("is_held_out"))))
    coefficients = np.round(lr_model.coefficientMatrix.toArray().T, 3)
    weights = dict(zip(vocabulary, coefficients.tolist()))
    model = LicenceModel(
        families, weights, np.round(lr_model.interceptVector.toArray(), 3).tolist()
    )
    return _calibrate(model, examples.filter("is_held_out"))


def classify_paragraphs(
    docs: DataFrame,
    model: LicenceModel,
    separator: str = LINE_BREAK,
    min_match: float = MIN_TEMPLATE_MATCH,
) -> DataFrame:
    """Classify each paragraph of ``(doc_id, text)``, returning one row per paragraph.

    ``family`` is the most likely class and ``probability`` is its probability. Unless the class is
    ``unknown``, ``template_match`` scores the paragraph against the family's templates and
    determines ``confirmed``. A null or empty text counts as one empty paragraph.
    """
    exploded = posexplode(split(sanitize_text(), separator)).alias(
        "paragraph_no", "paragraph"
    )
    terms = _extract_known_terms(col("paragraph"), _build_vocabulary(model.families))
    df = add_pushdown_barrier(
        docs.select("doc_id", exploded).withColumn("terms", terms), "terms"
    )
    df = add_pushdown_barrier(
        df.withColumn("guess", model.predict(col("terms"))), "guess"
    )
    prediction = col("guess")
    family_names = lit([family.name for family in model.families])
    is_notice = prediction.chance > prediction.unknown
    return df.select(
        *["doc_id", "paragraph_no", "paragraph"],
        when(is_notice, family_names[prediction.best])
        .otherwise(UNKNOWN_FAMILY.name)
        .alias("family"),
        greatest(prediction.chance, prediction.unknown).alias("probability"),
        when(is_notice, model.template_match(col("terms"), prediction.best)).alias(
            "template_match"
        ),
    ).withColumn("confirmed", coalesce(col("template_match") >= min_match, lit(False)))


def scan_licences(
    docs: DataFrame, model: LicenceModel, separator: str = LINE_BREAK
) -> DataFrame:
    """Return the highest-probability confirmed notice per ``doc_id``, taking the first on ties.

    ``licence`` and ``terms`` are ``unknown`` if no notice is confirmed, as with null or empty text.
    ``licences`` lists all confirmed families, and ``unconfirmed`` those that were only predicted.
    Rows with the same id, including null, form one document. Empty input gives empty output.
    """
    confirmed = col("confirmed")
    family = col("family")
    uncertainty = 1 - col("probability")
    notice = struct(
        uncertainty, "paragraph_no", family, "probability", "template_match"
    )
    per_document = (
        classify_paragraphs(docs, model, separator)
        .groupBy("doc_id")
        .agg(
            F.min(when(confirmed, notice)).alias("notice"),
            collect_set(when(confirmed, family)).alias("licences"),
            collect_set(when(family != UNKNOWN_FAMILY.name, family)).alias("predicted"),
        )
    )
    licence = coalesce("notice.family", lit(UNKNOWN_FAMILY.name))
    terms_by_family = {fam.name: fam.terms for fam in (*model.families, UNKNOWN_FAMILY)}
    return per_document.select(
        "doc_id",
        licence.alias("licence"),
        _nested_literal(terms_by_family, "map<string,string>")[licence].alias("terms"),
        *["notice.probability", "notice.template_match", "notice.paragraph_no"],
        sort_array("licences").alias("licences"),
        sort_array(array_except("predicted", "licences")).alias("unconfirmed"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence, using the same documents as background training data."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs, train_licence_model(docs))


def _build_vocabulary(families: Sequence[LicenceFamily]) -> list[str]:
    """Return all template terms, unigrams first and then by frequency, to speed up linear search."""
    templates = [
        template
        for family in (*families, UNKNOWN_FAMILY)
        for template in family.templates()
    ]
    term_counts = Counter(term for template in templates for term in terms_of(template))
    return sorted(term_counts, key=lambda term: (" " in term, -term_counts[term], term))


def _extract_known_terms(paragraph: Column, vocabulary: list[str]) -> Column:
    """Extract a paragraph's in-vocabulary terms, tokenising the same way as :func:`terms_of`."""
    normalized = F.replace(lower(paragraph), lit("licenc"), lit("licens"))
    unigrams, bigrams = (
        [term for term in vocabulary if term.count(" ") == n] for n in (0, 1)
    )

    def add_bigrams(words: Column) -> Column:
        pairs = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return array_union(
            array_compact(words), F.filter(pairs, lambda pair: pair.isin(bigrams))
        )

    words = split(normalized, r"[^\p{L}\p{N}]+")
    return _let(
        transform(words, lambda word: when(word.isin(unigrams), word)), add_bigrams
    )


def _sample_background_paragraphs(
    docs: DataFrame,
    families: Sequence[LicenceFamily],
    separator: str,
    max_paragraphs: int,
    seed: int,
) -> DataFrame:
    """Sample paragraphs as ``(example, terms)``, excluding any that look like licence notices."""
    paragraphs = split(sanitize_text(), separator)
    text_hash = xxhash64(lit(seed), sanitize_text())
    random_paragraph = _let(
        paragraphs, lambda choices: choices[pmod(text_hash, size(choices))]
    )
    sample = sample_rows(
        add_pushdown_barrier(docs.select(random_paragraph.alias("paragraph"))),
        max_paragraphs,
        seed,
    )
    sample = sample.select(
        xxhash64("paragraph").alias("example"),
        _extract_known_terms(col("paragraph"), _build_vocabulary(families)).alias(
            "terms"
        ),
    )
    untrained_model = LicenceModel(families, {}, [])
    family_indices = lit(list(range(len(families))))
    match_scores = transform(
        family_indices, lambda i: untrained_model.template_match(col("terms"), i)
    )
    return add_pushdown_barrier(sample).filter(
        array_max(match_scores) < MIN_TEMPLATE_MATCH
    )


def _build_training_examples(
    background: DataFrame, families: Sequence[LicenceFamily], seed: int
) -> DataFrame:
    """Build ``(label, terms, is_held_out)`` training examples, three per context.

    A context is a background paragraph or empty. Each is emitted with a notice, with a hard
    negative and on its own. A hard negative is an unknown-class template, a notice without its
    discriminative terms, or a notice's unigrams without its bigrams.
    """
    notices = [list(map(terms_of, family.templates())) for family in families]
    unknown_templates = list(map(terms_of, UNKNOWN_FAMILY.templates()))
    generic_terms = set(chain(*unknown_templates))
    generic_only = [
        sorted(generic_terms & {*terms})
        for terms in chain(*notices)
        if not generic_terms >= {*terms}
    ]
    unigrams_only = [
        [[t for t in terms if " " not in t] for terms in templates]
        for templates in notices
    ]
    negatives = [unknown_templates, generic_only] * (
        len(families) // 2 + 1
    ) + unigrams_only
    example_id = col("example")

    def make_example(label: Column, terms: Column) -> Column:
        return struct(label.alias("label"), array_union("terms", terms).alias("terms"))

    def sample_template(groups: list) -> tuple[Column, Column]:
        group_idx = pmod(example_id, lit(len(groups))).cast("int")
        group = _nested_literal(groups, "array<array<array<string>>>")[group_idx]
        template = group[pmod(xxhash64(example_id), size(group))]
        return group_idx, F.filter(
            template, lambda term: uniform(example_id, term) >= TERM_DROPOUT_RATE
        )

    unknown_label, (_, negative_terms) = lit(len(families)), sample_template(negatives)
    examples = (
        make_example(*sample_template(notices)),
        make_example(unknown_label, negative_terms),
        make_example(unknown_label, array()),
    )
    synthetic_ids = background.sparkSession.range(
        EXAMPLES_PER_FAMILY * len(families), numPartitions=1
    )
    contexts = background.union(synthetic_ids.select("id", array()))
    is_held_out = (uniform(lit(seed), example_id) < HOLDOUT_FRACTION).alias(
        "is_held_out"
    )
    return materialize_to_table(contexts.select(is_held_out, inline(array(*examples))))


def _calibrate(model: LicenceModel, holdout: DataFrame) -> LicenceModel:
    """Platt-scale the unknown class, grid-searching for the slope and offset with lowest log loss."""
    is_unknown = (col("label") == len(model.families)).alias("is_unknown")
    margins = holdout.select(
        is_unknown, model.predict(col("terms")).margin.alias("margin")
    )
    param_grid = [
        {"slope": 1.15**n, "offset": m / 4}
        for n in range(-8, 9)
        for m in range(-12, 13)
    ]
    log_odds = col("slope") * col("margin") + col("offset")
    loss = log1p(exp(when(col("is_unknown"), -log_odds).otherwise(log_odds)))
    best_params = (
        add_pushdown_barrier(margins)
        .select(
            "*",
            inline(
                _nested_literal(
                    param_grid, "array<struct<slope double, offset double>>"
                )
            ),
        )
        .groupBy("slope", "offset")
        .agg(F.sum(loss).alias("loss"))
        .orderBy("loss", "slope", "offset")
        .first()
    )
    return replace(model, slope=best_params.slope, offset=best_params.offset)


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a large nested literal from JSON, parsed once; ``lit`` needs a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2
