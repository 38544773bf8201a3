"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. Its result
is materialized to the shared scratch directory, so losing an executor never triggers recomputation
of an earlier stage. All stages but the last preserve the input schema, including any extra columns.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.corpus import read_table
from kerbside.llm.mixing import plan_mixture, apply_mixture_plan
from kerbside.llm.packing import pack_documents, unpack_sequences
from kerbside.llm.secret_ledger import BlobLedger, redact_secrets
from kerbside.llm.simhash import drop_near_duplicates
from kerbside.llm.tokenizing import Encoder
from kerbside.llm.toxicity import drop_toxic, train_on_labels
from kerbside.storage.scratch import materialize_to_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a classifier trained on confirmed toxic examples.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, train_on_labels(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster (3-word shingles, Hamming distance at most 2).

    Null and blank texts form a single cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, words_per_shingle=3, max_distance=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. All rows are kept; rows without secrets are unchanged."""
    return redact_secrets(docs, BlobLedger.scratch(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times so that the sources match their target weights.

    Copies keep the original id. Null counts as its own source, and texts with no words are dropped.
    """
    return apply_mixture_plan(docs, plan_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, untruncated, into 2048-token sequences and return the segments with token ids.

    Each copy of a document is packed independently. Null text produces only the end token.
    """
    return unpack_sequences(pack_documents(docs, Encoder()))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_table(stage(spark, docs, sf_dir))
    return docs
