"""Tests shared by the built-in LLM queries."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from kerbside.equivalent_sql import build_equivalent_sql
from kerbside.llm.chat import maximal_chats
from kerbside.llm.licences import document_licences
from kerbside.llm.mixing import source_mixture
from kerbside.llm.packing import packed_pieces
from kerbside.llm.secret_ledger import secret_findings
from kerbside.llm.simhash import simhash_components
from kerbside.llm.top_k import nearest_embeddings
from kerbside.llm.toxicity import toxicity_scores
from kerbside.llm.web_archive import archive_round_trip
from tests.comparison import assert_same_rows
from tests.llm.corpora import SCHEMAS, write_corpus

QUERIES = [
    corpus_pipeline.run,
    document_licences,
    archive_round_trip,
    secret_findings,
    simhash_components,
    toxicity_scores,
    packed_pieces,
    maximal_chats,
    source_mixture,
    nearest_embeddings,
]


def test_empty_tables_return_no_rows(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(
            pool.map(lambda query: query(spark, corpus_dir).collect(), QUERIES)
        )
    assert results == [[]] * len(QUERIES)


@pytest.mark.parametrize("query", [archive_round_trip, nearest_embeddings])
def test_query_matches_equivalent_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        expected = connection.sql(build_equivalent_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, medium_dir).toArrow(), expected)
