"""Test that stateful and file-writing operators are idempotent under task retries.

The credentials in the texts are synthetic.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ProcessPoolExecutor
from itertools import accumulate
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from kerbside.llm.packing import (
    END_OF_DOCUMENT_ID,
    SequencePacker,
    pack_documents,
    unpack_sequences,
)
from kerbside.llm.secret_ledger import BlobLedger
from kerbside.llm.tokenizing import Encoder
from kerbside.llm.wacz_reader import read_index, read_records
from kerbside.llm.web_archive import PackageWriter, archive_pages, describe_payloads
from kerbside.session import build_session, run_concurrently
from tests.llm.corpora import create_df, generate_text

TEXTS = [f"token=made-up-{n:03} {generate_text(n, 1 + n % 90)}" for n in range(400)]
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}


def run_with_failures(folder: str) -> dict[str, list[dict]]:
    """Run the operators, failing each task that reads the texts once, halfway through its input."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if batch_index == 10 and task_context.attemptNumber() == 0:
                Path(folder, f"failed-{task_context.taskAttemptId()}").touch()
                raise OSError("a failure made up for the test")
            yield batch

    with build_session("local[4, 2]", SPARK_CONF) as spark:
        docs_df = create_df(
            spark, enumerate(TEXTS), "doc_id bigint, text string"
        ).repartition(2)
        docs_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
        pages_df = docs_df.toDF("page_id", "html").withColumn("url", lit(""))
        ledger = BlobLedger(spark, f"{folder}/ledger")
        writer = PackageWriter(f"{folder}/archives")
        records_df, findings_df, chunks_df = run_concurrently(
            spark,
            lambda: describe_payloads(
                read_records(read_index(archive_pages(pages_df, writer)))
            ),
            lambda: ledger.scan(docs_df, col("doc_id")),
            lambda: unpack_sequences(
                pack_documents(docs_df, Encoder(), SequencePacker(256, open_windows=4))
            ),
        )
        results = dict(
            records=records_df,
            findings=findings_df,
            pieces=chunks_df,
            ledger=ledger.entries(),
        )
        return {name: df.toArrow().to_pylist() for name, df in results.items()}


@pytest.fixture(scope="module")
def results(tmp_path_factory) -> dict[str, list[dict]]:
    """Run the jobs in a separate process, because the shared session never retries tasks."""
    folder = tmp_path_factory.mktemp("retries")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        outputs = pool.submit(run_with_failures, str(folder)).result()
    assert len(list(folder.glob("failed-*"))) >= 6
    return outputs


def test_every_page_is_archived_once(results):
    actual = sorted(
        (row["page_id"], row["payload_digest"]) for row in results["records"]
    )
    assert actual == [
        (n, hashlib.sha1(text.encode()).hexdigest()) for n, text in enumerate(TEXTS)
    ]


def test_every_blob_is_recorded_once_with_its_findings(results):
    expected_finding = {"kind": "assign", "start": 0, "end": len("token=made-up-000")}
    assert len(results["ledger"]) == len(TEXTS)
    assert sorted(row["place"] for row in results["findings"]) == list(
        range(len(TEXTS))
    )
    assert all(row["findings"] == [expected_finding] for row in results["findings"])


def test_every_token_is_packed_once_into_contiguous_sequences(results):
    tokens_by_doc = defaultdict(bytes)
    spans_by_sequence = defaultdict(list)
    for chunk in sorted(results["pieces"], key=lambda chunk: chunk["start"]):
        tokens_by_doc[chunk["doc_id"]] += chunk["token_ids"]
        spans_by_sequence[chunk["sequence_id"]].append(
            (chunk["offset"], chunk["length"])
        )
    encoded = Encoder().encode([text.encode() for text in TEXTS])
    eod_bytes = END_OF_DOCUMENT_ID.to_bytes(4, "little")
    assert tokens_by_doc == {
        n: ids.tobytes() + eod_bytes for n, ids in enumerate(encoded)
    }
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 256
