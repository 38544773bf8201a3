"""The whole pipeline on planted cases. The insults and the credential are made up for the test."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from kerbside.llm.tokenizing import Encoder
from tests.llm.corpora import generate_text, write_corpus


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = [(n, generate_text(n, 60), "en", "ab"[n >= 100]) for n in range(300)]
    toxic_docs = [
        (n, generate_text(n, 60) + " grobnitz slorvish", "en", "a")
        for n in range(300, 340)
    ]
    edge_case_docs = [
        (400, generate_text(400, 60_000), "en", "a"),
        (401, generate_text(400, 60_000) + " edited", "en", "a"),
        (402, generate_text(402, 100_000), None, "b"),
        (403, f"{generate_text(403, 40)} password=made-up-word", "en", "a"),
        (404, clean_docs[0][1], "en", "a"),
        (405, None, None, None),
        clean_docs[1],
    ]
    labels = [(n, 1, int(n >= 300)) for n in range(0, 340, 2)]
    corpus_dir = write_corpus(
        tmp_path, documents=clean_docs + toxic_docs + edge_case_docs, labels=labels
    )

    tokens_by_doc = defaultdict(dict)
    copy_counts = Counter()
    for chunk in corpus_pipeline.run(spark, corpus_dir).collect():
        tokens_by_doc[chunk.doc_id] |= enumerate(
            np.frombuffer(chunk.token_ids, "<u4").tolist(), chunk.start
        )
        copy_counts[chunk.doc_id] += chunk.start == 0

    # Source "a" is smaller and has the highest weight, so mixing keeps all its remaining documents.
    source_a_ids = {
        doc_id for doc_id in copy_counts if not 100 <= doc_id < 300 and doc_id != 402
    }
    assert source_a_ids == {*range(100), 400, 403}
    assert {copy_counts[n] for n in range(100)} == {1, 2}
    assert {copy_counts[n] for n in range(100, 300)} == {0, 1}
    *redacted_tokens, _ = (token for _, token in sorted(tokens_by_doc[403].items()))
    tokenizer = Tokenizer.from_str(Encoder().definition)
    assert tokenizer.decode(redacted_tokens) == f"{generate_text(403, 40)} [REDACTED]"
