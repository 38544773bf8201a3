"""Tests for tokenisation and sequence packing, verified by a lossless round trip."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm.packing import (
    SequencePacker,
    DocumentChunk,
    pack_documents,
    packed_pieces,
    unpack_sequences,
)
from kerbside.llm.tokenizing import Encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, generate_text, write_corpus

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003'.,@[`{1aZéß×÷ž中\U0001f600",
    "  ",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder()


@pytest.fixture(scope="module")
def ids_of(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_packed_sizes(
    packer: SequencePacker, sizes: list[int], is_last: bool
) -> list[tuple[list[int], bool]]:
    chunks = [DocumentChunk(n, 0, size, np.zeros(size)) for n, size in enumerate(sizes)]
    windows = packer.pack(chunks, is_last)
    return [
        ([len(chunk.ids) for chunk in window.pieces], is_open)
        for window, is_open in windows
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    assert encoder.goes_by_words
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding():
    fallback_encoder = Encoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = Tokenizer.from_str(fallback_encoder.definition).encode(
        "A  few Words", add_special_tokens=False
    )
    assert not fallback_encoder.goes_by_words
    assert fallback_encoder.encode([b"A  few Words"])[0].tolist() == expected.ids


def test_packs_best_fit_and_evicts_fullest_window():
    no_split_packer = SequencePacker(length=10, open_windows=2, most_padding=10)
    assert get_packed_sizes(no_split_packer, [5, 7, 2, 6, 4], is_last=False) == [
        ([7, 2], False),
        ([6, 4], False),
        ([5], True),
    ]


@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 5), st.integers(0, 32))
def test_padding_and_open_windows_are_bounded(sizes, max_open_windows, max_padding):
    packer = SequencePacker(32, max_open_windows, max_padding)
    lengths = [
        sum(window) for window, _ in get_packed_sizes(packer, sizes, is_last=True)
    ]
    assert sum(lengths) == sum(sizes) and all(0 < length <= 32 for length in lengths)
    assert all(length >= 32 - max_padding for length in lengths[:-1])
    assert (
        sum(is_open for _, is_open in get_packed_sizes(packer, sizes, False))
        <= max_open_windows
    )


def test_documents_round_trip_after_multiple_merges(spark, ids_of):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(n, rng.choice([3, 20, 45, 200])) for n in range(150)],
    ]
    docs_df = create_df(spark, enumerate(texts)).repartition(7)
    packer = SequencePacker(length=128, open_windows=4, most_padding=6, fan_in=2)
    sequences_df = pack_documents(docs_df, Encoder(), packer)
    reconstructed = defaultdict(list)
    sequence_lengths = Counter()
    chunks = unpack_sequences(sequences_df).collect()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(reconstructed[chunk.doc_id])
        reconstructed[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert reconstructed == {n: [*ids_of(text), 1] for n, text in enumerate(texts)}
    assert all(122 <= length <= 128 for length in sorted(sequence_lengths.values())[1:])


def test_packs_every_token_of_edge_case_rows(spark, tmp_path, ids_of):
    docs = [
        (1, None),
        (2, generate_text(0, 100_000)),
        (None, generate_text(1, 900)),
        *[(3, generate_text(2, 500))] * 3,
    ]
    ids_by_doc = {doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in docs}
    coverage = {
        doc_id: np.zeros(len(token_ids), int)
        for doc_id, token_ids in ids_by_doc.items()
    }
    for chunk in packed_pieces(spark, write_corpus(tmp_path, documents=docs)).collect():
        span = slice(chunk.start, chunk.start + chunk.length)
        assert chunk.ids_crc32 == zlib.crc32(ids_by_doc[chunk.doc_id][span])
        assert chunk.doc_tokens == len(ids_by_doc[chunk.doc_id])
        coverage[chunk.doc_id][span] += 1
    assert {doc_id: set(counts) for doc_id, counts in coverage.items()} == {
        1: {1},
        2: {1},
        None: {1},
        3: {3},
    }
