"""Batch tokenization using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_TYPE = np.dtype("<u4")
DEFAULT_FILE = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 24 << 20
WORDS_PER_CALL = 256


class Encoder:
    """A faster way to get the token IDs of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across word boundaries, so for those tokenizers each distinct word
    is encoded once and cached. Other tokenizers fall back to encoding whole texts. The tokenizer
    definition is serialized with the encoder, so executors don't need the file.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self.definition = Path(path).read_text(encoding="utf-8")
        self.goes_by_words = _is_plain_byte_level(json.loads(self.definition))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each UTF-8 text."""
        if not self.goes_by_words:
            return [self._ids_of([text.decode()]) for text in texts]
        joined = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        word_starts = _find_word_starts(np.frombuffer(joined, np.uint8), text_starts)
        dict_array = _split_at_offsets(word_starts, joined).dictionary_encode()
        _, offsets, ids = (
            self._encode_words(dict_array.dictionary).take(dict_array.indices).buffers()
        )
        id_starts = np.frombuffer(offsets, np.int64)[
            np.searchsorted(word_starts, text_starts)
        ]
        return np.split(np.frombuffer(ids, ID_TYPE), id_starts // ID_TYPE.itemsize)[
            1:-1
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words as bytes, using the cache where possible.

        The hash table is built on ``words``, the smaller side, and probed with the cached words.
        """
        matches = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_anew(new_words)])
        # Frequent words are cached early, so little is lost by not evicting once the cache is full.
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(cache_indices)

    def _encode_anew(self, words: pa.Array) -> pa.Array:
        """Encode uncached words in batches, then split the IDs per word by token byte length."""
        batch_starts = range(0, len(words) + 1, WORDS_PER_CALL)
        batches = (
            words[start : start + WORDS_PER_CALL].cast(pa.large_string())
            for start in batch_starts
        )
        ids = np.concatenate([self._ids_of(batch.to_pylist()) for batch in batches])
        word_ends = np.cumsum(pc.binary_length(words))
        id_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        return _split_at_offsets(np.append(0, id_ends) * ID_TYPE.itemsize, ids)

    def _ids_of(self, segments: list[str]) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [segments], True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so the tokenizer must not spawn its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by ID. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)


def _split_at_offsets(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer is a standard byte-level BPE that can be applied word by word.

    It must use the default pre-tokenizer regex, have a token for every byte, and have no added
    token that word splitting would break up.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]

    def is_split_safe(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        is_single_word = (
            len(_find_word_starts(content, np.array([0, len(content)]))) == 2
        )
        has_no_flags = not any(
            token[key] for key in ("lstrip", "rstrip", "single_word")
        )
        return is_single_word and has_no_flags and token["content"].isascii()

    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(map(is_split_safe, definition["added_tokens"]))
    )


def _find_word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    A word starts at the beginning of a text, at a space or newline after a visible character, or at
    a period or comma after a letter. Only ASCII and accented Latin letters are recognized. No
    boundary is added after other characters, which is slower but does not change the token IDs.
    """
    is_letter_end = (data | 0x20) - ord("a") < 26
    is_letter_end[1:] |= (
        (data[:-1] >= 0xC3) & (data[:-1] <= 0xC9) & (data[1:] | 0x20 != 0xB7)
    )
    is_visible_end = is_letter_end | (data > 0x20) & (data < 0x7F)
    is_whitespace, is_punctuation = (
        (data[1:] == a) | (data[1:] == b) for a, b in (b" \n", b".,")
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (
        is_visible_end[:-1] & is_whitespace | is_letter_end[:-1] & is_punctuation
    )
    is_word_start[text_starts] = True
    return np.flatnonzero(is_word_start)
