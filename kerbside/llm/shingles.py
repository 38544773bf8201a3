"""Word shingle hashing, shared by both document fingerprinting methods."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash

SEED = 42
BLOCK_BYTES = 1 << 20
WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0d]")


def iter_shingle_hashes(
    text: bytes, words_per_shingle: int, block_bytes: int = BLOCK_BYTES
) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of a UTF-8 text's word shingles per block, including duplicates.

    Words are split on ASCII whitespace, lowercased (ASCII only) and joined with a single space. A
    text with fewer than ``words_per_shingle`` words is one shingle; a text without words has none.
    """
    words, has_full_shingle = [], False
    for block in _iter_blocks(text, block_bytes):
        words += block.lower().split()
        if len(words) >= words_per_shingle:
            yield _hash_shingles(
                zip(*(words[offset:] for offset in range(words_per_shingle)))
            )
            words, has_full_shingle = words[len(words) - words_per_shingle + 1 :], True
    if words and not has_full_shingle:
        yield _hash_shingles(iter([words]))


def _iter_blocks(text: bytes, block_bytes: int) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        separator = WHITESPACE_PATTERN.search(text, start + block_bytes)
        end = separator.end() if separator else len(text)
        yield text[start:end]
        start = end


def _hash_shingles(shingles: Iterator) -> np.ndarray:
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    return np.frombuffer(b"".join(digests), ">u8")
