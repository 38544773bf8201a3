"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to a bin by its hash, and each bin keeps its minimum hash
(Li, Owen and Zhang, "One permutation hashing", 2012). Each empty bin is filled from the first
non-empty bin in its own probe sequence (Shrivastava, "Optimal densification for fast and accurate
minwise hashing", 2017). Only the lowest bits of each bin are stored, and the similarity estimate is
corrected for the resulting random collisions (Li and König, "b-bit minwise hashing", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    lit,
    shiftrightunsigned,
    when,
    zip_with,
)

from kerbside.llm.corpus import sanitize_text
from kerbside.llm.shingles import iter_shingle_hashes
from kerbside.llm.task_io import configure_arrow_batch_size

EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares MinHash fingerprints, stored as bigint arrays (128 bytes by default).

    For two long texts, the similarity estimate has an error of about ``0.55 / sqrt(bins)`` at worst.
    """

    bins: int = 256
    bits_per_bin: int = 4
    words_per_shingle: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits_per_bin not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits_per_bin % 64
        ):
            raise ValueError(
                "the bins must fill whole 64-bit words, with 1, 2, 4 ... 32 bits each"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a whole text. Null, empty and blank texts get the same one."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            packed = [
                self._pack(densify(self.minima(text.as_py() or b""))) for text in texts
            ]
            return pa.array(packed, pa.list_(pa.int64()))

        return arrow_udf(compute_fingerprints, "array<bigint>")(text.cast("binary"))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles from their fingerprints."""
        low_bit_mask = np.uint64(
            sum(1 << bit for bit in range(0, 64, self.bits_per_bin))
        )

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            shifted = (
                shiftrightunsigned(diff_bits, bit) for bit in range(self.bits_per_bin)
            )
            mismatch_bits = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return bit_count(mismatch_bits.bitwiseAND(int(low_bit_mask.view(np.int64))))

        mismatches = aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        mismatches_if_disjoint = self.bins * (1 - 0.5**self.bits_per_bin)
        estimate = 1 - mismatches / mismatches_if_disjoint
        return when(estimate < 0, 0.0).otherwise(estimate)

    def minima(self, text: bytes) -> np.ndarray:
        """Return the minimum shingle hash in each bin. A hash's high bits determine its bin."""
        min_hashes = np.full(self.bins, EMPTY_BIN)
        for block in iter_shingle_hashes(text, self.words_per_shingle):
            hashes = block.astype(np.uint64)
            np.minimum.at(min_hashes, _bin_index(hashes, self.bins), hashes)
        return min_hashes

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits_per_bin, dtype=np.uint64)
        low_bits = min_hashes.reshape(-1, len(shifts)) & ((1 << self.bits_per_bin) - 1)
        return np.bitwise_or.reduce(low_bits << shifts, axis=1).view(np.int64)


def densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin among hash(bin, 1), hash(bin, 2) and so on.

    Copied values are rehashed with their new bin index. Otherwise the few shingles of a short text
    would repeat their low bits across all bins, and one random collision would count many times.
    """
    is_filled = min_hashes != EMPTY_BIN
    dense = min_hashes.copy()
    empty_bins = np.flatnonzero(~is_filled)
    last_attempt = 0
    while 0 < len(empty_bins) < len(min_hashes):
        attempts = np.arange(last_attempt + 1, 4 * last_attempt + 9, dtype=np.uint64)
        probes = _bin_index(
            _splitmix64(empty_bins.astype(np.uint64)[:, None] << 32 | attempts),
            len(min_hashes),
        )
        source_bins = probes[
            np.arange(len(empty_bins)), is_filled[probes].argmax(axis=1)
        ]
        dense[empty_bins] = _splitmix64(
            min_hashes[source_bins] + empty_bins.astype(np.uint64)
        )
        empty_bins = empty_bins[~is_filled[source_bins]]
        last_attempt = int(attempts[-1])
    return dense


def fingerprint_documents(
    docs: DataFrame, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each row of ``(doc_id, text)``, without a shuffle.

    Identical texts have identical fingerprints, and null text is treated as empty. Null ids and
    duplicate rows are preserved. Empty input gives empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(
        "doc_id", hasher.fingerprint(sanitize_text()).alias("fingerprint")
    )


def _bin_index(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> 32) * num_bins >> 32).view(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
