"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash. Empty bins are filled by optimal densification (Shrivastava, 2017): each copies the first
non-empty bin in its own random probe order. Only a few low bits of each bin are stored (b-bit
MinHash), and the similarity estimate is corrected for chance collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.words import HashedWords, splitmix64
from casebook.llm.workers import apply_text_udf

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """MinHash scheme with ``n_bins`` bins of ``bits`` bits, over ``shingle_words``-word shingles.

    Fingerprints are comparable only if they were computed with the same settings.
    """

    n_bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32) or self.n_bins * self.bits % 64:
            raise ValueError(
                "Bins of 1, 2, 4 ... or 32 bits must fill whole 64-bit numbers"
            )

    @cached_property
    def _donors(self) -> np.ndarray:
        """Each bin's probe order for densification, which is the same for every document."""
        sort_keys = splitmix64(np.arange(1, self.n_bins**2 + 1, dtype=np.uint64))
        return sort_keys.reshape(self.n_bins, self.n_bins).argsort(axis=1)

    def _padded_words(self, text: bytes) -> list[bytes]:
        words = text.lower().split()
        return words + [b""] * (self.shingle_words - len(words))

    def _minima(self, texts: pa.Array) -> np.ndarray:
        doc_idx, shingles = HashedWords(texts, self._padded_words).grams(
            range(self.shingle_words)
        )
        hashes = splitmix64(shingles)
        bins = ((hashes >> 32) * np.uint64(self.n_bins) >> 32).view(np.int64)
        minima = np.full(len(texts) * self.n_bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(minima, doc_idx * self.n_bins + bins, hashes)
        return minima.reshape(len(texts), self.n_bins)

    def _densified(self, minima: np.ndarray) -> np.ndarray:
        filled, (doc_idx, bins) = minima.copy(), np.nonzero(minima == _EMPTY_BIN)
        for probe_bins in self._donors.T:
            filled[doc_idx, bins] = probed = minima[doc_idx, probe_bins[bins]]
            doc_idx = doc_idx[probed == _EMPTY_BIN]
            bins = bins[probed == _EMPTY_BIN]
        return filled

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprint of each UTF-8 string, packed into a list of 64-bit integers."""
        # Salt with the bin index so that bins sharing a densified hash collide independently.
        values = self._densified(self._minima(texts)) + np.arange(
            self.n_bins, dtype=np.uint64
        )
        low_bits = (splitmix64(values) & np.uint64(2**self.bits - 1)).reshape(
            -1, 64 // self.bits
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(low_bits << shifts, axis=1).view(np.int64)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * (
            self.n_bins * self.bits // 64
        )
        return pa.ListArray.from_arrays(offsets, packed)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = np.uint64(lowest_bits).view(np.int64).item()

        def count_differing_bins(a: Column, b: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(a.bitwiseXOR(b), bit) for bit in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(mask)
            )

        diff_counts = F.zip_with(left, right, count_differing_bins)
        n_differing = F.aggregate(diff_counts, F.lit(0), lambda acc, x: acc + x)
        match_rate = 1 - n_differing / self.n_bins
        collision_prob = 2.0**-self.bits
        return F.when(match_rate < collision_prob, 0.0).otherwise(
            (match_rate - collision_prob) / (1 - collision_prob)
        )


def with_fingerprint(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of each full text, without a shuffle. Equal texts get equal fingerprints.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than one shingle is
    padded to a single shingle, so null, empty and blank texts match each other and nothing else.
    """
    return docs.withColumn(
        name, apply_text_udf(docs, text, scheme.sign, "array<bigint>")
    )


def hex_digits(number: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(number)), 16, "0")


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hexadecimal string."""
    return F.array_join(F.transform(fingerprint, hex_digits), "")
