"""Tokenisation, word hashing and per-word caching for batches of UTF-8 texts."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def _build_translation_table(word_chars: str) -> bytes:
    ascii_part = (c.lower() if c in word_chars else " " for c in map(chr, range(128)))
    return "".join(ascii_part).encode() + bytes(range(128, 256))


# Tables for ``bytes.translate`` that lowercase A-Z and replace non-word ASCII with spaces.
LETTERS_TABLE = _build_translation_table(string.ascii_letters)
ALPHANUMERIC_TABLE = _build_translation_table(string.ascii_letters + string.digits)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


class HashedWords:
    """The 64-bit ``hashes`` of a batch's words in order, with each word's text index in ``owners``."""

    def __init__(self, texts: pa.Array, tokenize: Callable[[bytes], list[bytes]]):
        hashes_per_text = [_hash_words(tokenize(text)) for text in texts.to_pylist()]
        self.hashes = np.concatenate(hashes_per_text)
        self.owners = np.repeat(
            np.arange(len(texts)), [len(hashes) for hashes in hashes_per_text]
        )

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each n-gram at ``offsets``, e.g. (0, 2) for skip-grams."""
        n_grams = max(len(self.hashes) - offsets[-1], 0)
        hashes = self.hashes[:n_grams]
        for offset in offsets[1:]:
            hashes = (
                splitmix64(hashes + np.uint64(offset))
                ^ self.hashes[offset : offset + n_grams]
            )
        is_same_text = self.owners[:n_grams] == self.owners[offsets[-1] :]
        return self.owners[:n_grams][is_same_text], hashes[is_same_text]


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace into one or more tokens, some of which may be empty."""
    return pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))


class WordCache:
    """Computes a value once per distinct word and caches up to ``max_bytes``, without eviction.

    Frequent words tend to appear early, so most later lookups are hits. Entries are found by binary
    search on the hash and verified by their bytes, so a collision only costs a recomputation.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], pa.Array], max_bytes: int = 32 * 1024**2
    ):
        self._compute = compute
        self._free_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._values = compute([])
        self._sorted_hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return an array of values and, for each of ``words``, the index of its value."""
        encoded = words.view(pa.binary()).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = _hash_words(distinct_words)
        is_cached, cache_indices = self._find(encoded.dictionary, hashes)
        new_values = self._compute(distinct_words[~is_cached].tolist())
        values = pa.concat_arrays([self._values.take(cache_indices), new_values])
        self._remember(
            encoded.dictionary.filter(~is_cached), hashes[~is_cached], new_values
        )
        end_offsets = np.where(
            is_cached, np.cumsum(is_cached), len(cache_indices) + np.cumsum(~is_cached)
        )
        return values, (end_offsets - 1)[encoded.indices.to_numpy()]

    def _find(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a cache-hit mask for ``words`` and the cache indices of the hits."""
        if not len(self._words):
            return np.zeros(len(words), bool), self._places
        order = np.argsort(hashes)
        cache_indices = np.empty(len(words), np.int32)
        cache_indices[order] = self._places[
            np.searchsorted(self._sorted_hashes[:-1], hashes[order])
        ]
        is_cached = pc.equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        return is_cached, cache_indices[is_cached]

    def _remember(self, words: pa.Array, hashes: np.ndarray, values: pa.Array) -> None:
        n_bytes = (
            words.nbytes
            + hashes.nbytes
            + values.nbytes
            + len(words) * self._places.itemsize
        )
        if len(words) and n_bytes <= self._free_bytes:
            self._free_bytes -= n_bytes
            order = np.argsort(hashes)
            insert_positions = np.searchsorted(self._sorted_hashes, hashes[order])
            self._sorted_hashes = np.insert(
                self._sorted_hashes, insert_positions, hashes[order]
            )
            self._places = np.insert(
                self._places, insert_positions, len(self._words) + order
            )
            self._words = pa.concat_arrays([self._words, words])
            self._values = pa.concat_arrays([self._values, values])
