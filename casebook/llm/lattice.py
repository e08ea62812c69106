"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress
from math import exp, log1p

import numpy as np

# With probabilities from 1e-9 to 1, longer words would underflow or overflow the path sums.
MAX_WORD_BYTES = 64
# Path probabilities are scaled by this factor per byte to keep the sums within floating-point range.
_SCALE_FACTOR = 30_000.0
# This byte never occurs in valid UTF-8, so no piece can span it.
_WORD_SEPARATOR = b"\xff"

# Piece occurrences as parallel arrays: start byte offsets, end byte offsets and piece IDs.
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


def _concat_words(words: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(_WORD_SEPARATOR.join([*words, b""]), np.uint8)


class Vocabulary:
    """A trie of ``pieces``, with single-byte fallback pieces so that any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted(
            {*pieces, *(bytes([byte]) for byte in range(256))} - {b"", _WORD_SEPARATOR}
        )
        self.gains = _SCALE_FACTOR ** np.array([len(piece) for piece in self.pieces])
        prefixes = sorted(
            {piece[:n] for piece in self.pieces for n in range(len(piece) + 1)}
        )
        # State 0 is the dead state; state 1 is the root (the empty prefix).
        states = {prefix: state for state, prefix in enumerate(prefixes, start=1)}
        self.steps = np.zeros((len(states) + 1, 256), np.min_scalar_type(len(states)))
        for prefix in prefixes[1:]:
            self.steps[states[prefix[:-1]], prefix[-1]] = states[prefix]
        self.piece_of_state = np.full(len(states) + 1, -1)
        self.piece_of_state[[states[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )

    def edges(self, text: np.ndarray, origins: np.ndarray) -> Iterator[Edges]:
        """Yield edges for the pieces in ``text`` that start at ``origins``, grouped by length."""
        states, length = np.ones(len(origins), np.intp), 0
        while len(origins):
            states = self.steps[states, text[origins + length]]
            active = np.flatnonzero(states)
            length = length + 1
            origins = origins[active]
            states = states[active].astype(np.intp)
            piece_ids = self.piece_of_state[states]
            if len(matched := np.flatnonzero(piece_ids >= 0)):
                yield origins[matched], origins[matched] + length, piece_ids[matched]


class Lattice:
    """A lattice for a batch of short words, with an edge between byte offsets per piece occurrence.

    Edges are grouped into layers by their start offset within the word, so summing over all paths
    takes one vectorized operation per layer for the whole batch.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]):
        text = _concat_words(words)
        self._gains = vocabulary.gains
        self._n_positions = len(text)
        self._ends = np.flatnonzero(text == _WORD_SEPARATOR[0])
        self._lengths = np.diff(self._ends, prepend=-1) - 1
        self._layers = []
        starts = self._starts = self._ends - self._lengths
        while len(starts := starts[text[starts] != _WORD_SEPARATOR[0]]):
            self._layers += vocabulary.edges(text, starts)
            starts = starts + 1

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self._n_positions)
        sums[self._starts] = 1
        for origins, targets, piece_ids in self._layers:
            sums[targets] += sums[origins] * weights[piece_ids]
        return sums

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        totals = self._forward(probabilities * self._gains)[self._ends]
        return np.log(totals) - self._lengths * np.log(_SCALE_FACTOR)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations."""
        weights = probabilities * self._gains
        forward = self._forward(weights)
        backward = np.zeros(self._n_positions)
        backward[self._ends] = word_counts / forward[self._ends]
        counts = np.zeros(len(weights))
        for origins, targets, piece_ids in reversed(self._layers):
            edge_backward = weights[piece_ids] * backward[targets]
            backward[origins] += edge_backward
            np.add.at(counts, piece_ids, forward[origins] * edge_backward)
        return counts


class LongLattice:
    """A lattice for a single word of any length, evaluated edge by edge in log space."""

    def __init__(self, vocabulary: Vocabulary, word: bytes):
        edges_by_length = vocabulary.edges(
            _concat_words([word]), np.arange(len(word), dtype=np.int32)
        )
        origins, targets, piece_ids = map(np.concatenate, zip(*edges_by_length))
        order = np.argsort(origins, kind="stable")
        self._origins = origins[order]
        self._targets = targets[order]
        self._pieces = piece_ids[order]
        self._n_positions = len(word) + 1

    def _log_sums(
        self, origins: np.ndarray, targets: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Return the log-sum-exp over all paths from ``origins[0]`` to each position."""
        sums = memoryview(np.full(self._n_positions, -np.inf))
        sums[origins[0]] = 0.0
        for origin, target, log_prob in zip(
            *map(memoryview, (origins, targets, log_probs))
        ):
            low, high = sums[target], sums[origin] + log_prob
            if low > high:
                low, high = high, low
            sums[target] = high + log1p(exp(low - high))
        return np.asarray(sums)

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the word's log-likelihood; see :meth:`Lattice.log_likelihoods`."""
        log_probs = np.log(probabilities[self._pieces])
        return self._log_sums(self._origins, self._targets, log_probs)[-1:]

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the word's expected piece counts; see :meth:`Lattice.expected_counts`."""
        log_probs = np.log(probabilities[self._pieces])
        forward = self._log_sums(self._origins, self._targets, log_probs)
        backward = self._log_sums(
            self._targets[::-1], self._origins[::-1], log_probs[::-1]
        )
        posteriors = np.exp(
            forward[self._origins] + log_probs + backward[self._targets] - forward[-1]
        )
        return word_counts * np.bincount(self._pieces, posteriors, len(probabilities))


def _split_at_safe_boundaries(
    vocabulary: Vocabulary, words: Sequence[bytes]
) -> tuple[list[bytes], np.ndarray]:
    """Split words at boundaries that no piece spans, and return the chunks and their word indices.

    Every segmentation passes through such a boundary, so a word's likelihood factorizes over chunks.
    """
    text = _concat_words(words)
    is_end = text == _WORD_SEPARATOR[0]
    max_target = np.arange(len(text))
    for origins, targets, _ in vocabulary.edges(text, np.flatnonzero(~is_end)):
        max_target[origins] = targets
    boundaries = (
        np.flatnonzero(
            np.maximum.accumulate(max_target)[:-1] == np.arange(1, len(text))
        )
        + 1
    )
    # The first and last safe boundaries in each MAX_WORD_BYTES block are enough to keep chunks short.
    is_new_block = np.diff(boundaries // MAX_WORD_BYTES, prepend=-1, append=-1) != 0
    split_points = boundaries[
        (is_new_block[:-1] | is_new_block[1:]) & ~is_end[boundaries]
    ]
    chunks = (
        np.insert(text, split_points, _WORD_SEPARATOR[0])
        .tobytes()
        .split(_WORD_SEPARATOR)[:-1]
    )
    ends = np.flatnonzero(is_end)
    return chunks, np.searchsorted(ends, np.union1d(split_points, ends))


def build_lattices(
    vocabulary: Vocabulary, words: Sequence[bytes]
) -> Iterator[tuple[np.ndarray, Lattice | LongLattice]]:
    """Yield ``(word_indices, lattice)`` pairs covering all segmentations of words of any length.

    Each lattice entry maps to a word. Sum a word's entries for its log-likelihood or expected counts.
    """
    is_short = np.fromiter(map(len, words), np.intp) <= MAX_WORD_BYTES
    yield np.flatnonzero(is_short), Lattice(vocabulary, [*compress(words, is_short)])
    if is_short.all():
        return
    chunks, long_word_indices = _split_at_safe_boundaries(
        vocabulary, [*compress(words, ~is_short)]
    )
    word_indices = np.flatnonzero(~is_short)[long_word_indices]
    is_short_chunk = np.fromiter(map(len, chunks), np.intp) <= MAX_WORD_BYTES
    yield word_indices[is_short_chunk], Lattice(
        vocabulary, [*compress(chunks, is_short_chunk)]
    )
    for chunk_index in np.flatnonzero(~is_short_chunk):
        yield word_indices[[chunk_index]], LongLattice(vocabulary, chunks[chunk_index])
