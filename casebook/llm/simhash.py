"""Detect near-duplicate texts using SimHash and an inverted index over fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index has a posting list of fingerprints for each (position, byte). Shared posting lists are counted
per pair, and the exact distance is computed only for pairs that reach this threshold.

A posting list holds 1/256 of the corpus, too much to compare pairwise. However, one half of the
fingerprint must contain at least half of the matching bytes, so the index is partitioned into
*cells*: intersections of that many posting lists from one half. Every near-duplicate pair shares a
cell, within which the remaining posting lists are counted.
"""

from __future__ import annotations

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casebook.functions.text import column
from casebook.llm.groups import find_min_reachable, with_group_representatives
from casebook.llm.rows import ROW_KEY, fetch_rows, row_key
from casebook.llm.tiles import TILE_KEY, Tiling
from casebook.llm.workers import apply_text_udf, prepare_workers
from casebook.operators.joins import Lookup, join_lookups
from casebook.sources.scratch import pin

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BLOCK_SIZE = 768

_FINGERPRINT_BYTES = 8
_HALF_BYTE_RANGES = (range(0, 4), range(4, 8))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def simhash(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Shingles are hashed with XXH64, and
    every occurrence counts. Text shorter than a shingle is treated as one shingle, and text that is
    null or has no words has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value, shingle_words) for value in texts.to_pylist()], pa.int64()
        )

    return apply_text_udf(docs, text, hash_batch, "bigint")


def cell_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Return sets of byte positions such that any near-duplicate pair matches on at least one."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "A byte index needs a distance from 0 to 7, so that some byte must agree"
        )
    width = math.ceil((_FINGERPRINT_BYTES - max_distance) / 2)
    return [
        positions
        for half in _HALF_BYTE_RANGES
        for positions in combinations(half, width)
    ]


def _cell_key(
    fingerprint: Column, set_index: int, positions: tuple[int, ...]
) -> Column:
    """Pack the position set's index into the upper 32 bits and its bytes into the lower 32."""
    mask = sum(0xFF << 8 * (position % 4) for position in positions)
    half = F.shiftrightunsigned(fingerprint, 32 * (positions[0] // 4))
    return half.bitwiseAND(mask) + (set_index << 32)


def _find_candidate_pairs(
    rows: np.ndarray, list_ids: np.ndarray, sides: np.ndarray, n_rows: int
) -> np.ndarray:
    """Find pairs of ``rows`` in the same posting list but on different sides.

    Each pair ``(a, b)`` is encoded as the integer ``a * n_rows + b``.
    """
    sort_keys = list_ids * n_rows + sides
    order = np.argsort(sort_keys)
    rows = rows[order]
    list_ids = list_ids[order]
    sort_keys = sort_keys[order]
    starts = np.searchsorted(sort_keys, sort_keys, side="right")
    counts = np.searchsorted(list_ids, list_ids, side="right") - starts
    match_indices = np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )
    return np.repeat(rows * n_rows, counts) + rows[match_indices]


def _link_tiles(tiles: pa.Table, max_distance: int) -> pa.Table:
    """Find and verify candidate pairs in each tile, and return edges spanning their components."""
    nodes, block, cell, left, right = (
        tiles[c].to_numpy() for c in ("node", "block", *TILE_KEY)
    )
    n_rows = len(nodes)
    position_sets = np.array(cell_positions(max_distance))
    tile_ids = np.unique(
        np.column_stack([cell, left, right]), axis=0, return_inverse=True
    )[1].ravel()
    sides = np.where(left == right, np.arange(n_rows), block == right)
    candidates = []
    for position in range(_FINGERPRINT_BYTES):
        rows = np.flatnonzero((position_sets[cell >> 32] != position).all(axis=1))
        list_ids = tile_ids[rows] * 256 + (nodes[rows] >> 8 * position & 0xFF)
        candidates.append(_find_candidate_pairs(rows, list_ids, sides[rows], n_rows))
    pairs, shared_lists = np.unique(np.concatenate(candidates), return_counts=True)
    shared_bytes = shared_lists + position_sets.shape[1]
    a, b = np.divmod(pairs[shared_bytes >= _FINGERPRINT_BYTES - max_distance], n_rows)
    is_match = np.bitwise_count((nodes[a] ^ nodes[b]).view(np.uint64)) <= max_distance
    min_reachable = find_min_reachable(nodes, a[is_match], b[is_match])
    return pa.table({"node": nodes, "reached": min_reachable}).filter(
        pa.array(nodes != min_reachable)
    )


def _find_spanning_links(
    nodes: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    cell_keys = [
        _cell_key(F.col("node"), *entry)
        for entry in enumerate(cell_positions(max_distance))
    ]
    members = nodes.select("node", F.explode(F.array(*cell_keys)).alias("cell"))
    tiling = Tiling(members, F.lit(True), block_size)
    # Most tiles hold only two or three fingerprints, so process them in batches.
    n_batches = tiling.most_rows() // (2 * block_size) + 1
    batched_tiles = tiling.rows().withColumn(
        "bundle", F.pmod(F.xxhash64(*TILE_KEY), n_batches)
    )

    def link_batch(tiles: pa.Table) -> pa.Table:
        return _link_tiles(tiles, max_distance)

    return batched_tiles.groupBy("bundle").applyInArrow(
        link_batch, "node bigint, reached bigint"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``leader``, the minimum id in the connected component, to ``(id, fingerprint)`` rows.

    Fingerprints are deduplicated before indexing. ``block_size`` bounds memory per task and does
    not affect the result.
    """
    prepare_workers(fingerprints.sparkSession)
    rows = pin(fingerprints.select("id", F.col("fingerprint").alias("node")))
    aggregates = F.min("id").alias("first"), F.count("*").alias("copies")
    nodes = pin(rows.groupBy("node").agg(*aggregates))
    components = with_group_representatives(
        nodes, _find_spanning_links(nodes, max_distance, block_size)
    )
    return join_lookups(
        rows, Lookup(components.select("node", "leader"), ["node"])
    ).select(
        "id",
        F.col("node").alias("fingerprint"),
        F.coalesce("leader", "id").alias("leader"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, its :func:`simhash` as ``fingerprint``, and its ``component_id``.

    Rows are linked if their Hamming distance is at most ``max_distance``, so null and empty texts
    are grouped together. ``component_id`` is the minimum id in the group, or null if all its ids
    are null. Duplicate rows are preserved.
    """
    fingerprint = simhash(docs, text, shingle_words).alias("fingerprint")
    fingerprints = docs.select(column(id_column).alias("id"), fingerprint)
    return group_fingerprints(fingerprints, max_distance).toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the row.
    """
    fingerprint = simhash(docs, text, shingle_words).alias("fingerprint")
    fingerprints = docs.select(row_key(docs, id_column).alias("id"), fingerprint)
    representatives = group_fingerprints(fingerprints, max_distance).select(
        F.col("leader").alias(ROW_KEY)
    )
    return fetch_rows(docs, id_column, representatives.distinct())
