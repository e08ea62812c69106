"""Near-duplicate vector detection using an exact range join in metric space.

On the unit sphere, a cosine threshold corresponds to a distance ``r``. Sampled pivots partition the
sphere into Voronoi cells, and each vector's home cell is that of its nearest pivot. If two vectors
in different cells are within ``r``, the segment between them crosses the hyperplane that bisects
the two pivots. By the triangle inequality their distances to that hyperplane sum to at most ``r``,
so one of them is within ``r / 2`` of it. Each vector is therefore replicated to every cell whose
hyperplane is that close, after which cells can be joined independently without missing a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import column
from casebook.llm.groups import find_min_reachable, with_group_representatives
from casebook.llm.tiles import TILE_KEY, Tiling
from casebook.llm.workers import prepare_workers
from casebook.operators.joins import Lookup, join_lookups
from casebook.sources.scratch import pin

BLOCK_SIZE = 4096
# Caps the broadcast pivots at 32 MB. Fewer pivots give larger cells but the same result.
MAX_PIVOT_ELEMENTS = 2**22

# Cell sizes vary. At this average fill ratio, most cells still fit in a single block.
_TARGET_FILL_RATIO = 0.7
_DISTANCE_BATCH_SIZE = 2**20
# Ensures that floating-point error can only add a replica, never drop one.
_DISTANCE_TOLERANCE = 1e-6


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise equal-length vectors. Power-of-two prescaling avoids overflow and underflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def place(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell and a boolean mask of the other cells to replicate it to."""
    sq_norms = (pivots**2).sum(axis=1)
    rows = np.arange(len(points))
    sq_dists = sq_norms - 2 * points @ pivots.T
    homes = sq_dists.argmin(axis=1)
    pivot_dists = np.sqrt(
        np.maximum(sq_norms + sq_norms[homes, None] - 2 * pivots[homes] @ pivots.T, 0)
    )
    # The distance to the bisecting hyperplane is this difference over twice the pivot distance.
    replica_mask = (
        sq_dists - sq_dists[rows, homes, None]
        <= radius * pivot_dists + _DISTANCE_TOLERANCE
    )
    replica_mask[rows, homes] = False
    return homes, replica_mask


def _assign_cells(
    sample: Broadcast, radius: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each row's ``home`` and replica (``visited``) cells, using the first ``n_pivots``."""
    for batch in batches:
        shapes = np.column_stack([batch["n_pivots"], batch["vector"].value_lengths()])
        for n_pivots, dim in np.unique(shapes, axis=0):
            pivots = sample.value[:n_pivots, :dim]
            same_shape = batch.filter((shapes == (n_pivots, dim)).all(axis=1))
            for start in range(
                0, len(same_shape), step := _DISTANCE_BATCH_SIZE // len(pivots) + 1
            ):
                rows = same_shape.slice(start, step)
                homes, replica_mask = place(
                    _l2_normalize(rows["vector"]), pivots, radius
                )
                offsets = np.append(0, replica_mask.sum(axis=1).cumsum()).astype(
                    np.int32
                )
                replicas = pa.ListArray.from_arrays(
                    offsets, np.nonzero(replica_mask)[1]
                )
                yield rows.append_column("home", pa.array(homes)).append_column(
                    "visited", replicas
                )


def _sample_pivots(distinct_vectors: DataFrame, groups: DataFrame) -> np.ndarray:
    """Sample pivots for the largest group in hash order, zero-padded to the maximum dimension."""
    max_pivots, max_dim = groups.agg(F.max("n_pivots"), F.max("group.length")).first()
    if max_pivots is None:
        return np.empty((0, 0))
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), max_dim - F.size("vector")))
    sample = distinct_vectors.orderBy("digest").limit(
        min(max_pivots, MAX_PIVOT_ELEMENTS // max_dim + 1)
    )
    return _l2_normalize(sample.select(padded).toArrow()[0].combine_chunks())


def _build_cell_members(
    distinct_vectors: DataFrame, radius: float, block_size: int
) -> DataFrame:
    """Explode each distinct vector into one row for its home cell and one per replica cell."""
    n = F.count("*")
    n_pivots = F.ceil(
        F.greatest(n**0.25, n / (_TARGET_FILL_RATIO * block_size))
    ).alias("n_pivots")
    groups = pin(distinct_vectors.groupBy("group").agg(n_pivots))
    sample = distinct_vectors.sparkSession.sparkContext.broadcast(
        _sample_pivots(distinct_vectors, groups)
    )
    rows = join_lookups(
        distinct_vectors.select("node", "group", "copies", "vector"),
        Lookup(groups, ["group"]),
    )
    schema = f"{rows.schema.toDDL()}, home bigint, visited array<bigint>"
    assigned = pin(rows.mapInArrow(partial(_assign_cells, sample, radius), schema))
    is_home = F.col("pivot") == F.col("home")
    return assigned.withColumn(
        "pivot", F.explode(F.array_append("visited", F.col("home")))
    ).select(
        "node",
        F.struct("group", "pivot").alias("cell"),
        "copies",
        "vector",
        "home",
        is_home.alias("at_home"),
        F.when(is_home, F.col("visited")).otherwise(F.array()).alias("visited"),
    )


def _iter_similarity_masks(
    rows: pa.RecordBatch, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, neighbour indices and a match mask per chunk of a tile's left block."""
    homes, block, left, right = (
        rows[name].to_numpy() for name in ("home", "block", *TILE_KEY[1:])
    )
    unit_vectors = _l2_normalize(rows["vector"])
    is_left = block == left
    replicas = rows["visited"]
    left_idx = np.flatnonzero(is_left)
    right_idx = np.flatnonzero(~is_left | (left == right))
    replica_keys = (
        replicas.value_parent_indices().to_numpy() << 32 | replicas.flatten().to_numpy()
    )
    right_matrix = unit_vectors[right_idx].T
    for chunk in np.array_split(
        left_idx, len(left_idx) * len(right_idx) // _DISTANCE_BATCH_SIZE + 1
    ):
        is_similar = unit_vectors[chunk] @ right_matrix >= threshold
        neighbours = right_idx[has_match := is_similar.any(axis=0)]
        cells, codes = np.unique(homes[neighbours], return_inverse=True)
        # Vectors replicated to each other's cells match in both. Count only the lower cell id.
        is_duplicate = np.isin(chunk[:, None] << 32 | cells, replica_keys) & (
            cells < homes[chunk, None]
        )
        is_new = ~is_duplicate[:, codes] & (
            ~is_left[neighbours] | (chunk[:, None] < neighbours)
        )
        yield chunk, neighbours, is_similar[:, has_match] & is_new


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched vector's match count and minimum reachable node within one tile."""
    (rows,) = tile.combine_chunks().to_batches()
    copies = rows["copies"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    min_reachable = rows["node"].to_numpy()
    for chunk, neighbours, match_mask in _iter_similarity_masks(rows, threshold):
        n_links[chunk] += np.einsum("ij,j", match_mask, copies[neighbours])
        n_links[neighbours] += np.einsum("ij,i", match_mask, copies[chunk])
        a, b = np.nonzero(
            match_mask & (min_reachable[chunk, None] != min_reachable[neighbours])
        )
        if len(a):
            min_reachable = find_min_reachable(min_reachable, chunk[a], neighbours[b])
    result = {"node": rows["node"], "reached": min_reachable, "n_links": n_links}
    return pa.table(result).filter(pa.array(n_links > 0))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    within: Sequence[str] = (),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Returns each row's id, its match count ``n_links``, its ``component_id`` (the minimum id in its
    connected component) and ``kept``, which is true if that is the row's own id.

    Two rows match if their double-precision cosine similarity is at least ``threshold``, their
    vectors have the same dimension, and their ``within`` columns are equal and non-null. Vectors
    that are null, empty or all zero, or contain a null or non-finite value, never match. Duplicate
    rows match each other, and identical vectors are compared only once. ``block_size`` bounds task
    memory and does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    prepare_workers(vectors.sparkSession)
    values = column(vector_column)
    keys = [column(name) for name in within]
    keys_not_null = F.array_min(
        F.array(*(key.isNotNull() for key in keys), F.lit(True))
    )
    named_keys = (key.alias(f"key_{n}") for n, key in enumerate(keys))
    group = F.struct(F.size(values).alias("length"), *named_keys)
    digest = F.struct(
        *(F.xxhash64(F.lit(half), values).alias(half) for half in ("high", "low"))
    )
    rows = vectors.select(
        column(id_column).alias("id"),
        F.when(keys_not_null & _is_finite_nonzero(values), group).alias("group"),
        digest.alias("digest"),
        values.alias("vector"),
    )
    aggregations = F.min("id").alias("first"), F.count("*").alias("copies")
    distinct_vectors = pin(
        rows.filter(F.col("group").isNotNull())
        .groupBy("group", "digest", "vector")
        .agg(*aggregations)
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _build_cell_members(
        distinct_vectors, math.sqrt(2 - 2 * threshold), block_size
    )
    tiles = Tiling(members, F.col("at_home"), block_size).rows().groupBy(*TILE_KEY)

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    matches = pin(
        tiles.applyInArrow(join_tile, "node bigint, reached bigint, n_links bigint")
    )
    clustered = with_group_representatives(
        distinct_vectors.drop("vector"), matches.select("node", "reached")
    )
    with_counts = clustered.join(
        matches.groupBy("node").agg(F.sum("n_links").alias("near")), "node", "left"
    )
    n_links = F.coalesce("near", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    component = F.coalesce("leader", "id")
    return join_lookups(
        rows.drop("vector"), Lookup(pin(with_counts), ["group", "digest"])
    ).select(
        F.col("id").alias(id_column),
        n_links.alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
