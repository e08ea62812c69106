"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of its pieces'
squared lengths). Pieces are placed longest first, each into the best-fitting sequence that stays
within all three limits, or into a new sequence if none does.

Pieces are ranked by length and assigned to shards round-robin. Each shard therefore mirrors the
corpus's length distribution and can be packed independently, almost as tightly as the full corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casebook.llm.rows import ROW_KEY, row_key
from casebook.llm.workers import prepare_workers
from casebook.operators.ordering import with_row_numbers
from casebook.sources.scratch import pin

PIECES_PER_SHARD = 8192

# Maps the sequences' remaining capacity and a piece's demand, both as fractions of each limit, to
# a cost per dimension. The sequence with the lowest weighted sum is chosen.
FitCostFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def residual_norm(room: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Return squared residuals, favoring the sequence with the least capacity left over."""
    return (room - demand) ** 2


def dot_product(room: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Return negated products, favoring the sequence whose free capacity aligns with the demand."""
    return -room * demand


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence, and the weight of each dimension in the fit cost.

    ``attention_share`` is the maximum attention cost, relative to a single full-length piece.
    """

    tokens: int = 2048
    documents: int = 128
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.001)
    misfit: FitCostFn = residual_norm

    def __post_init__(self) -> None:
        if self.limits().min() < 1:
            raise ValueError("Every capacity must hold at least one token")

    def limits(self) -> np.ndarray:
        """Return the token, document and attention cost limits of a sequence."""
        return np.array(
            [self.tokens, self.documents, int(self.attention_share * self.tokens**2)]
        )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces into bins in the given order.

    Return two arrays with an entry per piece: the index of the first piece in its bin, and its
    token offset within that bin.
    """
    limits = capacity.limits()
    weights = np.array(capacity.weights)
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    n_bins = 0
    first_pieces, bins, offsets = np.empty((3, len(lengths)), np.int64)
    for piece_idx, demand in enumerate(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    ):
        candidates = np.flatnonzero(
            (remaining[:, :n_bins] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            costs = capacity.misfit(
                remaining[:, candidates].T / limits, demand / limits
            )
            bin_idx = candidates[np.argmin(costs @ weights)]
        else:
            bin_idx, first_pieces[n_bins], n_bins = n_bins, piece_idx, n_bins + 1
        bins[piece_idx], offsets[piece_idx] = (
            bin_idx,
            capacity.tokens - remaining[0, bin_idx],
        )
        remaining[:, bin_idx] -= demand
    return first_pieces[bins], offsets


def pack_sequences(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    id_column: str = "doc_id",
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack pieces by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` to each.

    Pieces are never split, dropped or deduplicated. A piece that exceeds a limit on its own gets
    its own sequence, and a null length is treated as 0. Ties in length are broken by id and ties in
    fit by the earliest sequence, so the result is independent of input order and partitioning.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    rows = pin(
        pieces.select(
            (-F.coalesce("length", F.lit(0)).cast("bigint")).alias("shortness"),
            row_key(pieces, id_column),
            F.monotonically_increasing_id().alias("serial"),
            F.struct("*").alias("piece"),
        )
    )
    n_shards = max(1, math.ceil(rows.count() / shard_pieces))
    ranked = with_row_numbers(rows, ["shortness", ROW_KEY, "serial"], "rank")
    sharded = ranked.select(
        (F.col("rank") % n_shards).alias("shard"), "rank", "shortness", "piece"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        first_pieces, offsets = pack_best_fit(-shard["shortness"].to_numpy(), capacity)
        sequence_ids = shard["rank"].take(first_pieces)
        return pa.table(
            {"piece": shard["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([rows.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces per sequence, and collect their ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )
