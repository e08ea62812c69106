"""Quantile binning of training rows for tree models, using one byte per feature."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.shipping import ship_package

MAX_BINS = 32
# Approximate maximum number of values sampled per feature to compute its bin edges.
_EDGE_SAMPLE_SIZE = 10_000
_ROWS_PER_BLOCK = 100_000

BinEdges = Sequence[Sequence[float]]


class BinnedRows(NamedTuple):
    """A matrix of binned features, with the target and sample weight of each row."""

    bins: np.ndarray
    target: np.ndarray
    weight: np.ndarray

    def take(self, positions: np.ndarray) -> BinnedRows:
        """Return the rows at the given positions."""
        return BinnedRows(*(values.take(positions, axis=0) for values in self))


@dataclass(frozen=True)
class TargetStats:
    """Summary statistics of the target over all training rows.

    A leaf holds ``width`` values: one mean (possibly of a binary label) or one proportion per class.
    """

    n_rows: int
    largest: float
    is_class: bool
    width: int
    class_weights: Sequence[float] | None

    def summable(self, values: np.ndarray) -> np.ndarray:
        """Quantise targets or residuals so that floating-point sums are exact in any order."""
        step = math.ulp(8.0 * self.n_rows * (1 if self.is_class else self.largest or 1))
        return np.rint(values / step) * step


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest unsigned integer type of up to 32 bits, if the cast is lossless."""
    if len(values) and 0 <= values.min() and values.max() < 2**32:
        downcast = values.astype(np.min_scalar_type(int(values.max())))
        return downcast if np.array_equal(downcast, values) else values
    return values


def _compute_quantile_edges(values: np.ndarray, counts: np.ndarray) -> list[float]:
    """Compute bin edges between sorted values, using the same method as Spark ML's trees."""
    midpoints = (values[:-1] / 2 + values[1:] / 2).tolist()
    if len(values) <= MAX_BINS:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    edges = []
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(edges) + 1) * cumulative_counts[-1] / MAX_BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
    return edges


def bin_edges(rows: DataFrame, n_rows: int, n_features: int) -> BinEdges:
    """Compute approximately equal-frequency bin edges for each element of ``features``.

    Frequent values use their exact counts. Rare values, such as keys, are sampled by hash to a
    bounded number and reweighted to represent the rest.
    """
    exploded_df = rows.select(F.posexplode("features").alias("feature", "value"))
    counts_df = exploded_df.groupBy("feature", "value").count()
    is_sampled = (
        F.pmod(F.xxhash64("value"), F.lit(n_rows)) < F.col("count") * _EDGE_SAMPLE_SIZE
    )
    sample = counts_df.filter(is_sampled).toArrow().sort_by("value")
    feature_ids, values, counts = (column.to_numpy() for column in sample.columns)
    counts = np.maximum(counts, n_rows / _EDGE_SAMPLE_SIZE)
    return [
        _compute_quantile_edges(values[feature_ids == i], counts[feature_ids == i])
        for i in range(n_features)
    ]


def to_bins(features: pa.Array, edges: BinEdges) -> np.ndarray:
    """Return the bin index of every value in a column of equal-length arrays."""
    columns = features.flatten().to_numpy().reshape(-1, len(edges)).T
    bins = [
        np.searchsorted(thresholds, values).astype(np.uint8)
        for thresholds, values in zip(edges, columns)
    ]
    return np.stack(bins, axis=1)


def bins_to_bytes(bins: np.ndarray) -> pa.Array:
    """Encode each row of bin indices as a single fixed-size binary value."""
    return pa.Array.from_buffers(
        pa.binary(bins.shape[1]), len(bins), [None, pa.py_buffer(bins)]
    )


@contextmanager
def cached_blocks(
    rows: DataFrame, n_rows: int, edges: BinEdges
) -> Iterator[RDD[tuple[int, BinnedRows]]]:
    """Bin the rows of ``features`` and ``actual`` and cache them as an RDD of ``(id, block)``.

    Rows with identical bins and target are deduplicated, with their count as the weight. A block's
    rows and their order are independent of the input partitioning and the cluster.
    """

    def bin_features(features: pa.Array) -> pa.Array:
        return bins_to_bytes(to_bins(features, edges)).cast(pa.binary())

    def serialize_block(group: pa.Table) -> pa.Table:
        group = group.sort_by([("bins", "ascending"), ("actual", "ascending")])
        bins = np.frombuffer(b"".join(group["bins"].to_numpy()), np.uint8).reshape(
            len(group), -1
        )
        block = BinnedRows(
            bins,
            *(
                downcast_unsigned(group[name].to_numpy())
                for name in ("actual", "count")
            ),
        )
        return pa.table({"packed": [pickle.dumps((group["block"][0].as_py(), block))]})

    ship_package(rows.sparkSession)
    n_blocks = math.ceil(n_rows / _ROWS_PER_BLOCK)
    n_partitions = min(n_blocks, rows.sparkSession.sparkContext.defaultParallelism)
    blocks = (
        rows.select(
            F.arrow_udf(bin_features, "binary")("features").alias("bins"), "actual"
        )
        .groupBy("bins", "actual")
        .count()
        .withColumn(
            "block", F.pmod(F.xxhash64("bins", "actual"), F.lit(n_blocks)).cast("int")
        )
        .repartitionById(n_partitions, "block")
        .groupBy("block")
        .applyInArrow(serialize_block, "packed binary")
        .rdd.map(lambda row: pickle.loads(row.packed))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield blocks
    finally:
        blocks.unpersist()
