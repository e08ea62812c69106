"""Gradient-boosted trees following Spark ML's algorithm, trained on cached blocks of binned rows.

Each tree level takes one Spark pass to aggregate residuals by node and bin. Only the smaller child
of a split is aggregated; its sibling's histogram is derived by subtraction from the parent's.

The rows are cached once. Each row's margin, the sum of the tree predictions so far, is cached
separately and is all that a new tree rewrites. That pass also builds the next root histogram.
"""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, zip_longest
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.sql import SparkSession

from casebook.models.binning import MAX_BINS, BinEdges, BinnedRows, TargetStats
from casebook.models.ensemble import LOGISTIC, NODES, SUM, Ensemble, build_node_table
from casebook.models.splits import (
    LEAF,
    Nodes,
    SplitRules,
    pack_weighted_targets,
    compute_child_sizes,
    pick,
    pieces,
    route,
)
from casebook.sources.scratch import get_shared_folder

_TREES_PER_CHECKPOINT = 20
# A packed word holds three features of 32 bins each.
_WORD_BITS = 15
# Bounds task memory: the accumulators take half a megabyte per node and word.
_NODES_PER_PASS = 64
# Reading the accumulators costs about as much as adding a block, so several blocks share them.
_BLOCKS_PER_HISTOGRAM = 16
# At other storage levels, PySpark compresses blocks for each tree and decompresses them each pass.
_UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER
_ROOT = Nodes.leaves(np.array([1]), np.zeros((1, 1)))


class _BitField(NamedTuple):
    """The location of one feature's bin index within a row's packed words."""

    word: int
    shift: int
    mask: int


def _allocate_bit_fields(n_bins: Sequence[int]) -> Iterator[_BitField]:
    word, shift = 0, 0
    for width in ((n - 1).bit_length() for n in n_bins):
        if shift + width > _WORD_BITS:
            word, shift = word + 1, 0
        yield _BitField(word, shift, 2**width - 1)
        shift += width


class _PackedBlock(NamedTuple):
    """A block of rows with bit-packed bins. ``margin`` is None until the first tree is applied."""

    fields: list[_BitField]
    words: np.ndarray
    actual: np.ndarray
    weight: np.ndarray
    margin: np.ndarray | None = None

    @classmethod
    def of(
        cls, indexed_block: tuple[int, BinnedRows], n_bins: Sequence[int] = ()
    ) -> _PackedBlock:
        _, rows = indexed_block
        fields = list(_allocate_bit_fields(n_bins or [MAX_BINS] * rows.bins.shape[1]))
        words = np.zeros((fields[-1].word + 1, len(rows.bins)), np.uint16)
        for field, bins in zip(fields, rows.bins.T):
            words[field.word] |= bins.astype(np.uint16) << field.shift
        return cls(fields, words, rows.target, rows.weight)

    def columns(self, features: Sequence[int] | None = None) -> np.ndarray:
        """Unpack the bin indices of the given features, or of all features by default."""
        fields = self.fields if features is None else [self.fields[i] for i in features]
        columns = np.empty((len(fields), len(self.weight)), np.uint8)
        for field, bins in zip(fields, columns):
            bins[:] = self.words[field.word] >> field.shift
            bins &= field.mask
        return columns


def _reindex_features(tree: Nodes) -> tuple[Nodes, np.ndarray]:
    """Return the tree reindexed to only its split features, and their original indices."""
    is_internal = tree.feature != LEAF
    used_features = np.unique(tree.feature[is_internal])
    return (
        tree._replace(
            feature=np.where(
                is_internal, used_features.searchsorted(tree.feature), LEAF
            )
        ),
        used_features,
    )


@cache
def _freeze_gc() -> None:
    """Exclude a worker's loaded modules from the garbage collection that follows each short task."""
    gc.collect()
    gc.freeze()


def _compute_residuals(
    actual: np.ndarray, margin: np.ndarray | None, target: TargetStats
) -> np.ndarray:
    """Return the target for the first tree, then the negative gradient of log or squared loss."""
    if margin is None:
        return 2.0 * actual - 1 if target.is_class else actual
    if not target.is_class:
        return 2 * (actual - margin)
    signed_label = 4.0 * actual - 2
    odds = signed_label * margin
    np.exp(odds, out=odds)
    odds += 1
    signed_label *= 2
    return np.divide(signed_label, odds, out=odds)


def _all_feature_candidates(nodes: np.ndarray, n_features: int) -> np.ndarray:
    return np.tile(np.arange(n_features), (len(nodes), 1))


def _build_residual_histogram(
    blocks: Iterable[_PackedBlock],
    target: TargetStats,
    tree: Nodes,
    nodes: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Sum weights and residuals by node, feature and bin.

    Features packed in the same word share a joint histogram, which takes one addition per row.
    """
    node_slots = np.full(len(tree.node), len(nodes), np.min_scalar_type(len(nodes)))
    node_slots[tree.node.searchsorted(nodes)] = np.arange(len(nodes))
    tree, used_features = _reindex_features(tree)
    fields, joint_histograms = [], None
    for block in blocks:
        fields, words, actual, weight, margin = block
        if joint_histograms is None:
            joint_histograms = np.zeros((len(words), len(nodes) << _WORD_BITS), complex)
        active_rows = None
        if len(tree.node) > 1:
            row_slots = route(
                tree.node,
                tree.feature,
                tree.cut,
                block.columns(used_features),
                node_slots,
            )
            active_rows = np.flatnonzero(row_slots < len(nodes))
        for chunk in pieces(len(weight if active_rows is None else active_rows)):
            take = (
                itemgetter(chunk)
                if active_rows is None
                else partial(pick, positions=active_rows[chunk])
            )
            residuals = _compute_residuals(
                take(actual), None if margin is None else take(margin), target
            )
            increments = pack_weighted_targets(take(weight), target.summable(residuals))
            offset = (
                np.intp(0)
                if active_rows is None
                else take(row_slots).astype(np.intp) << _WORD_BITS
            )
            for joint_histogram, word in zip(joint_histograms, words):
                np.add.at(joint_histogram, take(word) + offset, increments)
    histogram = np.zeros((len(nodes), n_features, MAX_BINS), complex)
    for word, joint_histogram in enumerate(joint_histograms if fields else []):
        cells = np.flatnonzero(joint_histogram.real > 0)
        cell_sums = pick(joint_histogram, cells)
        node_offsets = (cells >> _WORD_BITS) * (n_features * MAX_BINS)
        for feature, field in enumerate(fields):
            if field.word == word:
                bins = cells >> field.shift & field.mask
                np.add.at(
                    histogram.ravel()[feature * MAX_BINS :],
                    node_offsets + bins,
                    cell_sums,
                )
    return np.stack([histogram.real, histogram.imag])


def _aggregate_histograms(
    train_rdd: RDD, target: TargetStats, tree: Nodes, nodes: np.ndarray, n_features: int
) -> np.ndarray:
    """Aggregate residual histograms across partitions for the given leaves of a partial tree."""
    if len(nodes) > _NODES_PER_PASS:
        halves = np.array_split(nodes, 2)
        return np.hstack(
            [
                _aggregate_histograms(train_rdd, target, tree, half, n_features)
                for half in halves
            ]
        )

    def aggregate_partition(
        blocks: Iterable[_PackedBlock],
    ) -> Iterator[tuple[bytes, int]]:
        _freeze_gc()
        histogram = _build_residual_histogram(blocks, target, tree, nodes, n_features)
        yield pa.compress(histogram.tobytes(), "zstd", asbytes=True), histogram.nbytes

    buffers = (
        pa.decompress(*result, "zstd")
        for result in train_rdd.mapPartitions(aggregate_partition).collect()
    )
    return sum(map(np.frombuffer, buffers)).reshape(2, len(nodes), -1, MAX_BINS)


def _apply_tree(
    tree: Nodes, target: TargetStats, blocks: Iterable[_PackedBlock]
) -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
    """Yield each block's margins after adding ``tree``, with a histogram of the new residuals.

    Blocks share one histogram per batch: the first block is paired with it and the rest with 0.
    """
    _freeze_gc()
    tree, used_features = _reindex_features(tree)

    def update_margin(block: _PackedBlock) -> _PackedBlock:
        leaves = route(tree.node, tree.feature, tree.cut, block.columns(used_features))
        margin = pick(tree.value[:, 0], leaves)
        if block.margin is not None:
            margin += block.margin
        return block._replace(margin=margin)

    for batch in batched(map(update_margin, blocks), _BLOCKS_PER_HISTOGRAM):
        root_histogram = _build_residual_histogram(
            batch, target, _ROOT, _ROOT.node, len(batch[0].fields)
        )
        yield from zip_longest(
            (block.margin for block in batch), [root_histogram], fillvalue=0
        )


def _with_margin(
    pair: tuple[_PackedBlock, tuple[np.ndarray, np.ndarray | int]],
) -> _PackedBlock:
    block, (margin, _) = pair
    return block._replace(margin=margin)


def _cache_unbatched(blocks: RDD) -> RDD:
    """Cache blocks with an unbatched serialiser so ``zip`` does not reserialise them on each pass."""
    return blocks._reserialize(CPickleSerializer()).persist(_UNCOMPRESSED)


@dataclass(frozen=True)
class Boosting(SplitRules):
    """Gradient boosting for regression or binary classification, without row or feature sampling."""

    maxIter: int = 20
    stepSize: float = 0.1

    def fit(
        self, spark: SparkSession, blocks: RDD, target: TargetStats, edges: BinEdges
    ) -> Ensemble:
        """Train the ensemble on the output of :func:`~casebook.models.binning.cached_blocks`."""
        if target.width > 1:
            raise ValueError(
                "Boosting predicts a number or the probability of one class"
            )
        get_shared_folder(spark)
        pack_block = partial(
            _PackedBlock.of, n_bins=[len(thresholds) + 1 for thresholds in edges]
        )
        packed_rdd = _cache_unbatched(blocks.map(pack_block))
        margin_rdds = []
        trees = []
        try:
            packed_rdd.checkpoint()
            train_rdd, root_histogram = packed_rdd, _aggregate_histograms(
                packed_rdd, target, _ROOT, _ROOT.node, len(edges)
            )
            for tree_id in range(self.maxIter):
                tree = self._grow(train_rdd, target, root_histogram)
                tree = tree._replace(
                    value=tree.value * (self.stepSize if tree_id else 1.0)
                )
                trees.append(build_node_table(tree_id, tree))
                if len(trees) == self.maxIter:
                    break
                margin_rdds.append(
                    _cache_unbatched(
                        train_rdd.mapPartitions(partial(_apply_tree, tree, target))
                    )
                )
                if len(trees) % _TREES_PER_CHECKPOINT == 0:
                    margin_rdds[-1].checkpoint()
                train_rdd, root_histogram = (
                    packed_rdd.zip(margin_rdds[-1]).map(_with_margin),
                    margin_rdds[-1].values().sum(),
                )
                if len(margin_rdds) > 1:
                    margin_rdds.pop(0).unpersist()
        finally:
            for rdd in (packed_rdd, *margin_rdds):
                rdd.unpersist()
        nodes_df = spark.createDataFrame(
            pa.concat_tables(trees).combine_chunks(), NODES
        )
        link = LOGISTIC if target.is_class else SUM
        return Ensemble.of(nodes_df, edges, link, self.maxIter, self.maxDepth)

    def _grow(
        self, train_rdd: RDD, target: TargetStats, histogram: np.ndarray
    ) -> Nodes:
        """Grow one tree level by level, starting from its root ``histogram``."""
        levels = []
        leaves = _ROOT
        n_features = histogram.shape[2]
        while True:
            candidates = _all_feature_candidates(leaves.node, n_features)
            level, leaves = self.split(leaves.node, candidates, histogram)
            levels.append(level)
            tree = Nodes.joined([*levels, leaves])
            if len(levels) >= self.maxDepth or not len(leaves.node):
                return tree
            smaller_side = compute_child_sizes(level, candidates, histogram[0]).argmin(
                axis=1
            )
            smaller_children = 2 * np.arange(len(smaller_side)) + smaller_side
            child_histogram = _aggregate_histograms(
                train_rdd, target, tree, leaves.node[smaller_children], n_features
            )
            histogram = np.repeat(
                histogram[:, level.feature != LEAF] - child_histogram, 2, axis=1
            )
            histogram[:, smaller_children] = child_histogram
