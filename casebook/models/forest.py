"""Distributed random forest training that avoids collecting full trees to the driver.

Large nodes are split using histograms aggregated across all blocks, one level of every tree per
pass. Rows are then shuffled by small node, and each small node's subtree is grown in a single task.
The driver therefore holds only the top of each tree, and each task a bounded number of rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from casebook.models.binning import (
    MAX_BINS,
    BinEdges,
    BinnedRows,
    TargetStats,
    downcast_unsigned,
)
from casebook.models.ensemble import LIKELIEST, MEAN, NODES, Ensemble, build_node_table
from casebook.models.splits import (
    Nodes,
    SplitRules,
    compute_child_sizes,
    node_depth,
    build_histogram,
    route_to_children,
    placed,
    find_leaf_rows,
)

_ROWS_PER_TASK = 2_000_000
_HISTOGRAM_CELLS = 500_000
# Up to this fraction, keeping rows that have reached a leaf is cheaper than copying the active rows.
_MAX_INACTIVE_FRACTION = 0.15

# Maps each tree ID to its partial tree and the IDs of the nodes to expand next.
_Frontier = Mapping[int, tuple[Nodes, np.ndarray]]
# A block of rows and their compressed bootstrap counts for each tree.
_BootstrapSample = tuple[BinnedRows, list[tuple[bytes, np.dtype]]]


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash each key with SplitMix64."""
    keys = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _apply_weights(rows: BinnedRows, target: TargetStats) -> BinnedRows:
    weight = rows.weight.astype(float)
    if target.class_weights:
        weight *= np.take(target.class_weights, rows.target)
    values = rows.target if target.is_class else target.summable(rows.target)
    return BinnedRows(rows.bins, values, weight)


@dataclass(frozen=True)
class Forest(SplitRules):
    """A random forest learner. Subtrees with at most ``branch_rows`` distinct rows are grown in one task.

    That limit only affects how the work is distributed; the trees are identical for any value.
    Pruning to a depth in ``prunable_to`` gives the same trees as training with that ``maxDepth``.
    """

    numTrees: int = 20
    bootstrap: bool = True
    featureSubsetStrategy: str = "auto"
    branch_rows: int = 400_000
    prunable_to: Sequence[int] = ()

    def fit(
        self, spark: SparkSession, blocks: RDD, target: TargetStats, edges: BinEdges
    ) -> Ensemble:
        """Fit the forest on blocks from :func:`~casebook.models.binning.cached_blocks`."""
        sampled_blocks = blocks.map(self._draw).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            return self._grow(spark, sampled_blocks, target, edges)
        finally:
            sampled_blocks.unpersist()

    def _grow(
        self, spark: SparkSession, blocks: RDD, target: TargetStats, edges: BinEdges
    ) -> Ensemble:
        trees, subtree_sizes = self._grow_tops(blocks, target, len(edges))
        frontier = {
            t: (trees[t], np.array(sorted(sizes)))
            for t, sizes in subtree_sizes.items()
            if sizes
        }
        n_rows = sum(sum(sizes.values()) for sizes in subtree_sizes.values())
        n_tasks = max(
            2 * spark.sparkContext.defaultParallelism,
            math.ceil(n_rows / _ROWS_PER_TASK),
        )

        def grow_subtree(group: pa.Table) -> pa.Table:
            chunks = (pickle.loads(chunk.as_buffer()) for chunk in group["rows"])
            rows = _apply_weights(
                BinnedRows(*map(np.concatenate, zip(*chunks))), target
            )
            tree_id = group["tree"][0].as_py()
            node_id = group["node"][0].as_py()
            subtree = Nodes.joined(self._grow_branch(tree_id, node_id, rows, target))
            return build_node_table(tree_id, subtree, self.prunable_to)

        def build_top_nodes(tree_id: int) -> pa.Table:
            is_final = ~np.isin(trees[tree_id].node, list(subtree_sizes[tree_id]))
            return build_node_table(tree_id, trees[tree_id], self.prunable_to).filter(
                is_final
            )

        rows_by_node = blocks.flatMap(partial(self._deal, frontier))
        nodes_df = (
            spark.createDataFrame(rows_by_node, "tree int, node bigint, rows binary")
            .repartition(
                min(n_tasks, sum(map(len, subtree_sizes.values())) or 1), "tree", "node"
            )
            .groupBy("tree", "node")
            .applyInArrow(grow_subtree, NODES)
        )
        if len(
            top_nodes := pa.concat_tables(map(build_top_nodes, trees)).combine_chunks()
        ):
            nodes_df = nodes_df.union(spark.createDataFrame(top_nodes, NODES))
        link = LIKELIEST if target.width > 1 else MEAN
        return Ensemble.of(nodes_df, edges, link, self.numTrees, self.maxDepth)

    def _grow_tops(
        self, blocks: RDD, target: TargetStats, n_features: int
    ) -> tuple[dict[int, Nodes], dict[int, dict[int, float]]]:
        """Split all large nodes and return the partial trees and the row counts of their small nodes."""
        root = Nodes.leaves(np.array([1]), np.zeros((1, target.width)))
        trees = dict.fromkeys(range(self.numTrees), root)
        n_rows = blocks.map(lambda block: len(block[0].bins)).sum()
        if n_rows <= self.branch_rows:
            return trees, {tree_id: {1: n_rows} for tree_id in trees}
        subtree_sizes = {tree_id: {} for tree_id in trees}
        frontier = dict.fromkeys(trees, (root, root.node))
        while frontier:
            partial_histograms = blocks.mapPartitions(
                partial(self._histograms, frontier, target)
            )
            next_frontier = {}
            for tree_id, histogram in partial_histograms.reduceByKey(np.add).collect():
                tree, node_ids = frontier[tree_id]
                candidates = self._candidates(tree_id, node_ids, n_features, target)
                level, children = self.split(node_ids, candidates, histogram[:-1])
                trees[tree_id] = Nodes.joined([tree, children])
                for tree_field, level_field in zip(trees[tree_id], level):
                    tree_field[np.searchsorted(tree.node, node_ids)] = level_field
                if node_depth(node_ids[0]) + 1 < self.maxDepth:
                    sizes = compute_child_sizes(
                        level, candidates, histogram[-1]
                    ).ravel()
                    is_small = sizes <= self.branch_rows
                    subtree_sizes[tree_id].update(
                        zip(children.node[is_small].tolist(), sizes[is_small])
                    )
                    if not is_small.all():
                        next_frontier[tree_id] = (
                            trees[tree_id],
                            children.node[~is_small],
                        )
            frontier = next_frontier
        return trees, subtree_sizes

    def _candidates(
        self, tree_id: int, node_ids: np.ndarray, n: int, target: TargetStats
    ) -> np.ndarray:
        """Sample a subset of the ``n`` features per node, determined by the seed, tree ID and node ID."""
        subset_sizes = {
            "all": n,
            "sqrt": math.sqrt(n),
            "onethird": n / 3,
            "log2": max(1, math.log2(n)),
        }
        default_strategy = "sqrt" if target.is_class else "onethird"
        subset_sizes["auto"] = (
            n if self.numTrees == 1 else subset_sizes[default_strategy]
        )
        subset_size = math.ceil(subset_sizes[self.featureSubsetStrategy])
        if subset_size == n:
            return np.tile(np.arange(n), (len(node_ids), 1))
        salts = np.random.SeedSequence([self.seed % 2**64, tree_id]).generate_state(
            n, np.uint64
        )
        return _splitmix64(_splitmix64(node_ids)[:, None] ^ salts).argsort(axis=1)[
            :, :subset_size
        ]

    def _draw(self, block: tuple[int, BinnedRows]) -> _BootstrapSample:
        """Bootstrap a block for every tree. Sampling costs more than a pass, so it is done once."""
        (block_id, rows), samples = block, []
        for tree_id in range(self.numTrees if self.bootstrap else 0):
            rng = np.random.default_rng([self.seed % 2**64, tree_id, block_id])
            counts = downcast_unsigned(rng.poisson(rows.weight))
            # A small block can yield an empty sample, and a tree needs at least one row.
            while not counts.any():
                counts = downcast_unsigned(rng.poisson(rows.weight))
            samples.append(
                (pa.compress(counts.tobytes(), "zstd", asbytes=True), counts.dtype)
            )
        return rows, samples

    def _bags(
        self, frontier: _Frontier, block: _BootstrapSample
    ) -> Iterator[tuple[int, BinnedRows, list[np.ndarray]]]:
        """Yield each tree's bootstrap-weighted rows and the sampled row indices per frontier node."""
        rows, samples = block
        columns = np.ascontiguousarray(rows.bins.T)
        for tree_id, (tree, node_ids) in frontier.items():
            if self.bootstrap:
                compressed, dtype = samples[tree_id]
                counts_buffer = pa.decompress(
                    compressed, len(rows.bins) * dtype.itemsize, "zstd"
                )
                rows = rows._replace(weight=np.frombuffer(counts_buffer, dtype))
            yield tree_id, rows, find_leaf_rows(
                tree, node_ids, columns, rows.weight > 0
            )

    def _histograms(
        self,
        frontier: _Frontier,
        target: TargetStats,
        blocks: Iterable[_BootstrapSample],
    ) -> Iterable[tuple[int, np.ndarray]]:
        """Aggregate each tree's frontier histogram over a partition, with row counts as the last slice."""
        histograms = {}
        for block in blocks:
            for tree_id, rows, indices_by_node in self._bags(frontier, block):
                candidates = self._candidates(
                    tree_id, frontier[tree_id][1], rows.bins.shape[1], target
                )
                row_indices, node_index = placed(indices_by_node)
                weighted_rows = _apply_weights(rows.take(row_indices), target)
                histogram = build_histogram(
                    weighted_rows, node_index, candidates, target.width, counted=True
                )
                histograms[tree_id] = histograms.get(tree_id, 0) + histogram
        return histograms.items()

    def _deal(
        self, frontier: _Frontier, block: _BootstrapSample
    ) -> Iterator[tuple[int, int, bytes]]:
        """Yield a block's sampled rows, pickled and keyed by tree and frontier node."""
        for tree_id, rows, indices_by_node in self._bags(frontier, block):
            for node_id, row_indices in zip(
                frontier[tree_id][1].tolist(), indices_by_node
            ):
                if len(row_indices):
                    yield tree_id, node_id, pickle.dumps(rows.take(row_indices))

    def _grow_branch(
        self, tree_id: int, root_id: int, rows: BinnedRows, target: TargetStats
    ) -> Iterator[Nodes]:
        """Grow the subtree rooted at ``root_id``. Wide levels are halved to bound the histogram size."""
        n_features = rows.bins.shape[1]
        stack = [(np.array([root_id]), rows, np.zeros(len(rows.bins), np.intp))]
        while stack:
            node_ids, rows, node_index = stack.pop()
            candidates = self._candidates(tree_id, node_ids, n_features, target)
            histogram = build_histogram(rows, node_index, candidates, target.width)
            level, children = self.split(node_ids, candidates, histogram)
            yield level
            if node_depth(node_ids[0]) + 1 >= self.maxDepth or not len(children.node):
                yield children
                continue
            route_to_children(level, rows.bins, node_index)
            n_children = len(children.node)
            n_cells = n_children * len(histogram) * candidates.shape[1] * MAX_BINS
            step = n_children // 2 if n_cells > _HISTOGRAM_CELLS else n_children
            for start in range(0, n_children, step):
                child_ids = children.node[start : start + step]
                is_active = (node_index >= start) & (
                    node_index < start + len(child_ids)
                )
                if step == n_children and np.count_nonzero(
                    ~is_active
                ) <= _MAX_INACTIVE_FRACTION * len(node_index):
                    stack.append((child_ids, rows, node_index))
                else:
                    active_indices = np.flatnonzero(is_active)
                    stack.append(
                        (
                            child_ids,
                            rows.take(active_indices),
                            node_index.take(active_indices) - start,
                        )
                    )
