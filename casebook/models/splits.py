"""Per-block tree operations: route rows to nodes, build histograms, and find the best splits.

Nodes are numbered from 1 at the root, and the children of ``n`` are ``2n`` and ``2n + 1``, so
subtrees grown in different tasks can be merged without coordination.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from casebook.models.binning import MAX_BINS, BinnedRows

LEAF = -1
# Rows are routed and aggregated in batches of this size so that they stay in the CPU cache.
_ROUTING_BATCH_ROWS = 16_384
# Near the root, a boolean mask over a node's rows is faster than an index array.
_MASKED_LEVELS = 5


class Nodes(NamedTuple):
    """Nodes of one tree. A row goes left if its bin for ``feature`` is at most ``cut``."""

    node: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def leaves(cls, node: np.ndarray, value: np.ndarray) -> Nodes:
        """Create leaf nodes with the given IDs and values."""
        zeros = np.zeros(len(node), np.intp)
        return cls(node, zeros + LEAF, zeros, zeros.astype(float), value)

    @classmethod
    def joined(cls, parts: Iterable[Nodes]) -> Nodes:
        """Concatenate several sets of nodes in order."""
        return cls(*map(np.concatenate, zip(*parts)))


def pick(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Gather ``values`` at ``positions``, clipping out-of-range indices. Faster than indexing."""
    return values.take(positions, axis=0, mode="clip")


def pieces(n_rows: int) -> Iterator[slice]:
    """Yield slices that split ``n_rows`` rows into batches that fit in the CPU cache."""
    return (
        slice(start, start + _ROUTING_BATCH_ROWS)
        for start in range(0, n_rows, _ROUTING_BATCH_ROWS)
    )


def route(
    node: np.ndarray,
    feature: np.ndarray,
    cut: np.ndarray,
    columns: np.ndarray,
    labels: np.ndarray | None = None,
) -> np.ndarray:
    """Return each row's leaf index, given all nodes of a tree sorted by ascending ID.

    ``columns`` holds the bins in feature-major order. If ``labels`` (one byte per node) is given,
    return each row's leaf label instead.
    """
    is_internal = feature != LEAF
    n_rows = columns.shape[1]
    left_child = np.where(
        is_internal, 2 * np.cumsum(is_internal) - 1, np.arange(len(node))
    )
    if 1 < len(node) < 256:
        left_child = (
            left_child if labels is None else np.where(is_internal, left_child, labels)
        )
        return _find_leaves_by_mask(
            0, left_child.tolist(), feature.tolist(), cut.tolist(), columns
        )
    # Adding a bin above the cut carries from the low byte into the index, selecting the right child.
    transitions = (left_child << 8) + np.where(
        is_internal, 255 - cut.astype(np.intp), 0
    )
    flat_bins = columns.ravel()
    feature_offsets = np.maximum(feature, 0).astype(np.intp) * n_rows
    leaf_idx = np.zeros(n_rows, np.intp)
    for batch in pieces(n_rows):
        node_idx = leaf_idx[batch]
        row_idx = np.arange(*batch.indices(n_rows))
        for _ in range(node_depth(node[-1])):
            flat_idx = pick(feature_offsets, node_idx)
            flat_idx += row_idx
            np.add(pick(transitions, node_idx), pick(flat_bins, flat_idx), out=node_idx)
            node_idx >>= 8
    return leaf_idx if labels is None else pick(labels, leaf_idx)


def _find_leaves_by_mask(
    node_idx: int, left_child: list, feature: list, cut: list, columns: np.ndarray
) -> np.ndarray:
    """Evaluate every split on whole byte columns. Faster than per-row traversal for small trees."""
    if feature[node_idx] == LEAF:
        return np.uint8(left_child[node_idx])
    left_leaf, right_leaf = (
        _find_leaves_by_mask(
            left_child[node_idx] + side, left_child, feature, cut, columns
        )
        for side in (0, 1)
    )
    leaf = (columns[feature[node_idx]] > cut[node_idx]).view(np.uint8)
    leaf *= np.subtract(right_leaf, left_leaf)
    leaf += left_leaf
    return leaf


def node_depth(node: int) -> int:
    """Return the depth of a node, with the root at depth 0."""
    return int(node).bit_length() - 1


def find_leaf_rows(
    tree: Nodes, nodes: np.ndarray, columns: np.ndarray, row_mask: np.ndarray
) -> list[np.ndarray]:
    """Return, for each leaf in ``nodes``, the indices of the rows in ``row_mask`` that reach it.

    Only the splits on the paths to these leaves are evaluated.
    """
    rows_by_leaf = dict.fromkeys(nodes.tolist())
    path_nodes = {
        node >> shift for node in rows_by_leaf for shift in range(node_depth(node))
    }
    stack = [(1, row_mask)]
    while stack:
        node, rows = stack.pop()
        if rows.dtype == bool and (
            node in rows_by_leaf or node_depth(node) == _MASKED_LEVELS
        ):
            rows = np.flatnonzero(rows)
        if node in rows_by_leaf:
            rows_by_leaf[node] = rows
            continue
        node_idx = tree.node.searchsorted(node)
        is_mask = rows.dtype == bool
        bins = (
            columns[tree.feature[node_idx]]
            if is_mask
            else pick(columns[tree.feature[node_idx]], rows)
        )
        for child, compare in enumerate((np.less_equal, np.greater), start=2 * node):
            if child in path_nodes:
                child_mask = compare(bins, int(tree.cut[node_idx]))
                stack.append(
                    (child, rows & child_mask if is_mask else rows.compress(child_mask))
                )
    return list(rows_by_leaf.values())


def placed(leaf_rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the output of :func:`find_leaf_rows` into row indices and matching leaf indices."""
    return np.concatenate(leaf_rows), np.repeat(
        np.arange(len(leaf_rows)), [len(rows) for rows in leaf_rows]
    )


def pack_weighted_targets(weight: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Pack weight and weighted target into a complex number so that one addition sums both."""
    packed = np.empty(len(weight), complex)
    packed.real = weight
    np.multiply(packed.real, target, out=packed.imag)
    return packed


def build_histogram(
    rows: BinnedRows,
    node_idx: np.ndarray,
    candidates: np.ndarray,
    width: int,
    counted: bool = False,
) -> np.ndarray:
    """Return the total weight, then ``width`` weighted target sums, by node, candidate and bin.

    ``candidates`` has one row of candidate features per node. Rows whose ``node_idx`` is one past
    the last node are excluded. If ``counted`` is true, the row count is appended last.
    """
    n_features = rows.bins.shape[1]
    features = np.ascontiguousarray(candidates.T)
    shape = len(candidates) + 1, len(features), MAX_BINS
    size = math.prod(shape)
    sums = np.zeros(width * size, float if width > 1 else complex)
    counts = np.zeros(counted * width * size)
    for batch in pieces(len(node_idx)):
        batch_nodes = node_idx[batch]
        flat_bins = rows.bins[batch].ravel()
        increments = rows.weight[batch]
        row_offsets = np.arange(0, len(flat_bins), n_features)
        hist_offsets = batch_nodes * (len(features) * MAX_BINS)
        if width > 1:
            hist_offsets += rows.target[batch].astype(np.intp) * size
        else:
            increments = pack_weighted_targets(increments, rows.target[batch])
        for i, feature in enumerate(features):
            flat_idx = pick(feature, batch_nodes)
            flat_idx += row_offsets
            np.add(hist_offsets, pick(flat_bins, flat_idx), out=flat_idx)
            np.add.at(sums[i * MAX_BINS :], flat_idx, increments)
            if counted:
                np.add.at(counts[i * MAX_BINS :], flat_idx, 1.0)
    stats = (
        (sums.reshape(width, -1).sum(axis=0), sums)
        if width > 1
        else (sums.real, sums.imag)
    )
    counts = counts.reshape(width, -1).sum(axis=0)
    return np.concatenate([*stats, counts]).reshape(-1, *shape)[:, :-1]


def route_to_children(level: Nodes, bins: np.ndarray, node_idx: np.ndarray) -> None:
    """Advance ``node_idx`` in place to the next level; finished rows point one past its last node."""
    is_internal = np.append(level.feature != LEAF, False)
    left_child = np.where(
        is_internal, 2 * np.cumsum(is_internal) - 2, 2 * is_internal.sum()
    )
    cut = np.where(is_internal, np.append(level.cut, 0), MAX_BINS).astype(np.uint8)
    for batch in pieces(len(node_idx)):
        batch_nodes = node_idx[batch]
        flat_bins = bins[batch].ravel()
        flat_idx = pick(level.feature, batch_nodes)
        flat_idx += np.arange(0, len(flat_bins), bins.shape[1])
        np.add(
            pick(left_child, batch_nodes),
            pick(flat_bins, flat_idx) > pick(cut, batch_nodes),
            out=batch_nodes,
        )


@dataclass(frozen=True)
class SplitRules:
    """Criteria for splitting a node, named after the corresponding Spark ML parameters.

    ``minInstancesPerNode`` applies to the weighted row count.
    """

    maxDepth: int = 5
    minInstancesPerNode: int = 1
    minInfoGain: float = 0.0
    seed: int = 0

    def split(
        self, nodes: np.ndarray, candidates: np.ndarray, histogram: np.ndarray
    ) -> tuple[Nodes, Nodes]:
        """Return the nodes of one level with their best splits, and their children as leaves.

        The best split maximises the reduction in squared error. For class proportions, this is
        equivalent to Gini impurity.
        """
        below_max_depth = node_depth(nodes[0]) < self.maxDepth
        # Histograms of small nodes are sparse, so only non-empty bins are evaluated.
        nonempty_bins = np.flatnonzero(histogram[0] > 0)
        left_sums = histogram.reshape(len(histogram), -1).take(nonempty_bins, axis=1)
        bins_per_node = candidates.shape[1] * MAX_BINS
        candidate_starts = np.searchsorted(
            nonempty_bins, np.arange(0, len(nodes) * bins_per_node, MAX_BINS)
        )
        candidate_sums = np.add.reduceat(left_sums, candidate_starts, axis=1)
        # Reset the cumulative sum at the start of each candidate feature.
        left_sums[:, candidate_starts[1:]] -= candidate_sums[:, :-1]
        left_sums.cumsum(axis=1, out=left_sums)
        node_sums = candidate_sums[:, :: candidates.shape[1]]
        bin_to_node = nonempty_bins // bins_per_node
        min_child_weight = np.minimum(
            left_sums[0], pick(node_sums[0], bin_to_node) - left_sums[0]
        )
        is_valid = (
            min_child_weight > max(self.minInstancesPerNode - 1, 0)
        ) & below_max_depth
        valid_idx = np.flatnonzero(is_valid)
        left = left_sums[:, valid_idx]
        parent = node_sums[:, pick(bin_to_node, valid_idx)]
        right = parent - left
        squared_mean_diff = np.square(left[1:] / left[0] - right[1:] / right[0]).sum(
            axis=0
        )
        gains = np.zeros(len(nonempty_bins))
        gains[valid_idx] = squared_mean_diff * (left[0] * right[0]) / parent[0]

        node_idx = np.arange(len(nodes))
        node_starts = candidate_starts[:: candidates.shape[1]]
        best_gain = np.maximum.reduceat(gains, node_starts)
        tied_idx = np.flatnonzero(gains == pick(best_gain, bin_to_node))
        best_idx = tied_idx[np.searchsorted(tied_idx, node_starts)]
        best_split = nonempty_bins[best_idx] % bins_per_node * (best_gain > 0)
        best_left = left_sums[:, best_idx]
        should_split = (best_gain > 0) & (best_gain >= self.minInfoGain * node_sums[0])
        feature = np.where(
            should_split, candidates[node_idx, best_split // MAX_BINS], LEAF
        )
        child_sums = np.stack([best_left, node_sums - best_left], axis=-1)[
            :, should_split
        ].reshape(len(histogram), -1)
        children = (2 * nodes[should_split, None] + [0, 1]).ravel()
        return (
            Nodes(
                nodes,
                feature,
                best_split % MAX_BINS,
                best_gain * should_split,
                (node_sums[1:] / node_sums[0]).T,
            ),
            Nodes.leaves(children, (child_sums[1:] / child_sums[0]).T),
        )


def compute_child_sizes(
    level: Nodes, candidates: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each split's left and right child sizes from ``counts`` by node, candidate and bin."""
    node_idx, candidate_idx = np.nonzero(candidates == level.feature[:, None])
    bin_counts = counts[node_idx, candidate_idx]
    left_sizes = (bin_counts * (np.arange(MAX_BINS) <= level.cut[node_idx, None])).sum(
        axis=1
    )
    return np.stack([left_sizes, bin_counts.sum(axis=1) - left_sizes], axis=1)
