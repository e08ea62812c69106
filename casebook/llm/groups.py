"""Grouping of near-duplicates into connected components without materialising every edge."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.components import find_connected_components
from casebook.operators.joins import Lookup, join_lookups
from casebook.sources.scratch import pin


def find_min_reachable(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node reachable from each node, given edges as indices into ``nodes``.

    Tasks emit this instead of their edges: it preserves connectivity with one row per node.
    """
    distinct, codes = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(distinct))
    left = codes[left]
    right = codes[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return distinct[roots[codes]]


def with_group_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes of groups with multiple rows, adding the group's minimum id as ``leader``.

    ``nodes`` has one row per set of exact duplicates: a unique ``node``, its minimum row id
    ``first`` and its row count ``copies``. ``edges`` has two node columns, and each connected
    component is a group.
    """
    joined = nodes.join(find_connected_components(edges), "node", "left")
    with_roots = pin(joined.withColumn("root", F.coalesce("root", "node")))
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("n")
    )
    with_leaders = join_lookups(
        with_roots, Lookup(pin(groups.filter("n > 1")), ["root"])
    )
    return pin(with_leaders.filter(F.col("n").isNotNull()).drop("root", "n", "first"))
