"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and
the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.joins import Lookup, join_lookups
from casebook.sources.scratch import pin


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours.

    Most edges of a large component end at its centre, so this join has to tolerate skew.
    """
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = join_lookups(edges, Lookup(min_neighbours_df, ["low"]))
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = edges.join(_min_neighbours(edges), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge."""
    grouped_by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    is_unconverged = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        grouped_by_node.agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map a two-column edge list to ``(node, root)``, where ``root`` is the component's minimum.

    Root nodes have no row of their own. Nodes may be of any orderable type.
    """
    src, dst = (F.col(name) for name in edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = pin(edges.distinct())
    while not _is_star_forest(edges):
        edges = pin(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
