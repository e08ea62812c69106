"""Split the pairwise comparisons within a cell into tiles of bounded size.

Cells can be heavily skewed: one may hold a third of all rows. A cell's members are hash-partitioned
into blocks, and each pair of blocks forms a *tile* that one task can process independently. A cell
that fits in one block is a single tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.joins import Lookup, join_lookups
from casebook.sources.scratch import pin

TILE_KEY = ("cell", "left_block", "right_block")

# Replicas (non-primary members) are not compared with each other, so their blocks can be larger.
_REPLICA_BLOCK_FACTOR = 4
# The first replica block has no tiles of its own; it is added to each primary block's diagonal tile.
_FIRST_REPLICA_BLOCK = -1


class Tiling:
    """Assigns ``members``, which has one row per ``cell`` and ``node``, to tiles.

    A tile compares its left block against all its other members, and against itself if the left
    and right blocks are the same. Each pair in a cell is therefore compared exactly once, provided
    at least one of the two satisfies ``is_primary``. Note that ``members`` is read multiple times.
    """

    def __init__(self, members: DataFrame, is_primary: Column, block_size: int):
        self._members = members
        self._resident = is_primary
        replicas_per_block = _REPLICA_BLOCK_FACTOR * block_size
        cell_sizes = members.groupBy("cell").agg(
            F.count("*").alias("n_members"),
            F.ceil(F.count_if(is_primary) / block_size).alias("home_blocks"),
            F.floor(F.count_if(~is_primary) / replicas_per_block).alias(
                "further_blocks"
            ),
        )
        self._cells = pin(cell_sizes.filter("n_members > 1 AND home_blocks > 0"))

    def most_rows(self) -> int:
        """Return an upper bound on the size of :meth:`rows`, exact if all members are primary."""
        rows_per_cell = F.expr("n_members * (home_blocks + further_blocks)")
        return self._cells.agg(F.sum(rows_per_cell)).first()[0] or 0

    def rows(self) -> DataFrame:
        """Return one row per member and tile, with the ``TILE_KEY`` columns and its ``block``."""
        n_primary = F.col("home_blocks")
        n_extra = F.col("further_blocks")
        node_hash = F.xxhash64("node")
        block = (
            F.when(self._resident, F.pmod(node_hash, n_primary))
            .when(
                F.pmod(node_hash, n_extra + 1) < n_extra,
                n_primary + F.pmod(node_hash, n_extra + 1),
            )
            .otherwise(_FIRST_REPLICA_BLOCK)
        )
        n_partners = F.when(self._resident, n_primary + n_extra).otherwise(n_primary)
        joined = join_lookups(self._members, Lookup(self._cells, ["cell"])).filter(
            n_primary.isNotNull()
        )
        paired = joined.select(
            *self._members.columns,
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
        )
        own_block = F.nullif("block", F.lit(_FIRST_REPLICA_BLOCK))
        block_pair = F.least(own_block, "partner"), F.greatest(own_block, "partner")
        return paired.withColumns(dict(zip(TILE_KEY[1:], block_pair))).drop("partner")
