"""Repair primary and foreign key violations in a star schema whose keys were never enforced."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.concurrency import run_concurrently
from casebook.operators.duplicates import keep_last_per_key, with_canonical_id
from casebook.operators.joins import Lookup, join_lookups
from casebook.sources.scratch import pin
from casebook.warehouse.star import BRIDGE, DIMENSIONS, FACTS, WEAPON, StarSchema, Table


def _with_canonical_id(members: DataFrame, dimension: Table) -> DataFrame:
    """Add ``kept_id``, the smallest id among the members with the same natural key."""
    # Wrapping the attributes in a struct makes the comparison null-safe.
    keyed_df = members.withColumn("_attributes", F.struct(*dimension.attributes))
    return pin(
        with_canonical_id(keyed_df, "_attributes", dimension.id, "kept_id").drop(
            "_attributes"
        )
    )


def _remap_foreign_keys(
    df: DataFrame, members: StarSchema, dimensions: Iterable[Table]
) -> DataFrame:
    """Replace each foreign key with its canonical id, or with null if it is orphaned."""
    canonical_id_cols = {dimension: f"kept_{dimension.id}" for dimension in dimensions}
    lookups = [
        Lookup(members[d].select(d.id, F.col("kept_id").alias(name)), [d.id])
        for d, name in canonical_id_cols.items()
    ]
    remapped_df = join_lookups(df, *lookups).withColumns(
        {d.id: F.col(name) for d, name in canonical_id_cols.items()}
    )
    return remapped_df.select(*df.columns)


def repair_keys(star: StarSchema) -> StarSchema:
    """Return a star schema with the same incidents and valid primary and foreign keys.

    Duplicate dimension members are merged under their smallest id. Duplicate facts keep the row
    with the most deaths, then the most wounded and so on, since casualty counts are revised upward.
    Orphaned foreign keys in facts become null, and bridge rows missing either parent are dropped.
    """
    canonical_id_tasks = [
        partial(_with_canonical_id, star[dimension], dimension)
        for dimension in DIMENSIONS
    ]
    deduplicated_dfs = [
        keep_last_per_key(star[FACTS], FACTS.id, FACTS.attributes),
        star[BRIDGE].distinct(),
    ]
    facts_df, bridge_df, *dimension_dfs = run_concurrently(
        star[FACTS].sparkSession,
        [*(partial(pin, df) for df in deduplicated_dfs), *canonical_id_tasks],
    )
    members = dict(zip(DIMENSIONS, dimension_dfs))
    remapped_bridge_df = (
        _remap_foreign_keys(bridge_df, members, [WEAPON])
        .filter(F.col(WEAPON.id).isNotNull())
        .distinct()
    )
    return {
        **{
            d: df.filter(F.col(d.id) == F.col("kept_id")).drop("kept_id")
            for d, df in members.items()
        },
        FACTS: _remap_foreign_keys(facts_df, members, FACTS.parents),
        BRIDGE: remapped_bridge_df.join(facts_df, FACTS.id, "left_semi"),
    }
