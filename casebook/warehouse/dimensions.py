"""Build dimensions with surrogate keys, and the fact and bridge tables that reference them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.joins import Lookup, join_lookups
from casebook.operators.ordering import with_row_numbers
from casebook.warehouse.star import (
    BRIDGE,
    FACTS,
    GROUP,
    LOCATION,
    METHOD,
    TARGET,
    TIME,
    WEAPON,
    StarSchema,
    Table,
)

# Bounded-size dimensions first, then from the widest natural key to the narrowest. Each join
# replaces text columns with a surrogate key, so this order minimizes the bytes shuffled.
DIMENSION_JOIN_ORDER = (TIME, METHOD, TARGET, LOCATION, GROUP)


def distinct_natural_keys(incidents: DataFrame, dimension: Table) -> DataFrame:
    """Return a dimension's distinct natural keys, excluding those with any null attribute."""
    all_non_null = reduce(
        lambda a, b: a & b, (F.col(c).isNotNull() for c in dimension.attributes)
    )
    return incidents.select(*dimension.attributes).filter(all_non_null).distinct()


def assign_surrogate_keys(
    members: DataFrame, dimension: Table, first_id: int = 1
) -> DataFrame:
    """Assign consecutive ids to distinct members, ordered by attributes for determinism."""
    numbered_df = with_row_numbers(
        members, dimension.attributes, dimension.id, start=first_id
    )
    return numbered_df.select(*dimension.columns)


def build_dimension(incidents: DataFrame, dimension: Table) -> DataFrame:
    """Build a dimension table from the incidents, with surrogate keys starting at 1."""
    return assign_surrogate_keys(distinct_natural_keys(incidents, dimension), dimension)


def with_surrogate_keys(incidents: DataFrame, members: StarSchema) -> DataFrame:
    """Add each given dimension's surrogate key, or null if any natural key column is null."""
    return join_lookups(
        incidents, *(Lookup(df, d.attributes) for d, df in members.items())
    )


def build_facts(incidents: DataFrame, members: StarSchema) -> DataFrame:
    """Build one fact row per conformed incident, with its measures and five dimension keys."""
    keyed_df = with_surrogate_keys(
        incidents, {d: members[d] for d in DIMENSION_JOIN_ORDER}
    )
    return keyed_df.select(*FACTS.columns)


def build_bridge(incidents: DataFrame, members: StarSchema) -> DataFrame:
    """Build the bridge rows linking each conformed incident to its weapon, if it has one."""
    keyed_df = with_surrogate_keys(incidents, {WEAPON: members[WEAPON]})
    return keyed_df.filter(F.col(WEAPON.id).isNotNull()).select(*BRIDGE.columns)
