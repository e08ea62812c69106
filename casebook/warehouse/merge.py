"""Incremental load: apply a change feed while preserving existing surrogate keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.concurrency import run_concurrently
from casebook.functions.numbers import parse_digits
from casebook.operators.cleaning import clean
from casebook.operators.duplicates import keep_last_per_key
from casebook.operators.joins import having_keys, lacking_keys
from casebook.operators.versions import VERSION_ORDER, without_withdrawals
from casebook.schema import EVENT_ID
from casebook.sources.outputs import replace_table
from casebook.sources.scratch import pin
from casebook.warehouse.conform import conform
from casebook.warehouse.dimensions import (
    build_bridge,
    build_facts,
    distinct_natural_keys,
    assign_surrogate_keys,
)
from casebook.warehouse.keys import select_foreign_keys, union_by_name
from casebook.warehouse.star import BRIDGE, DIMENSIONS, FACTS, StarSchema, Table
from casebook.warehouse.store import (
    BY_FACT_PERIOD,
    TableFolders,
    Load,
    Release,
    Warehouse,
)

# Ids this close to the 64-bit limit are placeholders. Incrementing from them could overflow.
_MIN_PLACEHOLDER_ID = 2**63 - 2**40


def _next_surrogate_keys(star: StarSchema) -> dict[Table, int]:
    """Return each dimension's next surrogate key, above all stored or referenced ids.

    Orphaned foreign keys count too, so an existing fact never resolves to a new member by accident.
    """
    member_key_dfs = (
        star[d].select(
            F.lit(d.export_name).alias("table_name"), F.col(d.id).alias("key_id")
        )
        for d in DIMENSIONS
    )
    used_keys_df = union_by_name([select_foreign_keys(star), *member_key_dfs]).filter(
        F.col("key_id") < _MIN_PLACEHOLDER_ID
    )
    max_ids = dict(used_keys_df.groupBy("table_name").max("key_id").collect())
    return {d: max(max_ids.get(d.export_name, 0), 0) + 1 for d in DIMENSIONS}


def _lookup_member_ids(
    incidents: DataFrame, dimension: Table, stored: DataFrame
) -> DataFrame:
    """Return the incidents' natural keys, each with its smallest stored id, or null if new."""
    natural_keys_df = distinct_natural_keys(incidents, dimension)
    candidates_df = union_by_name(
        [having_keys(stored, natural_keys_df), natural_keys_df]
    )
    min_id = F.min(dimension.id).alias(dimension.id)
    return pin(candidates_df.groupBy(*dimension.attributes).agg(min_id))


def _write_new_rows(load: Load, star: StarSchema, incidents: DataFrame) -> TableFolders:
    """Write the new dimension members, then the incidents' fact and bridge rows."""
    spark = load.warehouse.spark
    lookup_tasks = [
        partial(_lookup_member_ids, incidents, d, star[d]) for d in DIMENSIONS
    ]
    next_ids, *lookup_results = run_concurrently(
        spark, [partial(_next_surrogate_keys, star), *lookup_tasks]
    )
    member_ids = dict(zip(DIMENSIONS, lookup_results))

    def build_new_members(dimension: Table) -> DataFrame:
        unmatched_df = (
            member_ids[dimension]
            .filter(F.col(dimension.id).isNull())
            .drop(dimension.id)
        )
        return assign_surrogate_keys(unmatched_df, dimension, next_ids[dimension])

    folders = load.write({d: partial(build_new_members, d) for d in DIMENSIONS})
    members = {
        dimension: member_ids[dimension]
        .filter(F.col(dimension.id).isNotNull())
        .unionByName(new_members_df)
        for dimension, new_members_df in load.warehouse.read(folders).items()
    }
    builders = {FACTS: build_facts, BRIDGE: build_bridge}
    return folders | load.write(
        {t: partial(b, incidents, members) for t, b in builders.items()}
    )


def _rewrite_affected_partitions(
    load: Load, base: Release, changed_keys_df: DataFrame
) -> TableFolders:
    """Rewrite affected partitions without the changed incidents and return all tables' folders."""
    periods = BY_FACT_PERIOD.values(changed_keys_df)
    unaffected_folders = {
        t.name: base.without_periods(t, periods) for t in (FACTS, BRIDGE)
    }
    affected_folders = {
        name: sorted({*base.folders[name]} - {*folders})
        for name, folders in unaffected_folders.items()
    }
    affected_tables = load.warehouse.read(affected_folders)
    rewritten_folders = Load(load.warehouse, f"{load.id}/surviving").write(
        {
            table: partial(lacking_keys, df, changed_keys_df)
            for table, df in affected_tables.items()
        }
    )
    return base.folders | {
        name: unaffected_folders[name] + rewritten_folders[name]
        for name in unaffected_folders
    }


def merge_updates(warehouse: Warehouse, updates_df: DataFrame, load_id: str) -> None:
    """Upsert or delete the facts of every incident in ``updates_df``.

    The latest update per numeric event id is applied. Dimensions are append-only, and only the
    period partitions of changed incidents are rewritten. Updates without a valid eventid go to
    the load's ``quarantine`` table. Rerunning a complete or partial load is idempotent.

    Facts are not versioned, so separate loads must be applied in the order of their edits.
    """
    if warehouse.includes(load_id):
        return
    load = Load(warehouse, load_id)
    base = load.base()
    keyed_df = updates_df.withColumn(FACTS.id, parse_digits(F.col(EVENT_ID)))
    has_valid_key = F.col(FACTS.id).isNotNull()
    latest_df = pin(
        keep_last_per_key(keyed_df.filter(has_valid_key), FACTS.id, VERSION_ORDER)
    )
    incidents = conform(clean(without_withdrawals(latest_df)))
    invalid_df = keyed_df.filter(~has_valid_key).drop(FACTS.id)
    added_folders, retained_folders, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: _write_new_rows(load, warehouse.read(base.folders), pin(incidents)),
            lambda: _rewrite_affected_partitions(
                load, base, latest_df.select(FACTS.id)
            ),
            lambda: replace_table(invalid_df, load.path("quarantine")),
        ],
    )
    warehouse.extend_with(load, retained_folders, added_folders)
