"""Primary and foreign key validation. Parquet enforces neither, so queries check them.

The keys of all tables are unioned and aggregated together. This keeps the number of shuffles
independent of the number of tables, and partial aggregation reduces a skewed key to one row per
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.duplicates import compare_duplicates
from casebook.operators.joins import Lookup, join_lookups
from casebook.sources.tables import create_literal_df
from casebook.warehouse.star import StarSchema, Table

_MAX_ERROR_EXAMPLES = 5


class KeyViolationError(ValueError):
    """Raised when a load would duplicate a primary key or reference a row that does not exist."""


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _primary_key_columns(table: Table) -> list[Column]:
    second_key = (
        F.col(table.key[1]) if table.key_width > 1 else F.lit(None).cast("bigint")
    )
    return [
        F.lit(table.export_name).alias("table_name"),
        F.col(table.id).alias("key_id"),
        second_key.alias("second_id"),
    ]


def _select_primary_keys(star: StarSchema) -> DataFrame:
    return union_by_name(
        df.select(*_primary_key_columns(table)) for table, df in star.items()
    )


def select_foreign_keys(star: StarSchema) -> DataFrame:
    """Return one row per non-null foreign key: child table and column, parent table and id."""

    def unpivot_foreign_keys(child: Table) -> DataFrame:
        key_structs = (
            F.struct(
                F.lit(parent.id).alias("key_column"),
                F.lit(parent.export_name).alias("table_name"),
                F.col(parent.id).alias("key_id"),
            )
            for parent in child.parents
        )
        child_name = F.lit(child.export_name).alias("child_table")
        return star[child].select(child_name, F.inline(F.array(*key_structs)))

    return union_by_name(unpivot_foreign_keys(t) for t in star if t.parents).filter(
        F.col("key_id").isNotNull()
    )


def find_duplicate_primary_keys(star: StarSchema) -> DataFrame:
    """Return duplicate primary keys with their total and distinct row counts."""
    keyed_df = union_by_name(
        df.withColumn("key", F.struct(*_primary_key_columns(t)))
        for t, df in star.items()
    )
    return compare_duplicates(keyed_df, "key").select("key.*", "n_rows", "n_versions")


def find_orphaned_foreign_keys(star: StarSchema) -> DataFrame:
    """Return foreign key values that have no parent row, with their row counts."""
    parents = {parent: star[parent] for table in star for parent in table.parents}
    parent_keys_df = (
        _select_primary_keys(parents).select("table_name", "key_id").distinct()
    )
    return (
        select_foreign_keys(star)
        .groupBy("child_table", "key_column", "table_name", "key_id")
        .agg(F.count("*").alias("n_rows"))
        .join(parent_keys_df, ["table_name", "key_id"], "left_anti")
        .select(
            "child_table", "key_column", F.col("key_id").alias("missing_id"), "n_rows"
        )
    )


def assert_keys_hold(star: StarSchema, added: StarSchema | None = None) -> None:
    """Raise :class:`KeyViolationError` if a primary or foreign key constraint is violated.

    If ``added`` holds the new rows of ``star``, only violations involving those rows are reported.
    """
    tables_to_check = star if added is None else added
    key_dfs = [
        _select_primary_keys(star).withColumns(
            {"stored": F.lit(1), "new": F.lit(added is None)}
        )
    ]
    if added:
        key_dfs.append(_select_primary_keys(added).withColumn("new", F.lit(True)))
    if any(table.parents for table in tables_to_check):
        key_dfs.append(
            select_foreign_keys(tables_to_check).withColumn("pointed_at", F.lit(True))
        )
    n_rows = F.count("stored")
    violation_type = (
        F.when(F.bool_or("new") & (n_rows > 1), "repeated")
        .when(n_rows == 0, "missing")
        .alias("fault")
    )
    checked_df = (
        union_by_name(key_dfs)
        .groupBy("table_name", "key_id", "second_id")
        .agg(violation_type)
    )
    violations_df = checked_df.filter(F.col("fault").isNotNull()).orderBy(
        "table_name", "key_id"
    )
    if violations := violations_df.take(_MAX_ERROR_EXAMPLES):
        examples = (
            f"key {row.key_id} of {row.table_name} is {row.fault}" for row in violations
        )
        raise KeyViolationError("; ".join(examples))


def summarize_tables(star: StarSchema) -> DataFrame:
    """Return each table's row count, distinct key count, maximum id and orphaned row count."""

    def select_keys_with_orphan_flag(table: Table) -> DataFrame:
        lookups = [
            Lookup(
                star[parent].groupBy(parent.id).agg(F.lit(True).alias(parent.name)),
                [parent.id],
            )
            for parent in table.parents
        ]
        orphan_conditions = (
            F.col(p.id).isNotNull() & F.col(p.name).isNull() for p in table.parents
        )
        is_orphan = reduce(lambda a, b: a | b, orphan_conditions, F.lit(False))
        keys_df = join_lookups(star[table], *lookups).select(
            *_primary_key_columns(table), is_orphan.alias("orphan")
        )
        return keys_df.withColumn("table_name", F.lit(table.name))

    stats_df = (
        union_by_name(map(select_keys_with_orphan_flag, star))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("key_id", "second_id")).alias("n_keys"),
            F.max("key_id").alias("max_id"),
            F.count_if("orphan").alias("n_orphans"),
        )
    )
    table_names_df = create_literal_df(
        stats_df.sparkSession, [[t.name] for t in star], "table_name string"
    )
    return table_names_df.join(stats_df, "table_name", "left").fillna(
        0, ["n_rows", "n_keys", "n_orphans"]
    )
