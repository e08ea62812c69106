"""Star schema audits: dimension member usage and source-to-warehouse reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.joins import having_keys
from casebook.operators.profile import aggregate_per_column
from casebook.schema import EVENT_ID
from casebook.sources.scratch import pin
from casebook.sources.tables import create_literal_df
from casebook.warehouse.keys import select_foreign_keys, union_by_name
from casebook.warehouse.star import DIMENSIONS, FACTS, INCIDENT_COLUMN_MAP, StarSchema


def _members(star: StarSchema) -> DataFrame:
    return union_by_name(
        star[d].select(
            F.lit(d.export_name).alias("table_name"),
            F.col(d.id).alias("key_id"),
            *d.attributes,
        )
        for d in DIMENSIONS
    )


def member_use(star: StarSchema) -> DataFrame:
    """Count the fact or bridge rows that reference each dimension member, as ``n_rows``."""
    join_keys = ["table_name", "key_id"]
    foreign_keys_df = select_foreign_keys(star).filter(
        F.col("table_name") != FACTS.export_name
    )
    counts_df = foreign_keys_df.groupBy(*join_keys).agg(F.count("*").alias("n_rows"))
    return (
        _members(star)
        .select(*join_keys)
        .join(counts_df, join_keys, "left")
        .fillna({"n_rows": 0})
    )


def summarize_dimension_usage(
    star: StarSchema, member_usage_df: DataFrame
) -> DataFrame:
    """Report each dimension's total, unused and duplicate members, and its most referenced one."""
    n_rows = F.col("n_rows")
    most_referenced_id = F.min(F.when(n_rows > 0, F.struct(-n_rows, "key_id")))[
        "key_id"
    ]
    summary_df = member_usage_df.groupBy("table_name").agg(
        F.count("*").alias("n_members"),
        F.count_if(n_rows == 0).alias("n_unused"),
        most_referenced_id.alias("busiest_id"),
        F.max(n_rows).alias("busiest_rows"),
    )
    distinct_counts_df = (
        _members(star).drop("key_id").distinct().groupBy("table_name").count()
    )
    table_names = [[dimension.export_name] for dimension in DIMENSIONS]
    return (
        create_literal_df(
            member_usage_df.sparkSession, table_names, "table_name string"
        )
        .join(summary_df.join(distinct_counts_df, "table_name"), "table_name", "left")
        .withColumn("n_surplus", F.col("n_members") - F.col("count"))
        .fillna(0, ["n_members", "n_unused", "n_surplus", "busiest_rows"])
        .select(
            "table_name",
            "n_members",
            "n_unused",
            "n_surplus",
            "busiest_id",
            "busiest_rows",
        )
    )


def _group_columns_by_dimension(names: Sequence[str]) -> list[list[str]]:
    """Group column names by dimension, with the non-dimension columns as the last group."""
    dimension_by_column = {
        INCIDENT_COLUMN_MAP.get(c, c): d for d in DIMENSIONS for c in d.attributes
    }
    groups = (
        [c for c in names if dimension_by_column.get(c) == dimension]
        for dimension in (*DIMENSIONS, None)
    )
    return [group for group in groups if group]


def _count_changed_values(
    before: DataFrame, after: DataFrame, names: Sequence[str]
) -> dict[str, int]:
    joined_df = before.alias("before").join(after.alias("after"), EVENT_ID)
    mismatch_counts = (
        F.count_if(F.expr(f"before.{c} != after.{c}")).alias(c) for c in names
    )
    return joined_df.agg(*mismatch_counts).first().asDict()


def compute_round_trip_loss(loaded: DataFrame, analytic: DataFrame) -> DataFrame:
    """Count, per column, the non-null values before and after a load, and those lost or changed.

    Each incident is reduced to a bitmask of its non-null columns and a 64-bit hash per dimension
    before the join. Incidents are compared in full only if a hash differs for a column group in
    which both sides have values.
    """
    input_dfs = loaded.withColumnsRenamed(INCIDENT_COLUMN_MAP), analytic
    columns = [name for name in analytic.columns if name != EVENT_ID]
    column_bits = {name: 1 << i for i, name in enumerate(columns)}
    column_groups = _group_columns_by_dimension(columns)
    non_null_mask = sum(
        F.when(F.isnotnull(c), F.lit(column_bits[c]).cast("bigint")).otherwise(0)
        for c in columns
    )
    # xxhash64 skips nulls, so hash the null flags too to detect a value shifted to another column.
    digests = [
        F.xxhash64(*group, *map(F.isnull, group)).alias(f"digest_{i}")
        for i, group in enumerate(column_groups)
    ]
    before_df, after_df = (
        df.select(EVENT_ID, non_null_mask.alias(name), *digests).alias(f"{name}_rows")
        for df, name in zip(input_dfs, ["sent", "returned"])
    )
    common_mask = F.col("sent").bitwiseAND(F.col("returned"))
    mismatch_conditions = (
        (common_mask.bitwiseAND(sum(map(column_bits.get, group))) != 0)
        & F.expr(f"sent_rows.digest_{i} != returned_rows.digest_{i}")
        for i, group in enumerate(column_groups)
    )
    mismatched_id = F.when(reduce(or_, mismatch_conditions), F.col(EVENT_ID)).alias(
        EVENT_ID
    )
    mask_counts_df = pin(
        before_df.join(after_df, EVENT_ID, "full")
        .groupBy("sent", "returned", mismatched_id)
        .count()
    )
    mismatched_keys_df, changed_counts = mask_counts_df.select(
        EVENT_ID
    ).dropna().distinct(), dict.fromkeys(columns, 0)
    if not mismatched_keys_df.isEmpty():
        changed_counts = _count_changed_values(
            *(having_keys(df, mismatched_keys_df) for df in input_dfs), columns
        )

    def build_column_status(name: str) -> Column:
        flags = (
            (F.col(c).bitwiseAND(column_bits[name]) != 0).alias(c)
            for c in ("sent", "returned")
        )
        return F.struct(
            *flags, F.lit(changed_counts[name]).cast("bigint").alias("changed")
        ).alias(name)

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def build_loss_metrics(status: Column) -> dict[str, Column]:
        in_source = status["sent"]
        in_target = status["returned"]
        return {
            "n_before": count_rows_where(in_source),
            "n_after": count_rows_where(in_target),
            "n_lost": count_rows_where(in_source & ~in_target),
            "n_changed": F.coalesce(F.max(status["changed"]), F.lit(0)),
        }

    status_df = mask_counts_df.fillna(0, ["sent", "returned"]).select(
        "count", *map(build_column_status, columns)
    )
    return aggregate_per_column(status_df, columns, build_loss_metrics)
