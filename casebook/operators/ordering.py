"""Distributed ranks, row numbers and running totals that avoid single-partition windows.

A window ordered over a whole group runs in a single task. These operators range-partition the
rows instead, so a large group spans many partitions. Each partition is processed independently,
then offset by the totals of the preceding ones, which take one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.sources.scratch import pin

_RANGE_ID_COL = "_range"
_GROUP_COL = "_group"
_SEQUENCE_COL = "_serial"


def rank_top_n(df: DataFrame, sort_keys: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ascending ``sort_keys``, with a leading 1-based ``rank``.

    Each task keeps only its local top rows, so no more than ``limit`` are ever collected.
    """
    entry = F.struct(*sort_keys, F.struct(*df.columns).alias("row"))
    top_rows = (
        df.orderBy(*sort_keys)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry)).alias("top"))
    )
    ranked = top_rows.select(F.posexplode("top").alias("index", "entry"))
    return ranked.select(
        (F.col("index") + 1).cast("bigint").alias("rank"), "entry.row.*"
    )


def _range_key_columns(by: Sequence[str]) -> dict[str, Column]:
    # Struct equality treats null fields as equal, so null keys form a group like any other.
    return {
        _RANGE_ID_COL: F.spark_partition_id(),
        _GROUP_COL: F.struct(*by) if by else F.lit(0),
    }


def _sum_preceding_ranges(value_col: str) -> Column:
    group_window = Window.partitionBy(_GROUP_COL).orderBy(_RANGE_ID_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))


def with_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` within each ``by`` group, sorted by ``order``.

    ``order`` must be unique within a group. The groups must be few and known in advance, such as
    column names, because the offset table (one row per partition and group) is broadcast.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    # Range boundaries come from a sample, so materialise the rows before reading them twice.
    rows = pin(
        sorted_df.withColumns(
            _range_key_columns(by) | {_SEQUENCE_COL: F.monotonically_increasing_id()}
        )
    )
    range_stats = rows.groupBy(_RANGE_ID_COL, _GROUP_COL).agg(
        F.count("*").alias("n"), F.min(_SEQUENCE_COL).alias("first")
    )
    offset = _sum_preceding_ranges("n") - F.col("first")
    # These few rows are broadcast anyway, and on a single partition the window needs no shuffle.
    offsets = range_stats.coalesce(1).select(
        _RANGE_ID_COL, _GROUP_COL, offset.alias("_shift")
    )
    row_number = F.col(_SEQUENCE_COL) + F.col("_shift") + start
    joined = rows.join(F.broadcast(offsets), [_RANGE_ID_COL, _GROUP_COL])
    return joined.select(*df.columns, row_number.alias(output_col))


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive ``running_<col>`` sum and the group's ``total_<col>`` per value column.

    ``order`` must be unique within a group: aggregate tied rows first.
    """
    rows = pin(df.repartitionByRange(*by, *order).withColumns(_range_key_columns(by)))
    range_totals = rows.groupBy(_RANGE_ID_COL, _GROUP_COL).agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )
    offsets = range_totals.select(
        _RANGE_ID_COL,
        _GROUP_COL,
        *(_sum_preceding_ranges(c).alias(f"_before_{c}") for c in value_cols),
        *(
            F.sum(c).over(Window.partitionBy(_GROUP_COL)).alias(f"total_{c}")
            for c in value_cols
        ),
    )
    range_window = Window.partitionBy(_RANGE_ID_COL, _GROUP_COL).orderBy(*order)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.join(offsets, [_RANGE_ID_COL, _GROUP_COL]).select(
        *df.columns,
        *(
            (F.col(f"_before_{c}") + F.sum(c).over(running_window)).alias(
                f"running_{c}"
            )
            for c in value_cols
        ),
        *(f"total_{c}" for c in value_cols),
    )
