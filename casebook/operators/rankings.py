"""Rankings and shares, computed from pre-aggregated counts so the input is scanned once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.numbers import percentage
from casebook.functions.text import outcome_label
from casebook.operators.ordering import rank_top_n
from casebook.schema import OTHERS_LABEL
from casebook.sources.scratch import pin


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n`` for each distinct combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def top_n_by_outcome(
    df: DataFrame, key: str, top_n: int, exclude: str | None = None
) -> DataFrame:
    """Return the ``top_n`` most frequent values of ``key``, with row counts per outcome.

    Null and the value ``exclude`` are filtered out before ranking. Ties go to the smaller value.
    """
    is_eligible = F.col(key).isNotNull() if exclude is None else F.col(key) != exclude
    counts = count_by(df.filter(is_eligible), key, "success")
    totals = counts.groupBy(key).agg(F.sum("n").alias("total"))
    top_keys = rank_top_n(totals, [-F.col("total"), F.col(key)], top_n)
    outcome = outcome_label(F.col("success")).alias("outcome")
    report = counts.join(F.broadcast(top_keys), key).select(
        "rank", key, "success", outcome, "n"
    )
    return report.orderBy("rank", F.desc("success"))


def compute_shares(df: DataFrame, key: str) -> DataFrame:
    """Return the row count and percentage of all rows for each value of ``key``, including null."""
    counts = count_by(df, key)
    total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("percentage", percentage(F.col("n"), total))


def compute_shares_with_tail(
    df: DataFrame, key: str, min_percentage: float = 5, tail_label: str = OTHERS_LABEL
) -> DataFrame:
    """Return ranked shares, grouping all values below ``min_percentage`` into one final row."""
    if min_percentage <= 0:
        raise ValueError(
            "min_percentage must be positive; use shares() to fold nothing"
        )
    counts = count_by(df, key)
    counts = counts.withColumn("total", counts.agg(F.sum("n")).scalar())
    n = F.col("n")
    total = F.col("total")
    key_col = F.col(key)
    is_tail = n * 100 < total * min_percentage
    label = F.when(is_tail, tail_label).otherwise(key_col.cast("string"))
    shares = counts.groupBy(label.alias(key), is_tail.alias("folded")).agg(
        F.sum(n).alias("n"), percentage(F.sum(n), F.max(total)).alias("percentage")
    )
    max_rows = int(100 / min_percentage) + 2
    return rank_top_n(
        shares, [F.col("folded"), -n, key_col.isNull(), key_col], max_rows
    )


def top_n_per_group(counts: DataFrame, group: str, key: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` keys by ``n`` in each non-null group, with their share of its total.

    The totals come from an aggregation rather than the window, which lets Spark limit each group
    to ``top_n`` rows per task before the shuffle.
    """
    counts = pin(counts)
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("n"), key))
    top_keys = counts.withColumn("rank", rank).filter(F.col("rank") <= top_n)
    totals = counts.groupBy(group).agg(F.sum("n").alias("total"))
    return top_keys.join(totals, group).select(
        group,
        F.col("rank").cast("bigint"),
        *(name for name in counts.columns if name != group),
        percentage(F.col("n"), F.col("total")).alias("percentage"),
    )
