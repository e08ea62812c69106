"""Approximate profiling with sketches, using a single scan and bounded memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.columns import numeric_columns
from casebook.operators.profile import QUARTILES, aggregate_per_column


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], by: Column, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct non-blank values in string columns, per group and overall.

    The overall rows have a null group and come from merging the groups' HyperLogLog sketches.
    The standard error is ``1.04 / sqrt(2 ** precision_bits)``, or 0.8% by default.
    """
    sketches = aggregate_per_column(
        df, columns, lambda col: {"sketch": F.hll_sketch_agg(col, precision_bits)}, [by]
    )
    group_col = sketches.columns[0]
    grouped = sketches.groupingSets(
        [["column_name", group_col], ["column_name"]], "column_name", group_col
    )
    merged = grouped.agg(F.hll_union_agg("sketch").alias("sketch"))
    # The estimate of an unmerged sketch depends on insertion order. Union each sketch with
    # itself so that the estimate depends only on the set of values.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged.select("column_name", group_col, estimate.alias("estimate"))


def estimate_quantiles(
    df: DataFrame,
    probabilities: Sequence[float] = tuple(QUARTILES.values()),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of each numeric column, using observed values without interpolation."""
    # Merging summaries loses some accuracy, so build them with a tighter error bound.
    accuracy = math.ceil(4 / rank_error)
    summaries = aggregate_per_column(
        df,
        numeric_columns(df),
        lambda col: {
            "n": F.count(col),
            "estimates": F.percentile_approx(
                col.cast("double"), list(probabilities), accuracy
            ),
        },
    )
    exploded = summaries.select(
        "*", F.posexplode(F.lit(list(probabilities))).alias("index", "fraction")
    )
    estimate = F.get("estimates", "index").alias("estimate")
    return exploded.select("column_name", "fraction", "n", estimate)


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find the non-blank values that occur in at least ``min_share`` of the rows.

    Counts are off by at most ``error`` times the row count. No qualifying value is missed, and
    none below ``min_share - 2 * error`` is reported.
    """
    cutoff = min_share - error
    if cutoff <= 0:
        raise ValueError("The error must be smaller than the share")
    # Null and '' can take two top-k slots. The error is at most 3.5 / max_tracked of the rows.
    k = F.lit(math.ceil(1 / cutoff) + 2)
    max_tracked = F.lit(math.ceil(8 / min(error, cutoff)))
    sketches = aggregate_per_column(
        df,
        columns,
        lambda col: {
            "n_rows": F.count("*"),
            "top": F.call_function("approx_top_k", col, k, max_tracked),
        },
    )
    candidates = sketches.select(
        "column_name", "n_rows", F.inline("top").alias("category", "estimate")
    )
    is_frequent = (F.col("category") != "") & (
        F.col("estimate") >= F.col("n_rows") * cutoff
    )
    return candidates.filter(is_frequent).drop("n_rows")
