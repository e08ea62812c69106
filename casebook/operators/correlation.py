"""Pairwise association: Pearson correlation for numeric columns, Cramér's V for categorical.

Both process all column pairs in one scan, and each pair uses only the rows where both of its
columns are present (pairwise deletion).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.numbers import finite_or_null
from casebook.functions.text import column, string_array_literal
from casebook.operators.columns import numeric_columns
from casebook.operators.joins import Lookup, join_lookups
from casebook.operators.ordering import rank_top_n
from casebook.sources.scratch import pin
from casebook.sources.tables import create_literal_df

# Keys and coordinates are numeric, but their correlations with other columns are meaningless.
IDENTIFIER_COLUMNS = (
    "eventid",
    "id_ataque",
    "id_tiempo",
    "id_ubicacion",
    "latitude",
    "longitude",
)

_PAIR_COLUMNS = ["col_a", "col_b"]


def default_correlation_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns of ``df``, excluding keys and coordinates."""
    return numeric_columns(df, exclude=IDENTIFIER_COLUMNS)


def _explode_pairs(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    convert: Callable[[Column], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into one row per ``pair`` index, with converted values ``x`` and ``y``.

    Pairs are a literal list of indices into one array per row. Unlike one expression per pair,
    this keeps the generated code small enough for the JVM to compile, for any number of columns.
    """
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    values = F.array(*(convert(column(name)) for name in names), convert(F.lit(None)))
    index_literals = (
        f"({i}, {names.index(a)}, {names.index(b)})" for i, (a, b) in enumerate(pairs)
    )
    pair_indices = F.expr(f"array({', '.join(index_literals)})").cast(
        "array<struct<pair: int, a: int, b: int>>"
    )
    return (
        df.select(*by, values.alias("values"))
        .select("*", F.inline(pair_indices))
        .select(
            *by,
            "pair",
            F.get("values", "a").alias("x"),
            F.get("values", "b").alias("y"),
        )
    )


def _attach_pair_names(
    stats_df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str]
) -> DataFrame:
    """Replace pair indices with column names. If ``by`` is empty, include pairs with no rows."""
    if not by:
        all_pairs_df = create_literal_df(
            stats_df.sparkSession, [[i] for i in range(len(pairs))], "pair int"
        )
        stats_df = all_pairs_df.join(stats_df, "pair", "left")
    name_columns = [
        F.get(string_array_literal(pair[side] for pair in pairs), "pair").alias(label)
        for side, label in enumerate(_PAIR_COLUMNS)
    ]
    return stats_df.select(*by, *name_columns, *stats_df.drop(*by, "pair").columns)


def _pearson(
    df: DataFrame, pairs: Iterable[tuple[str, str]], by: Sequence[str]
) -> DataFrame:
    pairs = list(pairs)
    both_non_null = F.col("x").isNotNull() & F.col("y").isNotNull()
    x = F.when(both_non_null, F.col("x"))
    y = F.when(both_non_null, F.col("y"))
    # Spark's corr raises on a constant column, and rounding can give a constant column a tiny
    # variance, so detect constants by comparing min and max.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped_r = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    stats_df = (
        _explode_pairs(df, pairs, lambda col: finite_or_null(col.cast("double")), by)
        .groupBy(*by, "pair")
        .agg(
            F.count_if(both_non_null).alias("n"),
            F.when(both_vary, finite_or_null(clamped_r)).alias("r"),
        )
    )
    return _attach_pair_names(stats_df, pairs, by).fillna({"n": 0})


def pearson_pairs(
    df: DataFrame, names: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and Pearson's ``r`` per group and pair; ``r`` is null if a column is constant."""
    names = default_correlation_columns(df) if names is None else names
    return _pearson(df, combinations(names, 2), by)


def pearson_matrix(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return the full symmetric correlation matrix, including the diagonal, one row per cell."""
    names = default_correlation_columns(df) if names is None else names
    upper_triangle_df = _pearson(df, combinations_with_replacement(names, 2), by=())
    swapped_pair = F.struct(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b")
    )
    r = F.when(F.col("col_a") == F.col("col_b"), F.signum("r")).otherwise(F.col("r"))
    cells = F.array_distinct(F.array(F.struct(*_PAIR_COLUMNS), swapped_pair))
    return upper_triangle_df.withColumn("r", r).select(F.inline(cells), "n", "r")


def flag_high_pairs(
    matrix: DataFrame, names: Sequence[str], threshold: float = 0.6
) -> DataFrame:
    """Return the cells above the diagonal, flagging those where ``abs(r) >= threshold``.

    ``high_rank`` ranks the flagged pairs by signed ``r`` in descending order.
    """
    row, col = (
        F.array_position(string_array_literal(names), F.col(side))
        for side in _PAIR_COLUMNS
    )
    is_high = F.coalesce(F.abs("r") >= threshold, F.lit(False))
    pairs_df = matrix.filter(row.between(1, col - 1)).withColumn("is_high", is_high)
    ranked_df = rank_top_n(
        pairs_df.filter("is_high"), [-F.col("r"), row, col], len(names) ** 2
    )
    return pairs_df.join(
        ranked_df.select(*_PAIR_COLUMNS, F.col("rank").alias("high_rank")),
        _PAIR_COLUMNS,
        "left",
    )


def columns_in_high_pairs(flagged_df: DataFrame) -> DataFrame:
    """Return the distinct column names that appear in any flagged pair."""
    column_name = F.explode(F.array(*_PAIR_COLUMNS)).alias("column_name")
    return flagged_df.filter("is_high").select(column_name).distinct()


def cramers_v(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V for each pair of categorical columns.

    Over all cells, chi-square equals ``n * (sum(count² / (row total * column total)) - 1)``.
    Empty cells add nothing to that sum, so the contingency table holds only observed combinations.
    """
    pairs = list(combinations(names, 2))
    contingency_df = pin(
        _explode_pairs(df, pairs, lambda col: col.cast("string"))
        .filter((F.col("x") != "") & (F.col("y") != ""))
        .groupBy("pair", "x", "y")
        .count()
    )
    marginals_df = pin(
        contingency_df.unpivot(["pair", "count"], ["x", "y"], "side", "category")
        .groupBy("pair", "side", "category")
        .agg(F.sum("count").cast("double").alias("total"))
    )
    marginal_lookups = [
        Lookup(
            marginals_df.filter(F.col("side") == side).select(
                "pair",
                F.col("category").alias(side),
                F.col("total").alias(f"{side}_total"),
            ),
            ["pair", side],
        )
        for side in "xy"
    ]
    count = F.col("count")
    ratio_sum = F.sum((count / F.col("x_total")) * (count / F.col("y_total")))
    sums_df = (
        join_lookups(contingency_df, *marginal_lookups)
        .groupBy("pair")
        .agg(F.sum(count).alias("n"), ratio_sum.alias("s"))
    )
    cardinalities_df = marginals_df.groupBy("pair").agg(
        F.count_if(F.col("side") == "x").alias("k_a"),
        F.count_if(F.col("side") == "y").alias("k_b"),
    )
    min_dof = F.least("k_a", "k_b") - 1
    phi_squared = F.least(F.greatest(F.col("s") - 1, F.lit(0.0)), min_dof)
    stats_df = sums_df.join(cardinalities_df, "pair").select(
        "pair",
        "n",
        "k_a",
        "k_b",
        F.when(min_dof > 0, F.col("n") * phi_squared).alias("chi_square"),
        F.sqrt(F.try_divide(phi_squared, min_dof)).alias("cramers_v"),
    )
    return _attach_pair_names(stats_df, pairs, by=()).fillna(0, ["n", "k_a", "k_b"])
