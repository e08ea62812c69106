"""Exact column profiles. Each one scans the table once, however many columns it covers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.numbers import finite_or_null, percentage
from casebook.functions.text import column, is_non_empty
from casebook.operators.columns import numeric_columns, string_columns
from casebook.operators.ordering import rank_top_n, with_running_totals
from casebook.sources.tables import create_literal_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def aggregate_per_column(
    df: DataFrame,
    col_names: Sequence[str],
    statistics: Callable[[Column], Mapping[str, Column]],
    by: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate the given columns in one pass, returning one row per ``by`` group and column."""

    def build_stats_struct(name: str, values: Column) -> Column:
        agg_exprs = (expr.alias(label) for label, expr in statistics(values).items())
        return F.struct(F.lit(name).alias("column_name"), *agg_exprs)

    records = [build_stats_struct(name, column(name)) for name in col_names]
    schema_placeholder = (
        [] if records else [build_stats_struct("", F.lit(None).cast("string"))]
    )
    wide = df.groupBy(*by).agg(F.array(*records, *schema_placeholder).alias("records"))
    rows = wide.select("*", F.inline("records")).drop("records")
    return rows if records else rows.limit(0)


def unpivot_columns(
    df: DataFrame, col_names: Sequence[str], value_type: str
) -> DataFrame:
    """Unpivot columns into ``(place, value)`` rows, where ``place`` is the index in ``col_names``."""
    values = F.array(*(column(name).cast(value_type) for name in col_names))
    return df.select(
        F.posexplode(values.cast(f"array<{value_type}>")).alias("place", "value")
    )


def reindex_by_column_names(stats: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Convert statistics keyed by ``place`` to one row per column name, with nulls where missing."""
    column_index = create_literal_df(
        stats.sparkSession, enumerate(col_names), "place int, column_name string"
    )
    return column_index.join(stats, "place", "left").drop("place")


def count_missing_values(
    df: DataFrame, col_names: Sequence[str] | None = None, by: Sequence[Column] = ()
) -> DataFrame:
    """Count rows, nulls and empty strings per group and column, with the percentage missing."""
    counts = aggregate_per_column(
        df,
        df.columns if col_names is None else col_names,
        lambda values: {
            "n_rows": F.count("*"),
            "n_present": F.count(values),
            "vacios": F.count_if(values.cast("string") == ""),
        },
        by,
    )
    nulls = F.col("n_rows") - F.col("n_present")
    missing = nulls + F.col("vacios")
    return counts.select(
        *counts.columns[: len(by)],
        F.col("column_name").alias("variable"),
        "n_rows",
        nulls.alias("nulos"),
        "vacios",
        missing.alias("total_missing"),
        percentage(missing, F.col("n_rows")).alias("percentage"),
    )


def rank_incomplete_columns(
    df: DataFrame, charted: int = 10, limit: int | None = None
) -> DataFrame:
    """Rank incomplete columns by descending missing count, flagging the top ``charted``."""
    incomplete = (
        count_missing_values(df).filter(F.col("total_missing") > 0).drop("n_rows")
    )
    sort_keys = [-F.col("total_missing"), F.col("variable")]
    ranked = rank_top_n(
        incomplete, sort_keys, len(df.columns) if limit is None else limit
    )
    return ranked.withColumn("charted", F.col("rank") <= charted)


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row with each column's null count under that column's name."""
    return df.agg(
        *((F.count("*") - F.count(column(name))).alias(name) for name in df.columns)
    )


def describe_text_columns(df: DataFrame) -> DataFrame:
    """Return the counts and the min and max, in code-point order, of each string column."""
    return aggregate_per_column(
        df,
        string_columns(df),
        lambda values: {
            "n_present": F.count(values),
            "n_null": F.count("*") - F.count(values),
            "min_value": F.min(values),
            "max_value": F.max(values),
        },
    )


def _exact_quantile(fraction: float) -> Column:
    """Build an aggregate that computes a linearly interpolated quantile from value counts."""
    position = (F.col("total_copies") - 1) * fraction
    lower, upper = (
        F.min(F.when(F.col("running_copies") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each numeric column.

    Spark's exact ``percentile`` collects all the distinct values of a column in one task, so the
    quartiles are computed from distributed running counts instead. Non-finite values are ignored.
    """
    col_names = numeric_columns(df)
    value, frequency = F.col("value"), F.col("copies")
    counts = (
        unpivot_columns(df, col_names, "double")
        .filter(finite_or_null(value).isNotNull())
        .groupBy("place", "value")
        .agg(F.count("*").alias("copies"))
        .withColumn("mass", value * frequency)
    )
    cumulative = with_running_totals(
        counts, ["value"], ["copies", "mass"], by=["place"]
    )
    mean = F.col("total_mass") / F.col("total_copies")
    has_variance = F.min(value) < F.max(value)
    sum_of_squares = F.when(
        has_variance, F.sum(frequency * (value - mean) ** 2)
    ).otherwise(0.0)
    stats = cumulative.groupBy("place").agg(
        F.sum(frequency).alias("n"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("std"),
        F.min(value).alias("min_value"),
        *(
            _exact_quantile(fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )
    return reindex_by_column_names(stats, col_names).fillna({"n": 0})


def get_distinct_values(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return distinct ``(place, value)`` pairs, with values as strings, excluding null and ``''``."""
    return (
        unpivot_columns(df, col_names, "string")
        .filter(is_non_empty(F.col("value")))
        .distinct()
    )


def summarize_cardinality(
    df: DataFrame, max_full_preview: int = 20, truncated_size: int = 15
) -> DataFrame:
    """Return the distinct count of each string column, with the first few values as a preview."""
    col_names = string_columns(df)
    values = get_distinct_values(df, col_names)
    # Spark also applies a row_number filter before the shuffle, so each task shuffles few values.
    rank = F.row_number().over(Window.partitionBy("place").orderBy("value"))
    previews = (
        values.withColumn("rank", rank)
        .filter(F.col("rank") <= max(max_full_preview, truncated_size))
        .groupBy("place")
        .agg(F.sort_array(F.collect_list("value")).alias("first"))
    )
    stats = values.groupBy("place").count().join(previews, "place")
    n_distinct = F.coalesce("count", F.lit(0))
    preview_size = F.when(n_distinct <= max_full_preview, max_full_preview).otherwise(
        truncated_size
    )
    preview = F.slice(F.coalesce("first", F.array()), 1, preview_size)
    return reindex_by_column_names(stats, col_names).select(
        "column_name",
        n_distinct.alias("n_distinct"),
        F.size(preview).cast("bigint").alias("n_shown"),
        preview.alias("preview"),
    )
