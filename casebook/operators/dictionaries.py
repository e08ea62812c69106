"""Dictionary encoding for categorical columns, using a ``(column_name, category, code)`` table.

A dictionary can have as many entries as there are incidents, so it is never collected to the
driver: codes are assigned by range and applied with joins. Null and ``''`` never get a code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from casebook.functions.text import column, is_non_empty, string_array_literal
from casebook.operators.columns import categorical_columns
from casebook.operators.joins import Lookup, join_lookups
from casebook.operators.ordering import with_row_numbers
from casebook.operators.profile import get_distinct_values
from casebook.schema import UNKNOWN_LABEL


def _distinct_categories(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the distinct values as strings, with an epoch day for sorting dates chronologically."""
    date_columns = [
        name for name in names if isinstance(df.schema[name].dataType, DateType)
    ]
    epoch_day = F.unix_date(
        F.when(F.col("column_name").isin(date_columns), F.col("value")).cast("date")
    )
    values_df = get_distinct_values(df, names).withColumn(
        "column_name", F.get(string_array_literal(names), "place")
    )
    return values_df.select(
        "column_name", epoch_day.alias("day"), F.col("value").alias("category")
    )


def _assign_codes(categories: DataFrame) -> DataFrame:
    return with_row_numbers(
        categories, ["day", "category"], "code", by=["column_name"]
    ).drop("day")


def fit_dictionaries(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Assign 0-based codes to each column's sorted values; defaults to all string and date columns.

    The codes depend only on the set of values, not on row order, frequency or partitioning.
    """
    return _assign_codes(
        _distinct_categories(df, categorical_columns(df) if names is None else names)
    )


def build_new_entries(
    dictionaries: DataFrame, df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Build entries for unseen values in ``df``, continuing from each column's highest code."""
    unseen_df = _distinct_categories(df, names).join(
        dictionaries, ["column_name", "category"], "left_anti"
    )
    # One row per column, so it is safe to broadcast.
    next_codes_df = dictionaries.groupBy("column_name").agg(
        (F.max("code") + 1).alias("next_code")
    )
    code = F.col("code") + F.coalesce("next_code", F.lit(0))
    entries_df = _assign_codes(unseen_df).join(
        F.broadcast(next_codes_df), "column_name", "left"
    )
    return entries_df.select("column_name", "category", code.alias("code"))


def get_column_dictionary(dictionaries: DataFrame, name: str) -> DataFrame:
    """Return one column's ``(code, category)`` pairs; empty if the column has no dictionary."""
    return dictionaries.filter(F.col("column_name") == name).select("code", "category")


def listing(dictionaries: DataFrame, name: str) -> DataFrame:
    """Return one column's dictionary sorted by code."""
    return get_column_dictionary(dictionaries, name).orderBy("code")


def _join_dictionaries(
    df: DataFrame,
    dictionaries: DataFrame,
    names: Sequence[str],
    key_column: str,
    value_column: str,
) -> tuple[DataFrame, dict[str, Column]]:
    """Join each column to its dictionary on ``key_column``; also return each ``value_column`` by name."""
    lookups = [
        Lookup(
            get_column_dictionary(dictionaries, name).select(
                F.col(key_column).try_cast(df.schema[name].dataType).alias(name),
                F.col(value_column).alias(f"_found_{index}"),
            ),
            [name],
        )
        for index, name in enumerate(names)
    ]
    return join_lookups(df, *lookups), {
        name: F.col(f"_found_{i}") for i, name in enumerate(names)
    }


def encode(
    df: DataFrame,
    dictionaries: DataFrame,
    names: Sequence[str] | None = None,
    count_unseen_as: str | None = None,
) -> DataFrame:
    """Replace the named columns with their codes; blank and unseen values become null.

    ``count_unseen_as`` names an extra column that counts each row's unseen values.
    """
    names = categorical_columns(df) if names is None else names
    joined_df, codes = _join_dictionaries(df, dictionaries, names, "category", "code")
    columns = [
        codes[name].alias(name) if name in codes else column(name)
        for name in df.columns
    ]
    if count_unseen_as:
        unseen_flags = [
            is_non_empty(column(name).cast("string")) & codes[name].isNull()
            for name in names
        ]
        n_unseen = sum(
            (flag.cast("int") for flag in unseen_flags), F.lit(0).cast("bigint")
        )
        columns.append(n_unseen.alias(count_unseen_as))
    return joined_df.select(*columns)


def decode(
    df: DataFrame, dictionaries: DataFrame, fallback: str = UNKNOWN_LABEL
) -> DataFrame:
    """Decode codes to category strings, using ``fallback`` for null and unknown codes.

    Every column of ``df`` that has a dictionary is decoded; other dictionaries are skipped.
    """
    column_names_df = dictionaries.select("column_name").filter(
        F.col("column_name").isin(df.columns)
    )
    names = sorted(row.column_name for row in column_names_df.distinct().collect())
    return decode_columns(df, dictionaries, names, fallback)


def decode_columns(
    df: DataFrame,
    dictionaries: DataFrame,
    names: Sequence[str],
    fallback: str | None = UNKNOWN_LABEL,
) -> DataFrame:
    """Decode the named columns that exist in ``df``, even if their dictionary is empty."""
    names = [name for name in names if name in df.columns]
    joined_df, categories = _join_dictionaries(
        df, dictionaries, names, "code", "category"
    )
    return joined_df.select(
        *(
            (
                F.coalesce(categories[name], F.lit(fallback)).alias(name)
                if name in categories
                else column(name)
            )
            for name in df.columns
        )
    )
