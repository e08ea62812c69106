"""Convert raw string records to typed incidents. Cleaning takes one scan and no shuffle."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.dates import has_complete_date
from casebook.functions.numbers import (
    lenient_decimal,
    lenient_integer,
    parse_decimal,
    truncated,
)
from casebook.functions.text import is_non_empty
from casebook.operators.columns import (
    require_columns,
    select_existing_columns,
    string_columns,
)
from casebook.operators.profile import reindex_by_column_names, unpivot_columns
from casebook.schema import ANALYSIS_COLUMNS, DECIMAL_COLUMNS, INTEGER_COLUMNS, ROW_ID

# The only columns that cleaning requires; all others are optional.
DATE_FILTER_COLUMNS = ("imonth", "iday")

CONVERSION_OUTCOMES = ("blank", "unreadable", "truncated", "zero", "other")


def convert_numbers(
    df: DataFrame,
    integer_columns: Collection[str] = INTEGER_COLUMNS,
    decimal_columns: Collection[str] = DECIMAL_COLUMNS,
) -> DataFrame:
    """Replace string columns with their numeric values, using 0 for unparseable values.

    Listed columns that are missing or are no longer strings are skipped.
    """
    parsers = dict.fromkeys(decimal_columns, lenient_decimal) | dict.fromkeys(
        integer_columns, lenient_integer
    )
    return df.withColumns(
        {c: parsers[c](F.col(c)) for c in string_columns(df) if c in parsers}
    )


def clean(raw_df: DataFrame, keep: Sequence[str] = (ROW_ID,)) -> DataFrame:
    """Select and cast the available analysis columns, and drop incidents missing a month or day.

    ``keep`` lists metadata columns to pass through as the leading columns, if present.
    """
    require_columns(raw_df, DATE_FILTER_COLUMNS)
    typed_df = convert_numbers(
        select_existing_columns(raw_df, [*keep, *ANALYSIS_COLUMNS])
    )
    return typed_df.filter(has_complete_date())


def audit_conversions(
    raw_df: DataFrame,
    integer_columns: Collection[str] = INTEGER_COLUMNS,
    decimal_columns: Collection[str] = DECIMAL_COLUMNS,
) -> DataFrame:
    """Count, per column, the outcomes of applying :func:`convert_numbers` to the raw values.

    Blank and unparseable values become zeros that were not in the source data, and truncated
    values lose their fractional part. Each value is counted under exactly one outcome.
    """
    names = [
        name
        for name in string_columns(raw_df)
        if name in integer_columns or name in decimal_columns
    ]
    raw_value = F.col("value")
    parsed = F.col("number")
    converted = F.col("converted")
    is_integer_column = F.col("place").isin(
        [index for index, c in enumerate(names) if c in integer_columns]
    )
    outcome = (
        F.when(~is_non_empty(raw_value), "blank")
        .when(converted.isNull(), "unreadable")
        .when(converted != parsed, "truncated")
        .when(converted == 0, "zero")
        .otherwise("other")
    )
    counts_df = (
        unpivot_columns(raw_df, names, "string")
        .withColumn("number", parse_decimal(raw_value))
        .withColumn(
            "converted", F.when(is_integer_column, truncated(parsed)).otherwise(parsed)
        )
        .select("place", outcome.alias("outcome"))
        .groupBy("place")
        .agg(
            *(
                F.count_if(F.col("outcome") == o).alias(f"n_{o}")
                for o in CONVERSION_OUTCOMES
            )
        )
    )
    return reindex_by_column_names(counts_df, names).fillna(0)
