"""Select and validate columns by name and data type."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from casebook.functions.text import column


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def absent_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names missing from ``df``, in the order given."""
    existing = set(df.columns)
    return [name for name in names if name not in existing]


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` unless ``df`` has every required column."""
    if missing := absent_columns(df, required):
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")


def select_existing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns that exist in ``df``, in the order given."""
    existing = set(df.columns)
    return df.select(*(column(name) for name in names if name in existing))


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop columns, raising on missing names that Spark would silently ignore."""
    require_columns(df, names)
    return df.drop(*names)


def _columns_of_type(
    df: DataFrame, data_types: tuple[type[DataType], ...], exclude: Collection[str]
) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_types) and f.name not in exclude
    ]


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns."""
    return _columns_of_type(df, (StringType,), exclude)


def categorical_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string and date columns, which need encoding before modelling."""
    return _columns_of_type(df, (StringType, DateType), exclude)


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return _columns_of_type(df, (NumericType,), exclude)
