"""Data quality checks and profiling for the raw and clean tables, exact or in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.numbers import lenient_integer
from casebook.operators import profile, sketches
from casebook.operators.columns import string_columns
from casebook.operators.consistency import (
    find_suspect_coordinates,
    find_spelling_variants,
)
from casebook.operators.duplicates import compare_duplicates, count_duplicates
from casebook.operators.versions import has_event_id
from casebook.plans.inputs import read_clean_incidents
from casebook.schema import EVENT_ID, ROW_ID
from casebook.sources.tables import read_incidents

NAME_COLUMNS = ("country_txt", "provstate", "city", "gname")

# String columns whose cardinality grows with the table.
OPEN_ENDED_COLUMNS = (*NAME_COLUMNS, "corp1", "target1")


def _parse_raw_year() -> Column:
    return lenient_integer(F.col("iyear")).alias("iyear")


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw columns with nulls (``nulos``) or empty strings (``vacios``), most missing first."""
    return profile.rank_incomplete_columns(read_incidents(spark, data_dir))


def missing_values_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and empty strings per raw column and year to show changes in data collection."""
    raw_df = read_incidents(spark, data_dir).drop(ROW_ID)
    return profile.count_missing_values(raw_df, by=[_parse_raw_year()]).drop(
        "total_missing"
    )


def duplicate_key_count(
    spark: SparkSession, data_dir: str, key: str = EVENT_ID
) -> DataFrame:
    """Count raw rows with a duplicate incident key, without removing them."""
    return count_duplicates(read_incidents(spark, data_dir), key)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate incident key with the columns in which its records differ, if any."""
    keyed_df = read_incidents(spark, data_dir).filter(has_event_id())
    duplicates_df = compare_duplicates(keyed_df, EVENT_ID, ROW_ID)
    return duplicates_df.select(
        EVENT_ID, "n_rows", "n_versions", "first_id", "differing_columns"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt place and group names and pair each with its most common spelling.

    Reports and dimensions match strings exactly, so each variant produces separate rows.
    """
    return find_spelling_variants(read_incidents(spark, data_dir), NAME_COLUMNS)


def misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean incidents whose coordinates are invalid, incomplete or far from their city."""
    location_cols = ["country_txt", "provstate", "city", "latitude", "longitude"]
    suspect_df = find_suspect_coordinates(
        read_clean_incidents(spark, data_dir).select(ROW_ID, *location_cols)
    )
    return suspect_df.select(ROW_ID, *suspect_df.drop(ROW_ID).columns)


def describe_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value count, null count and lexicographic min and max of each raw column."""
    return profile.describe_text_columns(read_incidents(spark, data_dir))


def clean_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls remaining in each analysis column after cleaning."""
    return profile.count_nulls(read_clean_incidents(spark, data_dir).drop(ROW_ID))


def describe_clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles for each clean numeric column."""
    return profile.describe_numeric_columns(read_clean_incidents(spark, data_dir))


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each clean string column, with a preview of its values."""
    return profile.summarize_cardinality(
        read_clean_incidents(spark, data_dir).drop(ROW_ID)
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column, per year and overall (null year)."""
    raw_df = read_incidents(spark, data_dir)
    return sketches.estimate_distinct_counts(
        raw_df, string_columns(raw_df, exclude=[ROW_ID]), _parse_raw_year()
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each clean numeric column, with a rank error of at most 0.1%."""
    return sketches.estimate_quantiles(read_clean_incidents(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the places, groups and targets that appear in at least 0.5% of the raw rows."""
    return sketches.find_frequent_values(
        read_incidents(spark, data_dir), OPEN_ENDED_COLUMNS
    )
