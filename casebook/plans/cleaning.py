"""Jobs that clean the raw table into typed incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.functions.dates import has_complete_date, incident_date
from casebook.operators.cleaning import clean, audit_conversions, convert_numbers
from casebook.operators.columns import absent_columns
from casebook.schema import ANALYSIS_COLUMNS, EVENT_ID, INTEGER_COLUMNS, ROW_ID
from casebook.sources.outputs import JobOutputs
from casebook.sources.tables import read_incidents


def write_clean_table(raw: DataFrame, outputs: JobOutputs) -> DataFrame:
    """Overwrite the clean table and report its row count and any missing analysis columns."""
    clean_df = outputs.write("clean", clean(raw))
    missing_columns = absent_columns(raw, ANALYSIS_COLUMNS)
    outputs.report(
        "cleaning", rows_kept=clean_df.count(), absent_columns=missing_columns
    )
    return clean_df


def clean_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the typed analysis table, dropping incidents with no month or day.

    Unparseable numbers become 0. Text is unchanged and duplicates are kept.
    """
    outputs = JobOutputs.for_job(spark, "clean_incidents", output_dir)
    return write_clean_table(read_incidents(spark, data_dir), outputs)


def cast_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw table with numeric columns cast, and property damage as an integer."""
    return convert_numbers(
        read_incidents(spark, data_dir), [*INTEGER_COLUMNS, "propvalue"]
    )


def incident_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's date, flagged ``imputed`` if the month or day defaulted to 1."""
    return convert_numbers(read_incidents(spark, data_dir)).select(
        ROW_ID,
        EVENT_ID,
        incident_date().alias("fecha"),
        (~has_complete_date()).alias("imputed"),
    )


def cleaning_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning zero-fills or truncates in each numeric column."""
    return audit_conversions(read_incidents(spark, data_dir))
