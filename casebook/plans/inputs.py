"""Input readers and fingerprint helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.operators.cleaning import clean
from casebook.sources.landing import fingerprint
from casebook.sources.tables import read_incidents, read_table, table_path


def read_clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean incidents as a lazy view of the raw table, so only used columns are converted."""
    return clean(read_incidents(spark, data_dir))


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full update feed."""
    return read_table(spark, data_dir, "incident_updates")


def fingerprint_tables(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Return a fingerprint that changes whenever the files of the given tables change."""
    return fingerprint(spark, *(table_path(data_dir, table) for table in tables))


def fingerprint_feed(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of the update feed's current files, used as an idempotency key."""
    return fingerprint_tables(spark, data_dir, "incident_updates")
