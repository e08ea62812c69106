"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from posixpath import join

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casebook.functions.text import quote_identifier
from casebook.schema import ANALYSIS_COLUMNS


def build_string_schema(names: Iterable[str]) -> str:
    """Build a DDL schema with a string column for each of ``names``."""
    return ", ".join(f"{quote_identifier(name)} string" for name in names)


SCHEMAS = {
    "incident_files": (
        "file_id bigint, file_name string, arrived_at timestamp_ntz, file_bytes binary"
    ),
    "incident_updates": (
        "update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
        f"withdrawn boolean, {build_string_schema(ANALYSIS_COLUMNS)}"
    ),
    "prediction_log": (
        "id_ataque bigint, model_name string, task string, actual double, predicted double, "
        "scored_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or a directory."""
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw incidents with an inferred schema, since columns vary between deliveries."""
    return spark.read.parquet(table_path(data_dir, "incidents"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as metrics, without using Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([list(c) for c in columns], names=struct_type.names), struct_type
    )
