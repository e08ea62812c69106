"""Jobs that measure correlation and categorical association between columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.models.features import features_from_warehouse, encode_and_write
from casebook.operators.correlation import (
    columns_in_high_pairs,
    default_correlation_columns,
    cramers_v,
    flag_high_pairs,
    pearson_matrix,
    pearson_pairs,
)
from casebook.plans.inputs import read_clean_incidents
from casebook.schema import MEASURES
from casebook.sources.outputs import JobOutputs
from casebook.warehouse.analytic import denormalize_facts
from casebook.warehouse.star import FACTS, LOCATION, read_exported_tables

HIGH_CORRELATION = 0.4

CATEGORY_COLUMNS = (
    "success",
    "country_txt",
    "gname",
    "attacktype1_txt",
    "suicide",
    "targtype1_txt",
    "weaptype1_txt",
)


def store_correlations(
    encoded: DataFrame, outputs: JobOutputs, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Write the correlation matrix, flagged pairs and correlated columns, and return the pairs."""
    columns = default_correlation_columns(encoded)
    matrix = outputs.write("correlation_matrix", pearson_matrix(encoded, columns))
    pairs = outputs.write(
        "correlation_pairs", flag_high_pairs(matrix, columns, threshold)
    )
    outputs.write("correlated_columns", columns_in_high_pairs(pairs))
    return pairs


def correlation_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = HIGH_CORRELATION,
) -> DataFrame:
    """Compute Pearson's r for each pair of feature table columns and rank the strong pairs."""
    outputs = JobOutputs.for_job(spark, "correlation_analysis", output_dir)
    encoded, _ = encode_and_write(
        features_from_warehouse(read_exported_tables(spark, data_dir)), outputs
    )
    return store_correlations(encoded, outputs, threshold)


def correlation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country correlations between fact measures, which pooled data can mask."""
    facts = denormalize_facts(
        read_exported_tables(spark, data_dir, FACTS, LOCATION), "country_txt"
    )
    return pearson_pairs(facts, MEASURES, by=["country_txt"])


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V for each pair of categorical columns. Unlike r, it ignores encoding."""
    return cramers_v(read_clean_incidents(spark, data_dir), CATEGORY_COLUMNS)
