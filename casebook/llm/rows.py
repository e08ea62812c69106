"""Late materialization helpers: process narrow keyed rows, then join the full documents back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import column

ROW_KEY = "row_key"


def row_key(docs: DataFrame, id_column: str) -> Column:
    """Build a compact key that distinguishes rows even when their ids are null or duplicated.

    Keys sort by id, nulls last. Rows that are equal in every column have the same key.
    """
    values = [column(name).cast("string") for name in docs.columns]
    digest = F.xxhash64(*values, *(value.isNull() for value in values))
    doc_id = column(id_column)
    key_fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        digest.alias("digest"),
    )
    return F.struct(*key_fields).alias(ROW_KEY)


def fetch_rows(docs: DataFrame, id_column: str, keys: DataFrame) -> DataFrame:
    """Join each :func:`row_key` in ``keys`` to one row of ``docs``, keeping its extra columns."""
    keyed_docs = docs.select(row_key(docs, id_column), F.struct("*").alias("document"))
    extra_columns = [name for name in keys.columns if name != ROW_KEY]
    doc_columns = (
        F.col("document")[name].alias(name)
        for name in docs.drop(*extra_columns).columns
    )
    return keys.join(keyed_docs.dropDuplicates([ROW_KEY]), ROW_KEY).select(
        *doc_columns, *extra_columns
    )
