"""Duplicate keys: counting them, comparing their rows and deduplicating by key.

Every operator uses map-side partial aggregation, so a key with millions of duplicates reaches
the shuffle as one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import column, matching_names
from casebook.operators.joins import Lookup, join_lookups, having_keys
from casebook.operators.sifting import apply_with_bloom_filter
from casebook.sources.scratch import pin


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the total row, distinct key and duplicate counts.

    Null counts as one distinct key. A table without the key column has no duplicates.
    """
    distinct_count = (
        F.count_distinct(F.struct(column(key))) if key in df.columns else F.count("*")
    )
    counts = df.agg(
        F.count("*").alias("total_rows"), distinct_count.alias("distinct_keys")
    )
    return counts.withColumn("duplicates", F.col("total_rows") - F.col("distinct_keys"))


def drop_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a table or stream by key, assuming rows that share a key are identical.

    Spark deduplicates before the shuffle for batch input, but not for streams. For a stream, each
    Arrow batch is deduplicated first, so a heavily duplicated row does not skew one partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates([key])


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*(column(name) for name in df.columns if name != key))
    deduplicated = df.groupBy(key).agg(
        agg_func(payload, F.struct(*order)).alias("_chosen")
    )
    return deduplicated.select(key, "_chosen.*").select(*map(column, df.columns))


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by ``order``."""
    return _deduplicate_by_key(df, key, order, F.min_by)


def keep_last_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by ``order``."""
    return _deduplicate_by_key(df, key, order, F.max_by)


def _find_duplicate_keys(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    key_counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("_n"), *agg_exprs)
    )
    return pin(key_counts.filter(F.col("_n") > 1).drop("_n"))


def with_canonical_id(
    df: DataFrame, key: str, row_id: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum ``row_id`` per key, or the row's own ID if its key is null.

    Only the keys are aggregated, and a Bloom filter limits the join to possible duplicates.
    """
    duplicate_keys = _find_duplicate_keys(df, key, F.min(row_id).alias(output_col))
    canonical_id = F.coalesce(output_col, row_id).alias(output_col)
    lookup = Lookup(duplicate_keys, [key])
    joined = apply_with_bloom_filter(
        df, duplicate_keys.select(key), lambda rows: join_lookups(rows, lookup)
    )
    return joined.select(*map(column, df.columns), canonical_id)


def compare_duplicates(df: DataFrame, key: str, row_id: str | None = None) -> DataFrame:
    """Return the row count, version count and differing columns of each non-null duplicate key.

    ``row_id`` is excluded from the comparison; its minimum is returned as ``first_id``.
    """
    compare_cols = [name for name in df.columns if name not in (key, row_id)]
    duplicate_keys = _find_duplicate_keys(
        df, key, *([F.min(row_id).alias("first_id")] if row_id else [])
    )
    versions = (
        having_keys(df, duplicate_keys.select(key))
        .groupBy(key, *map(column, compare_cols))
        .agg(F.count("*").alias("_copies"))
    )

    def has_conflict(values: Column) -> Column:
        return (F.min(values) != F.max(values)) | F.count(values).between(
            1, F.count("*") - 1
        )

    summary = versions.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        matching_names(
            {name: has_conflict(column(name)) for name in compare_cols}
        ).alias("differing_columns"),
    )
    return summary.join(duplicate_keys, key) if row_id else summary
