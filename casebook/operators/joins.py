"""Skew-tolerant left joins.

One city, the group ``Unknown`` or a null key can each cover a third of a table. Lookup tables
measured to be small are broadcast, which makes skew irrelevant. The rest use a shuffle join, with
hot keys salted across all partitions. If there are several large lookups, only the join keys are
shuffled to them, so the full rows are not shuffled once per lookup.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import filterfalse

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from casebook.concurrency import run_concurrently
from casebook.functions.text import column
from casebook.sources.folders import get_folder_size
from casebook.sources.outputs import replace_table
from casebook.sources.scratch import new_scratch_path, pin

# A key is hot if it holds at least this fraction of rows. Spark's adaptive skew join handles the rest.
HOT_KEY_FRACTION = 0.001
_SKETCH_COUNTERS = 20_000
_FIELD_BYTES = 8
# Spark's hard limit on broadcast size, regardless of the session's threshold.
_MAX_BROADCAST_BYTES = 8 * 1024**3
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")
# To find the common keys, sample one row per this many bytes of the broadcast limit.
_BYTES_PER_SAMPLE = 128
_MAX_SAMPLES = 1_000_000
_ROW_NUMBER_COLUMN = "_row_number"


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its join keys ``on``, which have the same names and types on both sides.

    ``unique=False`` allows duplicate keys, as in a bridge table; the key must then be a single
    column. The table is read more than once, so it should be stored or materialised with ``pin``.
    """

    table: DataFrame
    on: Sequence[str]
    unique: bool = True


@dataclass(frozen=True)
class _SkewSplitLookup:
    """A large lookup split into ``common`` entries and ``rare`` matches keyed by row number.

    ``columns`` maps each non-key column to its aliases in the common and rare parts.
    """

    common: Lookup
    rare: DataFrame
    columns: dict[str, tuple[str, str]]


def join_lookups(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join each lookup to ``rows``, producing the same rows as plain left joins.

    To keep shuffled rows narrow, small lookups that add only fixed-width columns are joined before
    the shuffles, and those that add variable-width columns after them.
    """
    broadcastable = _check_broadcast_eligibility(
        rows.sparkSession, [lookup.table for lookup in lookups]
    )
    small = [lookup for lookup, is_small in zip(lookups, broadcastable) if is_small]
    large = [lookup for lookup, is_small in zip(lookups, broadcastable) if not is_small]
    rows, split_lookups, large = _bucket_large_lookups(rows, large)
    small += [lookup.common for lookup in split_lookups]
    hot_key_hashes = _find_skewed_values(rows, [_key_hash(lookup) for lookup in large])
    if large:
        # The first column is usually the primary key. Hashing all columns would prevent column pruning.
        salt_cols = [
            rows.columns[0],
            *(name for lookup in lookups for name in lookup.on),
        ]
        rows = rows.withColumn("_salt", _salt(rows.sparkSession, salt_cols))
    rows = reduce(
        _broadcast_join, filterfalse(_has_variable_width_payload, small), rows
    )
    for lookup in split_lookups:
        rows = rows.join(lookup.rare, _ROW_NUMBER_COLUMN, "left")
    for lookup, hashes in zip(large, hot_key_hashes):
        rows = _salted_join(rows, lookup, hashes)
    rows = reduce(
        _broadcast_join,
        filter(_has_variable_width_payload, small),
        rows.drop("_salt", _ROW_NUMBER_COLUMN),
    )
    for lookup in split_lookups:
        for name, aliases in lookup.columns.items():
            rows = rows.withColumn(name, F.coalesce(*aliases)).drop(*aliases)
    return rows


def having_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in the distinct ``keys`` (a skew-tolerant semi-join)."""
    return _filter_by_match(rows, keys, F.isnotnull)


def lacking_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the distinct ``keys`` (a skew-tolerant anti-join)."""
    return _filter_by_match(rows, keys, F.isnull)


def _filter_by_match(
    rows: DataFrame, keys: DataFrame, predicate: Callable[[str], Column]
) -> DataFrame:
    flagged = join_lookups(
        rows, Lookup(keys.withColumn("_listed", F.lit(True)), keys.columns)
    )
    return flagged.filter(predicate("_listed")).select(*map(column, rows.columns))


def broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return min(int(number) * 1024 ** _BYTE_UNITS.index(unit), _MAX_BROADCAST_BYTES)


def _variable_width_columns(table: DataFrame) -> list[str]:
    fixed_width = (NumericType, BooleanType, DateType)
    return [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, fixed_width)
    ]


def _has_variable_width_payload(lookup: Lookup) -> bool:
    return any(name not in lookup.on for name in _variable_width_columns(lookup.table))


def _min_row_bytes(table: DataFrame) -> int:
    return _FIELD_BYTES * (len(table.columns) + 1)


def _estimate_row_bytes(table: DataFrame) -> Column:
    string_cols = (
        column(name).cast("string") for name in _variable_width_columns(table)
    )
    return F.octet_length(F.concat_ws("", *string_cols)) + _min_row_bytes(table)


def _source_size_bytes(spark: SparkSession, source: JavaObject) -> int:
    """Return the size of the stored table or checkpoint a plan leaf reads, or 0 for other leaves."""
    if source.nodeName() == "LogicalRelation":
        return source.relation().sizeInBytes()
    if (
        source.nodeName() == "LogicalRDD"
        and (path := source.rdd().getCheckpointFile()).isDefined()
    ):
        return get_folder_size(spark, path.get())
    return 0


def _is_too_large_to_broadcast(table: DataFrame, limit: int) -> bool:
    """Check whether a table's file size, or else its row count, rules out a broadcast.

    Counting stops at the first row over the limit, so its cost does not grow with the table.
    """
    plan = table._jdf.queryExecution().optimizedPlan()
    sources = plan.collectLeaves()
    sizes = (
        _source_size_bytes(table.sparkSession, sources.apply(n))
        for n in range(sources.size())
    )
    if sum(sizes) <= limit:
        return False
    if plan.nodeName() == "LogicalRelation":
        return True
    return len(table.select().offset(limit // _min_row_bytes(table)).take(1)) > 0


def _check_broadcast_eligibility(
    spark: SparkSession, tables: Sequence[DataFrame]
) -> list[bool]:
    """Return whether each table's uncompressed size is within the session's broadcast limit.

    Tables known to be too large are not scanned. The others are measured together in one query.
    """
    limit = broadcast_limit(spark)
    row_sizes = {
        index: table.select(
            F.lit(index).alias("table"), _estimate_row_bytes(table).alias("bytes")
        )
        for index, table in enumerate(tables)
        if limit > 0 and not _is_too_large_to_broadcast(table, limit)
    }
    if not row_sizes:
        return [False] * len(tables)
    table_sizes = dict(
        reduce(DataFrame.union, row_sizes.values())
        .groupBy("table")
        .sum("bytes")
        .collect()
    )
    return [
        index in row_sizes and table_sizes.get(index, 0) <= limit
        for index in range(len(tables))
    ]


def _key_hash(lookup: Lookup) -> Column:
    return F.xxhash64(*map(column, lookup.on))


def _bucket_large_lookups(
    rows: DataFrame, large_lookups: Sequence[Lookup]
) -> tuple[DataFrame, list[_SkewSplitLookup], Sequence[Lookup]]:
    """Materialise ``rows`` with row numbers if that lets several large lookups share one shuffle.

    Returns the rows, the split lookups and the remaining lookups. Common keys are identified from
    a sample, which affects only the join strategy used for each entry and not the result.
    """
    spark = rows.sparkSession
    sample_size = min(broadcast_limit(spark) // _BYTES_PER_SAMPLE, _MAX_SAMPLES)
    unique_lookups = [lookup for lookup in large_lookups if lookup.unique]
    if len(unique_lookups) < 2 or sample_size * HOT_KEY_FRACTION < 1:
        return rows, [], large_lookups
    numbered = rows.withColumn(_ROW_NUMBER_COLUMN, F.monotonically_increasing_id())
    rows = replace_table(numbered, new_scratch_path(spark, "numbered"))
    sample = rows.sample(sample_size / max(rows.count(), sample_size), seed=0)
    hashes = pin(
        sample.select(F.array(*map(_key_hash, unique_lookups)).alias("hashes"))
    )

    def split_lookup(index: int, lookup: Lookup) -> _SkewSplitLookup:
        on, table = list(lookup.on), lookup.table
        payload_cols = (name for name in table.columns if name not in on)
        aliases = {
            c: (f"_common_{index}_{n}", f"_rare_{index}_{n}")
            for n, c in enumerate(payload_cols)
        }
        sampled_hashes = F.broadcast(
            hashes.select(F.col("hashes")[index].alias("_hash")).distinct()
        )
        is_sampled = _key_hash(lookup) == F.col("_hash")
        common = pin(table.join(sampled_hashes, is_sampled, "left_semi"))
        rare = (
            rows.select(_ROW_NUMBER_COLUMN, *map(column, on))
            .join(sampled_hashes, is_sampled, "left_anti")
            .join(table, on)
        )
        return _SkewSplitLookup(
            Lookup(
                common.withColumnsRenamed(
                    {c: name for c, (name, _) in aliases.items()}
                ),
                on,
            ),
            rare.select(
                _ROW_NUMBER_COLUMN,
                *(column(c).alias(name) for c, (_, name) in aliases.items()),
            ),
            aliases,
        )

    candidates = run_concurrently(
        spark, [partial(split_lookup, *entry) for entry in enumerate(unique_lookups)]
    )
    broadcastable = _check_broadcast_eligibility(
        spark, [lookup.common.table for lookup in candidates]
    )
    unsplit_lookups = [
        lookup
        for lookup, is_small in zip(unique_lookups, broadcastable)
        if not is_small
    ]
    split_lookups = [
        lookup for lookup, is_small in zip(candidates, broadcastable) if is_small
    ]
    return (
        rows,
        split_lookups,
        unsplit_lookups + [lookup for lookup in large_lookups if not lookup.unique],
    )


def _find_skewed_values(df: DataFrame, keys: Sequence[Column]) -> list[list]:
    """Return up to ``1 / HOT_KEY_FRACTION`` hot values per key, using top-k sketches in one scan."""
    if not keys:
        return []
    top_k = F.lit(int(1 / HOT_KEY_FRACTION))
    max_items_tracked = F.lit(_SKETCH_COUNTERS)
    sketches = [
        F.call_function("approx_top_k", key, top_k, max_items_tracked) for key in keys
    ]
    n_rows, *top_counts = df.agg(F.count("*"), *sketches).first()
    min_count = max(2, n_rows * HOT_KEY_FRACTION)
    return [
        [value for value, count in counts if count >= min_count]
        for counts in top_counts
    ]


def _broadcast_join(rows: DataFrame, lookup: Lookup) -> DataFrame:
    return rows.join(F.broadcast(lookup.table), list(lookup.on), "left")


def _get_salt_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _salt(spark: SparkSession, col_names: Sequence[str]) -> Column:
    """Return a deterministic salt that, unlike a random one, is stable across task retries.

    The hash includes the input partition ID, so even exact duplicates are spread out.
    """
    return F.pmod(
        F.hash(F.spark_partition_id(), *map(column, col_names)), _get_salt_count(spark)
    )


def _salted_join(
    rows: DataFrame, lookup: Lookup, hot_key_hashes: Sequence[int]
) -> DataFrame:
    """Shuffle-join ``lookup``, salting each side's hot keys and replicating them on the other."""
    spark = rows.sparkSession

    def explode_salts(is_hot: Column) -> Column:
        return F.explode(
            F.sequence(
                F.lit(0), F.when(is_hot, _get_salt_count(spark) - 1).otherwise(0)
            )
        )

    table = lookup.table
    salt_cols = []
    keep_condition = F.lit(True)
    if hot_key_hashes:
        is_hot_in_rows = _key_hash(lookup).isin(hot_key_hashes)
        rows = rows.withColumn(
            "_row_salt", F.when(is_hot_in_rows, F.col("_salt")).otherwise(0)
        )
        table = table.withColumn("_row_salt", explode_salts(is_hot_in_rows))
        salt_cols.append("_row_salt")
    if not lookup.unique:
        (key,) = map(column, lookup.on)
        (hot_table_keys,) = _find_skewed_values(
            lookup.table.filter(key.isNotNull()), [key]
        )
        if hot_table_keys:
            is_hot_in_table = key.isNotNull() & key.isin(hot_table_keys)
            table_salt = F.when(
                is_hot_in_table, _salt(spark, lookup.table.columns)
            ).otherwise(0)
            table = table.withColumns(
                {"_table_salt": table_salt, "_matched": F.lit(True)}
            )
            rows = rows.withColumn("_table_salt", explode_salts(is_hot_in_table))
            salt_cols.append("_table_salt")
            # These keys are known to match, so replicas with no match for their salt can be dropped.
            keep_condition = ~is_hot_in_table | F.col("_matched").isNotNull()
    return (
        rows.join(table, [*lookup.on, *salt_cols], "left")
        .filter(keep_condition)
        .drop(*salt_cols, "_matched")
    )
