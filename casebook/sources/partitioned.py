"""A Parquet table that supports upserts by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import join
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from casebook.functions.dates import key_period
from casebook.operators.joins import having_keys, lacking_keys
from casebook.operators.sifting import apply_with_bloom_filter
from casebook.schema import EVENT_ID
from casebook.sources.folders import (
    ProgressTracker,
    claim_output_path,
    write_json_atomic,
    exists,
    list_names,
    read_json,
)
from casebook.sources.outputs import replace_folders

Transform = Callable[[DataFrame], DataFrame]

# Exceeding this limit indicates that invalid data is being used as partition values.
MAX_PARTITIONS = 1_000_000

_CREATED = "created"


@dataclass(frozen=True)
class Partitioning:
    """A non-null integer partition column ``name``, derived from the column ``source``."""

    name: str
    source: str
    derive: Callable[[Column], Column] = lambda source: source

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        return df.withColumn(self.name, self.derive(F.col(self.source)).cast("bigint"))

    def values(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of ``df`` in sorted order."""
        partition_rows = (
            self.label(df)
            .select(self.name)
            .distinct()
            .limit(MAX_PARTITIONS + 1)
            .collect()
        )
        if len(partition_rows) > MAX_PARTITIONS:
            raise ValueError(
                f"{self.source} would make more than {MAX_PARTITIONS} partitions"
            )
        return sorted(value for (value,) in partition_rows)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition for writing. Spark splits large partitions across tasks."""
        return self.label(df).hint("rebalance", self.name)


BY_KEY_PERIOD = Partitioning("period", EVENT_ID, key_period)
BY_YEAR = Partitioning("iyear", "iyear")


def key_bucket_partitioning(buckets_per_period: int) -> Partitioning:
    """Split each key period into hash buckets, so that small changes rewrite less data."""

    def compute_bucket(key: Column) -> Column:
        offset = key_period(key).cast("bigint") * buckets_per_period
        return offset + F.pmod(F.xxhash64(key), buckets_per_period)

    return Partitioning("bucket", EVENT_ID, compute_bucket)


class _StagedChange(NamedTuple):
    id: str
    touched: list[int]


class PartitionedTable:
    """A single-writer table with one row per ``key``.

    Partition overwrites are not atomic, so each change first writes the new partitions to a staging
    directory and records a manifest. A job that fails after that recovers from the staged data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning = BY_KEY_PERIOD,
        key: str = EVENT_ID,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partitioning = partitioning
        self.key = key
        self._staging = join(path, "_changes", "staged")
        self._staged_change = join(self._staging, "_change.json")
        self._progress = ProgressTracker(spark, join(path, "_changes", "progress"))

    def create(self, rows: DataFrame | None = None) -> PartitionedTable:
        """Create the table, optionally populated with ``rows``, unless it was already created."""

        def initialize() -> None:
            claim_output_path(self.spark, self.path)
            if rows is not None:
                replace_folders(
                    self.partitioning.arrange(rows), self.path, self.partitioning.name
                )

        self._progress.once(_CREATED, initialize)
        return self

    def read(self) -> DataFrame:
        """Read all rows. An interrupted change is read from staging, so it appears complete."""
        return self._current().select(*self.schema.names)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read only the partitions that may contain any of ``keys``."""
        if self.partitioning.source != self.key:
            return self.read()
        return self._current(self.partitioning.values(keys)).select(*self.schema.names)

    def upsert(
        self,
        change_id: str,
        changes: Callable[[], DataFrame],
        new_rows: Transform = lambda df: df,
    ) -> list[int]:
        """Apply a change exactly once and return the affected partition values.

        ``changes()`` must return one row per changed key, written to storage or checkpointed since
        it is read repeatedly. Existing rows with these keys are replaced by ``new_rows(changes)``,
        so a key that ``new_rows`` filters out is deleted.
        """
        if pending_change := self._interrupted():
            self._publish(pending_change)
        if not self._progress.is_finished(change_id):
            self._publish(self._stage(change_id, changes(), new_rows))
        return self._progress.result(change_id)

    def _stage(
        self, change_id: str, changes: DataFrame, new_rows: Transform
    ) -> _StagedChange:
        partitioning = self.partitioning
        keys = changes.select(self.key)
        incoming_df = new_rows(changes).select(*self.schema.names)
        if partitioning.source == self.key:
            affected_df = keys
        else:
            affected_df = having_keys(self.read(), keys).union(incoming_df)
        change = _StagedChange(change_id, partitioning.values(affected_df))
        # Unchanged rows are already grouped by partition, so only incoming rows are shuffled.
        existing_df = self._current(change.touched)
        typed_keys_df = keys.select(
            F.col(self.key).cast(existing_df.schema[self.key].dataType)
        )
        unchanged_df = apply_with_bloom_filter(
            existing_df, typed_keys_df, partial(lacking_keys, keys=keys)
        )
        rows = unchanged_df.unionByName(partitioning.arrange(incoming_df))
        replace_folders(rows, self._staging, partitioning.name)
        write_json_atomic(self.spark, self._staged_change, change)
        return change

    def _publish(self, change: _StagedChange) -> None:
        def overwrite_partitions() -> list[int]:
            staged_df = self._partitions(self._staging)
            partition_col = self.partitioning.name
            writer = staged_df.write.partitionBy(partition_col).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path, "overwrite")
            # Dynamic overwrite skips partitions with no rows, so clear those explicitly.
            partition_dirs = {f"{partition_col}={value}" for value in change.touched}
            for emptied_dir in partition_dirs.difference(
                list_names(self.spark, self._staging)
            ):
                staged_df.drop(partition_col).limit(0).write.parquet(
                    join(self.path, emptied_dir), "overwrite"
                )
            return change.touched

        self._progress.once(change.id, overwrite_partitions)

    def _interrupted(self) -> _StagedChange | None:
        if not exists(self.spark, self._staged_change):
            return None
        change = _StagedChange(*read_json(self.spark, self._staged_change))
        return None if self._progress.is_finished(change.id) else change

    def _current(self, partition_values: Sequence[int] | None = None) -> DataFrame:
        rows = self._partitions(self.path, partition_values)
        if change := self._interrupted():
            unaffected_df = rows.filter(
                ~F.col(self.partitioning.name).isin(change.touched)
            )
            return unaffected_df.union(
                self._partitions(self._staging, partition_values)
            )
        return rows

    def _partitions(
        self, path: str, partition_values: Sequence[int] | None = None
    ) -> DataFrame:
        """Read ``path``. If given, ``partition_values`` prunes partitions before file listing."""
        partition_col = self.partitioning.name
        schema = StructType(
            [field for field in self.schema if field.name != partition_col]
        )
        reader = self.spark.read.schema(schema.add(partition_col, LongType()))
        if partition_values is None:
            return reader.parquet(path)
        partition_dirs = {
            f"{partition_col}={value}" for value in partition_values
        }.intersection(list_names(self.spark, path))
        paths = [join(path, partition_dir) for partition_dir in sorted(partition_dirs)]
        return reader.option("basePath", path).parquet(*paths)
