"""Base class and shared helpers for checkpointed, file-based streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from casebook.session import default_settings, get_file_listing_settings
from casebook.sources.outputs import JobOutputs
from casebook.sources.partitioned import PartitionedTable, key_bucket_partitioning
from casebook.sources.scratch import is_local_mode
from casebook.sources.tables import SCHEMAS

# Keeps the first micro-batch after long downtime small enough to retry cheaply.
MAX_FILES_PER_BATCH = 10_000
# Keyed tables get one bucket per year for every this many shuffle partitions.
SHUFFLE_PARTITIONS_PER_BUCKET = 200

# Late data is always accepted, so state never expires and must be stored off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings that a streaming query captures at startup."""
    settings = _STATE_STORE_SETTINGS | get_file_listing_settings(spark)
    if is_local_mode(spark):
        # Each partition opens its own state store, and streams do not coalesce small partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


class StreamJob(ABC):
    """Processes new files in ``source_dir`` and maintains a result under ``output_dir``.

    Progress is checkpointed alongside the result. A job restarted with the same directories resumes
    without losing or duplicating data, even if the previous run stopped mid-batch.
    """

    def __init__(self, spark: SparkSession, source_dir: str, output_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.outputs = JobOutputs(spark, output_dir)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query in the background, for example with ``processingTime="1 minute"``."""
        writer = self.writer().option(
            "checkpointLocation", self.outputs.path("checkpoint")
        )
        with default_settings(self.spark, _stream_settings(self.spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _keyed_table(self, name: str, schema: StructType) -> PartitionedTable:
        """Return a table bucketed by event ID, so batches read and rewrite only affected buckets.

        As with streaming state, the layout is fixed by the shuffle partition count at first start.
        """
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = math.ceil(n_partitions / SHUFFLE_PARTITIONS_PER_BUCKET)
        partitioning = key_bucket_partitioning(
            self.outputs.progress.once(f"{name}-buckets", lambda: n_buckets)
        )
        return PartitionedTable(
            self.spark, self.outputs.path(name), schema, partitioning
        )

    def _store_batch(
        self, table_name: str, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Write a micro-batch to its own partition, which a retry overwrites, and read it back.

        The result uses the job's session, which has adaptive query execution, unlike the stream's.
        """
        batch_dir = f"{table_name}/batch={batch_id}"
        self.outputs.write(batch_dir, batch_df)
        return self.outputs.read(batch_dir, batch_df.schema)


def read_update_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream incident updates from Parquet files in ``source_dir`` and its subdirectories."""
    reader = spark.readStream.schema(SCHEMAS["incident_updates"])
    reader = reader.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
    return reader.parquet(source_dir, recursiveFileLookup=True)
