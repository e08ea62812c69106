"""Streaming ingestion of CSV files from the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from casebook.schema import SOURCE_DATA_COLUMNS, EVENT_ID, ROW_ID
from casebook.sources.csv_files import CSV_GLOB, read_chunks, write_records
from casebook.sources.folders import escape_glob
from casebook.sources.landing import (
    LOADED,
    QUARANTINED,
    LandingTable,
    sanitize_column_names,
)
from casebook.sources.tables import build_string_schema
from casebook.streaming.job import MAX_FILES_PER_BATCH, StreamJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class CsvIngestJob(StreamJob):
    """Appends the records of each new CSV file to the raw table or the quarantine, exactly once.

    The stream only assigns files to micro-batches. The batch reader then reads those files because,
    unlike the streaming source, it can split a very large file across tasks.
    """

    def writer(self) -> DataStreamWriter:
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        reader = reader.options(
            pathGlobFilter=CSV_GLOB, maxFilesPerTrigger=MAX_FILES_PER_BATCH
        )
        return (
            reader.load(self.source_dir)
            .select("path")
            .writeStream.foreachBatch(self._load)
        )

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        def write_batch() -> list[str]:
            paths = [escape_glob(path) for (path,) in files_df.collect()]
            batch_dir = self.outputs.path(f"records/batch={batch_id}")
            known_names = self._names_after(batch_id - 1)
            return write_records(
                read_chunks(self.spark, paths), batch_dir, known_names
            ).names

        self.outputs.progress.once(f"batch-{batch_id}", write_batch)

    def _names_after(self, batch_id: int) -> list[str]:
        """Return the raw table's field names as of ``batch_id``. Later batches only append."""
        if batch_id < 0:
            return list(SOURCE_DATA_COLUMNS)
        return self.outputs.progress.result(f"batch-{batch_id}")

    def intake(self) -> LandingTable:
        """Return the raw and quarantined records, with every field seen in any header so far."""
        n_batches = sum(
            step.startswith("batch-") for step in self.outputs.progress.finished()
        )
        fields = sanitize_column_names(self._names_after(n_batches - 1))
        string_schema = build_string_schema(
            ["file_name", ROW_ID, *fields, "raw_record", "status"]
        )
        return LandingTable(
            self.outputs.read("records", f"file_id bigint, {string_schema}").drop(
                "batch"
            )
        )

    def result(self) -> DataFrame:
        """Count loaded records, quarantined records and distinct event IDs per non-empty file."""
        return (
            self.intake()
            .records.groupBy("file_id", "file_name")
            .agg(
                F.count_if(F.col("status") == LOADED).alias("n_loaded"),
                F.count_if(F.col("status") == QUARANTINED).alias("n_quarantined"),
                F.count_distinct(F.nullif(EVENT_ID, F.lit(""))).alias("n_eventids"),
            )
        )
