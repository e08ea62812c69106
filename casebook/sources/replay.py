"""Replay archived files into a landing directory to backfill through the normal ingest path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources.folders import to_arrow_uri, make_folder
from casebook.sources.scratch import new_scratch_path
from casebook.sources.tables import read_table


def read_archived_files(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    """Read the rows of the file archive whose file name ends in ``suffix``."""
    return read_table(spark, data_dir, "incident_files").filter(
        F.col("file_name").endswith(suffix)
    )


def unpack_files(files: DataFrame, folder: str) -> str:
    """Write each archived file to ``folder`` from the executors and return ``folder``.

    Source file names may not be unique, so each file is named ``drop_<file_id>`` plus its
    extension. Files appear only once complete, so task retries and streaming readers are safe.
    """
    make_folder(files.sparkSession, folder)
    uri = to_arrow_uri(files.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["file_bytes"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    extension = F.regexp_extract("file_name", r"\.[A-Za-z0-9]+\z", 0)
    name = F.concat(F.lit("drop_"), F.col("file_id").cast("string"), extension).alias(
        "name"
    )
    written_df = files.select(name, "file_bytes").mapInArrow(write_files, "name string")
    written_df.write.format("noop").mode("append").save()
    return folder


def unpack_archive(spark: SparkSession, data_dir: str, suffix: str) -> str:
    """Unpack the archived files whose name ends in ``suffix`` into a new shared directory."""
    return unpack_files(
        read_archived_files(spark, data_dir, suffix), new_scratch_path(spark, "landing")
    )


def _to_epoch_seconds(arrived_at: str) -> Column:
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), arrived_at)


def arrival_cuts(table: DataFrame, arrived_at: str, n_parts: int) -> list[int]:
    """Return arrival-time boundaries, in epoch seconds, for ``n_parts`` roughly equal parts."""
    quantiles = [i / n_parts for i in range(1, n_parts + 1)]
    boundaries = table.agg(
        F.percentile_approx(_to_epoch_seconds(arrived_at), quantiles)
    ).first()[0]
    return (boundaries or [])[:-1]


def split_by_arrival_time(
    table: DataFrame, arrived_at: str, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split a table into disjoint parts before, between and after the ``boundaries``."""
    part_index = sum(
        (
            (_to_epoch_seconds(arrived_at) > boundary).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
    return [table.filter(part_index == i) for i in range(len(boundaries) + 1)]
