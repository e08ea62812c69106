"""Read source CSV files, each with its own header, treating every field as a string.

Files are read as *chunks*: sequences of complete records paired with their file's header. A file
within the size limit is one chunk and is never shuffled. Larger files are split at record
boundaries, even when quoted fields span lines, so no single task has to read a whole file. The same
grammar finds the boundaries and parses the records, so file size never affects the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.csv_text import (
    field_indices,
    file_text,
    first_record,
    split_fields,
    split_records,
)
from casebook.functions.text import string_array_literal
from casebook.schema import SOURCE_DATA_COLUMNS, ROW_ID
from casebook.session import default_settings, get_file_listing_settings
from casebook.sources.landing import (
    LandingTable,
    parse_file_id,
    collect_field_names,
    record_status,
    sanitize_column_names,
    merge_field_names,
)
from casebook.sources.large_csv import split_into_chunks

CSV_GLOB = "*.csv"
LATIN_1 = "ISO-8859-1"
MAX_WHOLE_FILE_BYTES = 16 * 1024**2


def _whole_files_to_chunks(files: DataFrame) -> DataFrame:
    return files.select(
        "file_name",
        F.lit(0).cast("bigint").alias("chunk"),
        "text",
        first_record(F.col("text")).alias("header"),
        F.lit(True).alias("holds_header"),
    )


def read_chunks(
    spark: SparkSession,
    paths: str | list[str],
    encoding: str = LATIN_1,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the ``*.csv`` files in a directory or list of paths as chunks of complete records."""

    def scan_files(whole_file: bool) -> DataFrame:
        with default_settings(spark, get_file_listing_settings(spark)):
            files = spark.read.text(
                paths, wholetext=whole_file, lineSep="\n", pathGlobFilter=CSV_GLOB
            )
        # Filters on file metadata prune the listing, so each file is opened by only one scan.
        size_filter = (
            F.col("_metadata.file_size") <= max_whole_file_bytes
        ) == whole_file
        split_offset = F.col("_metadata.file_block_start").alias("split")
        text = (file_text if whole_file else F.decode)(
            F.col("value").cast("binary"), encoding
        )
        return files.filter(size_filter).select(
            "_metadata.file_name", split_offset, text.alias("text")
        )

    chunks = _whole_files_to_chunks(scan_files(whole_file=True))
    large_file_lines = scan_files(whole_file=False)
    if not large_file_lines.isEmpty():
        chunks = chunks.unionByName(
            split_into_chunks(large_file_lines.withColumnRenamed("text", "line"))
        )
    return chunks.withColumn("header", split_fields(F.col("header")))


def _parse_records(chunks: DataFrame, field_names: Column) -> DataFrame:
    """Return one row per data record, with its ``fields`` and the ``positions`` of ``field_names``."""
    file_columns = {
        "file_id": parse_file_id(F.col("file_name")),
        "names": field_names,
        "positions": field_indices(F.col("header"), field_names),
        "width": F.size("header"),
    }
    return (
        chunks.withColumns(file_columns)
        .select(
            "*", F.posexplode(split_records(F.col("text"))).alias("index", "record")
        )
        .filter((F.col("index") > 0) | ~F.col("holds_header"))
        .withColumn("fields", split_fields(F.col("record")))
        .withColumn(
            "fields", F.when(F.size("fields") == F.col("width"), F.col("fields"))
        )
    )


def parse_csv_chunks(chunks: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse chunks into string columns for :class:`~casebook.sources.landing.LandingTable`.

    Empty fields become ``''`` and fields missing from the header become null. A record whose field
    count differs from its header's is marked as quarantined and preserved in ``raw_record``.
    ``_id`` is unique and follows record order within a file.
    """
    is_valid = F.col("fields").isNotNull()
    position_parts = [F.lpad(F.col("chunk"), 15, "0"), F.lpad(F.col("index"), 10, "0")]
    return _parse_records(chunks, string_array_literal(field_names)).select(
        "file_id",
        "file_name",
        F.concat_ws(":", "file_name", *position_parts).alias(ROW_ID),
        *(
            F.expr(f"get(fields, positions[{index}])").alias(column_name)
            for index, column_name in enumerate(sanitize_column_names(field_names))
        ),
        F.when(~is_valid, F.col("record")).alias("raw_record"),
        record_status(is_valid),
    )


class StoredRecords(NamedTuple):
    """A landing table, including its quarantine, and the original header ``names`` of its fields."""

    intake: LandingTable
    names: list[str]


def write_records(
    chunks: DataFrame, path: str, known_fields: Sequence[str] = SOURCE_DATA_COLUMNS
) -> StoredRecords:
    """Overwrite ``path`` with the records, keeping ``known_fields`` and every field in any header.

    Source files almost always share a schema, so it is inferred from a single header. The load
    detects schema drift, and the files are reread only if additional fields are found.
    """
    header = F.col("header")
    header_sample = chunks.select(header).filter(header.isNotNull()).take(1)
    field_names = merge_field_names(
        known_fields, (name for row in header_sample for name in row.header)
    )
    has_extra_fields = (
        F.size(F.array_except(header, string_array_literal(field_names))) > 0
    )
    # Flag files with extra fields by nulling the file name. Their header is emitted as a record,
    # so even a header-only file produces a flagged row.
    drift_markers = {
        "file_name": F.when(~has_extra_fields, F.col("file_name")),
        "holds_header": F.col("holds_header") & ~has_extra_fields,
    }
    landing_table = LandingTable.store(
        parse_csv_chunks(chunks.withColumns(drift_markers), field_names), path
    )
    if not landing_table.records.filter(F.col("file_name").isNull()).isEmpty():
        field_names = collect_field_names(chunks, header, known_fields)
        landing_table = LandingTable.store(parse_csv_chunks(chunks, field_names), path)
    return StoredRecords(landing_table, field_names)


def to_json_lines(chunks: DataFrame) -> DataFrame:
    """Convert valid records to JSON objects keyed by header name, leaving malformed ones as is."""
    is_valid = F.col("fields").isNotNull()
    values = F.transform("positions", lambda position: F.get("fields", position))
    json_record = F.to_json(F.map_from_arrays("names", values))
    line = F.when(is_valid, json_record).otherwise(F.col("record"))
    records = _parse_records(chunks, F.array_distinct("header"))
    return records.select(line.alias("line"), record_status(is_valid), "file_name")


def check_headers(
    files: DataFrame,
    expected: Sequence[str],
    essential: Sequence[str],
    encoding: str = LATIN_1,
) -> DataFrame:
    """Validate the header in each row's ``file_bytes`` against the expected column names."""
    header_record = first_record(file_text(F.col("file_bytes"), encoding)).alias(
        "record"
    )
    header = F.coalesce(split_fields(F.col("record")), F.array()).alias("header")
    missing = F.array_except(string_array_literal(expected), "header")
    return (
        files.select("file_id", header_record)
        .select("file_id", header)
        .select(
            "file_id",
            (len(expected) - F.size(missing)).cast("bigint").alias("n_present"),
            missing.alias("absent_columns"),
            F.sort_array(
                F.array_except("header", string_array_literal(expected))
            ).alias("extra_columns"),
            (~F.arrays_overlap(missing, string_array_literal(essential))).alias(
                "can_clean"
            ),
            (F.size(missing) == 0).alias("can_load"),
        )
    )
