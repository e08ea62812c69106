"""Ingest source files into raw tables.

The ``*_folder`` functions implement ingestion for an input directory. The job entry points unpack
the file archive in ``data_dir`` into a landing directory and call them on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.cleaning import DATE_FILTER_COLUMNS
from casebook.operators.duplicates import with_canonical_id
from casebook.operators.sampling import replicate_rows
from casebook.schema import ANALYSIS_COLUMNS, SOURCE_DATA_COLUMNS, EVENT_ID, ROW_ID
from casebook.sources import csv_files, json_documents
from casebook.sources.landing import (
    LOADED,
    QUARANTINED,
    LINEAGE_COLUMNS,
    LandingTable,
    parse_file_id,
)
from casebook.sources.outputs import JobOutputs, replace_folders
from casebook.sources.replay import read_archived_files, unpack_archive
from casebook.sources.scratch import pin
from casebook.sources.tables import read_table

JSON_PART_BYTES = 128 * 1024**2


def _write_ingest_report(
    landing_table: LandingTable, outputs: JobOutputs
) -> LandingTable:
    outputs.report("ingest", **landing_table.counts())
    return landing_table


def load_csv_folder(input_dir: str, outputs: JobOutputs) -> LandingTable:
    """Overwrite the raw table and its quarantine with the CSV records in ``input_dir``."""
    chunks = csv_files.read_chunks(outputs.spark, input_dir)
    return _write_ingest_report(
        csv_files.write_records(chunks, outputs.path("records")).intake, outputs
    )


def load_dump_folder(input_dir: str, outputs: JobOutputs) -> LandingTable:
    """Overwrite the raw table and its quarantine with the JSON Lines documents in ``input_dir``."""
    documents = json_documents.flatten_documents(
        json_documents.read_lines(outputs.spark, input_dir)
    )
    return _write_ingest_report(
        LandingTable.store(documents, outputs.path("records")), outputs
    )


def _hash_line(column_name: str) -> Column:
    return F.unhex(F.sha2(column_name, 256)).alias("digest")


def convert_csv_folder(
    input_dir: str, outputs: JobOutputs, part_bytes: int = JSON_PART_BYTES
) -> DataFrame:
    """Convert a directory of CSV files to JSON Lines and return each line with its source file ID.

    Small files are compacted into part files of about ``part_bytes``. Documents contain only the
    record's fields, so lineage is tracked in the ``sources`` table, which counts the copies of each
    line per source file, keyed by SHA-256 digest. Malformed records are written to ``quarantine``.
    """
    lines = pin(
        csv_files.to_json_lines(csv_files.read_chunks(outputs.spark, input_dir))
    )
    valid_df, malformed_df = (
        lines.filter(F.col("status") == s) for s in (LOADED, QUARANTINED)
    )
    n_partitions = (
        valid_df.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    ) // part_bytes + 1
    coalesced_df = valid_df.select("line").coalesce(n_partitions)
    replace_folders(coalesced_df, outputs.path("json"), file_format="text")
    lineage_df = valid_df.groupBy(_hash_line("line"), "file_name").agg(
        F.count("*").alias("copies")
    )
    tables = outputs.write_all(
        {"sources": lineage_df, "quarantine": malformed_df.drop("status")}
    )
    written_df = outputs.spark.read.text(outputs.path("json"), lineSep="\n")
    distinct_df = written_df.select("value", _hash_line("value")).dropDuplicates(
        ["digest"]
    )
    with_lineage_df = replicate_rows(distinct_df.join(tables["sources"], "digest"))
    file_id = parse_file_id(F.col("file_name")).alias("file_id")
    return with_lineage_df.select(file_id, F.col("value").alias("json_line"))


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all source CSV files into the raw table as strings and return the table.

    Fields are mapped using each file's own header. Records with too many or too few fields are
    quarantined, since padding them would hide the corruption.
    """
    outputs = JobOutputs.for_job(spark, "ingest_csv_files", output_dir)
    landing_table = load_csv_folder(unpack_archive(spark, data_dir, ".csv"), outputs)
    return landing_table.loaded.select("file_id", *SOURCE_DATA_COLUMNS)


def read_document_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the collection dumps into one table of strings and return its standard columns.

    The persisted table also has a column for every additional field found in any document.
    """
    outputs = JobOutputs.for_job(spark, "read_document_dumps", output_dir)
    landing_table = load_dump_folder(unpack_archive(spark, data_dir, ".jsonl"), outputs)
    return landing_table.loaded.select("file_id", ROW_ID, *SOURCE_DATA_COLUMNS)


def convert_csv_to_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the Latin-1 source CSV files to UTF-8 JSON Lines, one document per record.

    Returns the written lines, with three fields parsed back to verify that the text round-trips.
    """
    outputs = JobOutputs.for_job(spark, "convert_csv_to_json", output_dir)
    lines = convert_csv_folder(unpack_archive(spark, data_dir, ".csv"), outputs)
    return lines.withColumn(
        "members", F.from_json("json_line", "map<string, string>")
    ).select(
        *lines.columns,
        F.size("members").cast("bigint").alias("n_members"),
        *(F.col("members")[name].alias(name) for name in (EVENT_ID, "city", "note")),
    )


def absent_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's missing analysis columns and whether it can be cleaned or loaded."""
    files = read_archived_files(spark, data_dir, ".csv")
    return csv_files.check_headers(
        files, ANALYSIS_COLUMNS, essential=DATE_FILTER_COLUMNS
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's content, under any name, and would load twice.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    files = read_table(spark, data_dir, "incident_files").select(
        *LINEAGE_COLUMNS,
        F.octet_length("file_bytes").cast("bigint").alias("n_bytes"),
        F.sha2("file_bytes", 256).alias("digest"),
        F.struct("arrived_at", "file_id").alias("arrival"),
    )
    with_first_arrival = with_canonical_id(pin(files), "digest", "arrival", "first")
    return with_first_arrival.filter(F.col("arrival") != F.col("first")).select(
        *LINEAGE_COLUMNS, "n_bytes", F.col("first.file_id").alias("first_file_id")
    )
