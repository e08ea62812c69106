"""Shared utilities for ingesting files from landing directories."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.schema import SOURCE_DATA_COLUMNS, ROW_ID
from casebook.sources.outputs import replace_table

LOADED = "loaded"
QUARANTINED = "quarantined"

# Exceeding this limit indicates that data values are being parsed as column names.
MAX_COLUMNS = 10_000

LINEAGE_COLUMNS = ("file_id", "file_name")
_RESERVED_COLUMNS = (*LINEAGE_COLUMNS, ROW_ID, "status", "raw_record", "batch")


def parse_file_id(file_name: Column) -> Column:
    """Extract a file name's numeric suffix, such as 36 for ``drop_36.csv``, or null if absent."""
    return F.regexp_extract(file_name, r"_(-?[0-9]+)\.[^.]+\z", 1).try_cast("bigint")


def record_status(is_valid: Column) -> Column:
    """Build the ``status`` partition column, which marks a record as loaded or quarantined."""
    return F.when(is_valid, LOADED).otherwise(QUARANTINED).alias("status")


def merge_field_names(
    known_names: Sequence[str], discovered_names: Iterable[str]
) -> list[str]:
    """Return ``known_names`` followed by any new ``discovered_names`` in sorted order."""
    names = [*known_names, *sorted({*discovered_names} - {*known_names})]
    if len(names) > MAX_COLUMNS:
        raise ValueError(
            f"The files use more than {MAX_COLUMNS} different column names"
        )
    return names


def collect_field_names(
    df: DataFrame, names_col: Column, known_names: Sequence[str] = SOURCE_DATA_COLUMNS
) -> list[str]:
    """Return ``known_names`` followed by the other distinct names in an array column."""
    name_rows = (
        df.select(F.explode(names_col)).distinct().limit(MAX_COLUMNS + 1).collect()
    )
    return merge_field_names(known_names, (name for (name,) in name_rows))


def sanitize_column_names(names: Iterable[str]) -> list[str]:
    """Map each source field name to a unique column name.

    Spark cannot write two columns that differ only in case, so a name that collides with a known
    field, a reserved column or an earlier name gets a numeric suffix.
    """
    used_names = {"", *_RESERVED_COLUMNS, *SOURCE_DATA_COLUMNS}
    sanitized = []
    for name in names:
        candidates = (f"{name}_{n}" if n > 1 else name for n in count(1))
        available = (
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        sanitized.append(name if name in SOURCE_DATA_COLUMNS else next(available))
        used_names.add(sanitized[-1].lower())
    return sanitized


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of all files under ``paths`` into one digest."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.lower(F.hex(F.coalesce(digest, F.lit(0))))).first()[0]


@dataclass(frozen=True)
class LandingTable:
    """Ingested records, split into raw and quarantined data.

    Both are partitions of one table, so the source files are parsed once and the two are
    overwritten together.
    """

    records: DataFrame

    @classmethod
    def store(cls, records_df: DataFrame, path: str) -> LandingTable:
        """Overwrite the table at ``path`` with ``records_df``, partitioned by status."""
        return cls(replace_table(records_df, path, by="status"))

    @property
    def loaded(self) -> DataFrame:
        """The raw table of successfully parsed records."""
        return self.records.filter(F.col("status") == LOADED).drop(
            "status", "raw_record"
        )

    @property
    def quarantined(self) -> DataFrame:
        """The original text of malformed records, with their lineage columns."""
        malformed_df = self.records.filter(F.col("status") == QUARANTINED)
        return malformed_df.select(*LINEAGE_COLUMNS, "raw_record")

    def counts(self) -> dict[str, int]:
        """Count the loaded and quarantined records."""
        return {LOADED: 0, QUARANTINED: 0} | dict(
            self.records.groupBy("status").count().collect()
        )
