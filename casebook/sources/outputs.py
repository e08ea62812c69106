"""Read and write job output tables and metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from posixpath import join
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casebook.concurrency import run_concurrently
from casebook.sources.folders import (
    ProgressTracker,
    claim_output_path,
    make_folder,
    write_json,
)
from casebook.sources.scratch import new_scratch_path
from casebook.sources.tables import create_literal_df

log = logging.getLogger(__name__)


def replace_folders(
    df: DataFrame, path: str, *by: str, file_format: str = "parquet"
) -> None:
    """Overwrite the output at ``path`` with ``df``, partitioned by the ``by`` columns."""
    claim_output_path(df.sparkSession, path)
    writer = df.write.format(file_format).option("partitionOverwriteMode", "static")
    writer.mode("overwrite").partitionBy(*by).save(path)


def replace_table(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    replace_folders(df, path, *([by] if by else []))
    return df.sparkSession.read.schema(df.schema).parquet(path)


class JobOutputs:
    """A job's output directory, containing named Parquet tables, JSON reports and progress."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.progress = ProgressTracker(spark, self.path("progress"))

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> JobOutputs:
        """Create outputs under ``output_dir``, defaulting to a new path in shared storage."""
        outputs = cls(spark, output_dir or new_scratch_path(spark, job_name))
        log.info("%s writes to %s", job_name, outputs.root)
        return outputs

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return join(self.root, name)

    def section(self, name: str) -> JobOutputs:
        """Return a ``JobOutputs`` for a subdirectory of related outputs."""
        return JobOutputs(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. If ``schema`` is given, a missing table is read as empty."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        make_folder(self.spark, self.path(name))
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Overwrite a table, optionally partitioned by the ``by`` column, and read it back."""
        return replace_table(df, self.path(name), by)

    def write_rows(self, name: str, rows: Iterable[Sequence], schema: str) -> DataFrame:
        """Overwrite a table with a few local rows, using a single file to preserve their order."""
        return self.write(name, create_literal_df(self.spark, rows, schema).coalesce(1))

    def write_once(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`write`, but skip the write if an earlier run already completed it."""
        self.progress.once(name, partial(replace_folders, df, self.path(name)))
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def report(self, name: str, **metrics: Any) -> None:
        """Log metrics and write them to ``<name>.json``."""
        log.info("%s: %s", self.path(name), metrics)
        write_json(self.spark, self.path(f"{name}.json"), metrics)
