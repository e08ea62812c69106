"""Scratch paths and checkpoints in shared storage, where they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _create_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="casebook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, set up for checkpoints.

    Only a session on a single machine may leave it unset, and then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = _create_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return join(get_shared_folder(spark), "casebook", f"{prefix}-{uuid.uuid4().hex}")


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a reliable checkpoint, so that every reader sees the same rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
