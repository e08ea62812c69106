"""Helpers for small control files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from posixpath import basename, dirname, join, split
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an Arrow file system URI for use in Python tasks."""
    return quote(re.sub(r"\As3[an]:", "s3:", qualify_path(spark, path)), safe=":/@")


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create or overwrite a small JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a JSON file; raise ``FileExistsError`` if the path already exists."""
    temp_path = join(dirname(path), f".{basename(path)}.{uuid.uuid4().hex}")
    write_json(spark, temp_path, value)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as safe to overwrite; raise if it contains files not written by casebook.

    The ownership marker is stored next to the directory, so it survives overwrites and crashes.
    """
    parent, name = split(path.rstrip("/"))
    marker_path = join(parent, ".casebook", name)
    if not exists(spark, marker_path):
        if list_names(spark, path):
            raise FileExistsError(
                f"{path} was not written by casebook, so it is not replaced"
            )
        make_folder(spark, marker_path)


class ChangedInputError(ValueError):
    """Raised when an output directory holds results computed from a different input."""


class ProgressTracker:
    """Persist completed steps so an interrupted job can resume."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def finished(self) -> set[str]:
        """Return the names of all completed steps."""
        names = list_names(self.spark, self.folder)
        return {name.removesuffix(".json") for name in names if name.endswith(".json")}

    def is_finished(self, step: str) -> bool:
        """Return whether a step is recorded as complete."""
        return exists(self.spark, self._record(step))

    def result(self, step: str) -> Any:
        """Return the stored result of a completed step."""
        return read_json(self.spark, self._record(step))

    def once(self, step: str, func: Callable[[], Any]) -> Any:
        """Run ``func`` unless the step is complete, and return its JSON-serializable result.

        An interrupted step is rerun from the start, so ``func`` must overwrite its own output.
        """
        if self.is_finished(step):
            return self.result(step)
        result = func()
        write_json_atomic(self.spark, self._record(step), result)
        return result

    def bind_to(self, input_fingerprint: str) -> None:
        """Record the input fingerprint; raise if it differs from that of an earlier run."""
        if self.once("input", lambda: input_fingerprint) != input_fingerprint:
            raise ChangedInputError(
                f"The input has changed since {dirname(self.folder)} was started; use a new folder"
            )

    def _record(self, step: str) -> str:
        return join(self.folder, f"{step}.json")
