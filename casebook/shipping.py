"""Distribute this package to executors so Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from casebook.sources.folders import write_bytes
from casebook.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if _PACKAGE_DIR.is_dir() and sc.applicationId not in _shipped_app_ids:
            archive_path = f"{new_scratch_path(spark, 'library')}.zip"
            write_bytes(spark, archive_path, _build_package_archive())
            sc.addPyFile(archive_path)
            _shipped_app_ids.add(sc.applicationId)
