"""SparkSession setup and recommended configuration for the jobs.

The library works in any session with adaptive query execution enabled; these settings only tune it.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each column expression slows down planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SETTINGS_LOCK = Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set, else on the submit master."""
    builder = SparkSession.builder.appName("casebook").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


def release_unused(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection so Spark frees finished queries' broadcasts."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing to one task per core.

    By default, Spark launches a task per file just to get its size.
    """
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
