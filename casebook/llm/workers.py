"""Helpers for running NumPy and Arrow code on executors, in text batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.text import column
from casebook.shipping import ship_package

BATCH_BYTES = 2 * 1024**2

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    ship_package(spark)


def text_bytes(column_name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(column(column_name).cast("string"), F.lit("")).cast("binary")


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield batches of whole texts, each at most ``BATCH_BYTES`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // BATCH_BYTES
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    ):
        yield texts[start:end]


def apply_text_udf(
    docs: DataFrame,
    text_column: str,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to the :func:`text_bytes` of a column of ``docs``."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in iter_text_batches(texts)])

    prepare_workers(docs.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it in every filter that uses it.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        text_bytes(text_column)
    )
