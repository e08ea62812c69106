"""Deterministic train/test splits, folds and class balancing.

Every assignment uses a seeded hash of a key, so it is stable across retries and repartitioning,
and rows with the same key always stay together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.draws import deterministic_uniform
from casebook.schema import EVENT_ID, ROW_ID, SEED

TRAIN = "train"
TEST = "test"

_DRAW_STEPS = 1024


def incident_key(event_id: str = EVENT_ID) -> Column:
    """Return the key that groups an incident's records: the event ID, or the row ID if it is null."""
    return F.coalesce(event_id, ROW_ID)


def split_label(key: Column, train_fraction: float = 0.8, seed: int = SEED) -> Column:
    """Return ``'train'`` for about ``train_fraction`` of the keys and ``'test'`` for the rest."""
    return F.when(
        deterministic_uniform(key, seed, "split") < train_fraction, TRAIN
    ).otherwise(TEST)


def assign_fold(key: Column, n_folds: int, seed: int = SEED) -> Column:
    """Assign a fold from 0 to ``n_folds - 1``, with about the same number of keys in each."""
    return F.floor(deterministic_uniform(key, seed, "fold") * n_folds)


def with_oversampling(
    df: DataFrame, label: str, row_id: str, seed: int = SEED
) -> DataFrame:
    """Keep the rows labelled 0 or 1 and add ``weight`` and ``copies`` to balance the classes.

    ``weight`` is the majority class size divided by the size of the row's class, and ``copies`` is
    the weight rounded down or up. Rows in the lowest hash buckets are rounded up, and only as many
    as the class needs, so the totals agree closely even for small classes. The cutoff comes from
    exact counts per bucket, so it does not depend on how the rows are partitioned.
    """
    labelled = df.filter(F.col(label).isin(0, 1))
    bucket = F.floor(
        deterministic_uniform(F.col(row_id), seed, "oversample") * _DRAW_STEPS
    )
    counts = np.zeros((2, _DRAW_STEPS), np.int64)
    for label_value, bucket_id, n in labelled.groupBy(label, bucket).count().collect():
        counts[int(label_value), bucket_id] = n
    minority_label, (n_minority, n_majority) = counts.sum(axis=1).argmin(), sorted(
        counts.sum(axis=1).tolist()
    )
    weight = F.lit(1.0)
    copies = F.lit(1).cast("bigint")
    if n_minority:
        base_copies, remainder = divmod(n_majority, n_minority)
        cutoff = np.abs(
            np.append(0, counts[minority_label].cumsum()) - remainder
        ).argmin()
        is_minority = F.col(label) == int(minority_label)
        weight = F.when(is_minority, n_majority / n_minority).otherwise(weight)
        copies = F.when(
            is_minority, (bucket < int(cutoff)).cast("bigint") + base_copies
        ).otherwise(copies)
    return labelled.withColumns({"weight": weight, "copies": copies})


def replicate_rows(
    df: DataFrame, copies_col: str = "copies", chunk_size: int = 1000
) -> DataFrame:
    """Repeat each row the number of times given in ``copies_col``.

    Rows that need more than ``chunk_size`` copies are split into chunks and repartitioned, so a
    very rare class is not exploded by the few tasks that happen to hold it.
    """
    n = F.col(copies_col)
    chunks = (
        df.filter(n > chunk_size)
        .withColumn("_done", F.explode(F.sequence(F.lit(0), n - 1, F.lit(chunk_size))))
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .withColumn(copies_col, F.least(n - F.col("_done"), F.lit(chunk_size)))
        .drop("_done")
    )
    all_chunks = df.filter(n.between(1, chunk_size)).unionByName(chunks)
    return all_chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), n))).drop(
        "_copy", copies_col
    )
