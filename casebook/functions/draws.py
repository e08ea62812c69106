"""Deterministic pseudo-random numbers derived from a hash of the row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def deterministic_uniform(key: Column, seed: int, salt: str) -> Column:
    """Hash a key to a uniform value in [0, 1), stable across runs, partitionings and task retries.

    Different salts give independent values, so folds sampled from a training set stay balanced.
    """
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), key), 64 - _MANTISSA_BITS
    )
    return bits / float(2**_MANTISSA_BITS)
