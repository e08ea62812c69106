"""Bloom filter pre-filtering, which keeps rows out of a shuffle when few of them can match.

The filter is capped at the broadcast limit. Its false positive rate grows with the number of
keys, but it never produces false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import column
from casebook.operators.joins import broadcast_limit

_BYTES_PER_WORD = 24
_MAX_WORDS = 4_000_000
_BITS_PER_KEY = 3


def apply_with_bloom_filter(
    df: DataFrame, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the rows whose key may be in ``keys``, and pass the rest through.

    Rows with equal keys take the same branch. ``transform`` must leave non-matching rows unchanged,
    except for adding null columns. ``df`` is read twice, and its key types must match ``keys``.
    """
    n_words = min(broadcast_limit(df.sparkSession) // _BYTES_PER_WORD, _MAX_WORDS)
    if n_words <= 0:
        return transform(df)
    key_hash = F.xxhash64(*map(column, keys.columns))
    bit_positions = (
        F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos.cast("int"))
        for pos in bit_positions
    )
    word_index = F.pmod(key_hash, F.lit(n_words))
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    candidates, unmatched = (
        df.join(bloom_filter, might_contain, how) for how in ("left_semi", "left_anti")
    )
    return transform(candidates).unionByName(unmatched, allowMissingColumns=True)
