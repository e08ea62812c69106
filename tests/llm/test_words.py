"""Tests that WordCache returns the correct value for every word, regardless of its capacity."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from casebook.llm.words import WordCache

WORD_BATCHES_STRATEGY = st.lists(
    st.lists(st.text("abé", max_size=3).map(str.encode), max_size=30), max_size=6
)


def reversed_words(words):
    return pa.array([word[::-1] for word in words], pa.binary())


@pytest.mark.parametrize(
    "word_hash", [xxh3_64_intdigest, len], ids=["distinct", "colliding"]
)
@settings(deadline=None, database=None)
@given(batches=WORD_BATCHES_STRATEGY, max_bytes=st.sampled_from([0, 200, 10_000]))
def test_values_do_not_depend_on_capacity_or_hash_collisions(
    word_hash, batches, max_bytes
):
    cache = WordCache(reversed_words, max_bytes)
    with patch("casebook.llm.words.xxh3_64_intdigest", word_hash):
        for words in batches:
            values, indices = cache.look_up(pa.array(words, pa.binary()))
            assert values.take(indices) == reversed_words(words)


@settings(deadline=None, database=None)
@given(batches=WORD_BATCHES_STRATEGY)
def test_computes_each_word_once_when_capacity_is_sufficient(batches):
    computed = []

    def record_and_reverse(words):
        computed.extend(words)
        return reversed_words(words)

    cache = WordCache(record_and_reverse)
    for words in batches:
        cache.look_up(pa.array(words, pa.binary()))
    assert sorted(computed) == sorted({word for words in batches for word in words})
