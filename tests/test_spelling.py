"""Tests spelling variant detection against a pure-Python reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict
from contextlib import suppress

from casebook.plans.quality import NAME_COLUMNS, spelling_variants
from tests.helpers import assert_rows_equal, run_duckdb_query


def plain_form(text):
    with suppress(UnicodeError):
        text = text.encode("latin-1").decode()
    return tuple(text.lower().split())


def get_expected_spelling_variants(texts):
    counts = Counter(texts)
    spellings_by_key = defaultdict(list)
    for text in filter(plain_form, counts):
        spellings_by_key[plain_form(text)].append(text)
    for spellings in spellings_by_key.values():
        canonical, *variants = sorted(
            spellings, key=lambda text: (-counts[text], len(text.encode()), text)
        )
        yield from (
            (text, counts[text], canonical, counts[canonical]) for text in variants
        )


def test_finds_all_spelling_variants(spark, data_dir):
    rows = run_duckdb_query(
        data_dir, f"SELECT {', '.join(NAME_COLUMNS)} FROM incidents"
    )
    expected = [
        (column, *variant)
        for column, texts in zip(NAME_COLUMNS, zip(*rows))
        for variant in get_expected_spelling_variants(filter(None, texts))
    ]
    assert_rows_equal(spelling_variants(spark, data_dir), expected)
