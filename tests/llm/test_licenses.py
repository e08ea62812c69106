"""Tests for license detection against hand-labelled notices and a brute-force rule scan."""

from __future__ import annotations

import re

import pytest
from hypothesis import Phase, given, settings, strategies

from casebook.llm.license_rules import HINT, NAME, RULES, Rule
from casebook.llm.licenses import with_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    ascii_lower,
    numbered,
    with_conflicting_columns,
)

# These notices are synthetic test data and do not describe this library's own license.
LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": ["mit"],
    "/* mit\n * LICENSE */": ["mit"],
    "admit license plates, mit licenses, mit\u00a0license": [],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU General Public License, version 3": ["gpl-3.0"],
    "GNU General Public License version 2 or (at your option) any later version": [
        "gpl-2.0-or-later"
    ],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "SPDX-License-Identifier: LGPL-2.1-or-later OR BSD-3-Clause": [
        "bsd-3-clause",
        "lgpl-2.1-or-later",
    ],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc",
    ],
    "This is not released under the MIT License but under the ISC licence": ["isc"],
    "The painter took artistic license and sent a cc by mail": [],
    "Tous droits réservés": ["all-rights-reserved"],
}


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_assigns_most_specific_license_label(spark):
    scanned = with_licenses(numbered(spark, LICENSE_NOTICE_CASES))
    assert (
        dict(zip(LICENSE_NOTICE_CASES, collect_column_by_id(scanned, "licenses")))
        == LICENSE_NOTICE_CASES
    )
    assert [
        0 < score <= 1 for score in collect_column_by_id(scanned, "license_score")
    ] == [bool(labels) for labels in LICENSE_NOTICE_CASES.values()]


def test_prefilter_keeps_all_matches_including_at_end_of_long_text(spark):
    texts = [*LICENSE_NOTICE_CASES, "word " * 30_000 + " ".join(LICENSE_NOTICE_CASES)]
    for text, detections in zip(
        texts, collect_column_by_id(with_licenses(numbered(spark, texts)), "detections")
    ):
        normalized = f" {' '.join(tokenize_words(text))} "
        expected = [
            (
                normalized.count(" ", 0, match.start()),
                normalized.count(" ", 0, match.end()),
                rule_index,
            )
            for rule_index, rule in enumerate(RULES)
            for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
        ]
        assert [detection[:3] for detection in detections] == sorted(expected)


@pytest.mark.slow
def test_every_rule_match_contains_a_rule_keyword():
    assert len(RULES) > 200
    for rule in RULES:
        without_lookarounds = re.sub(r"\(\?<?[=!][^()]*\)", "", rule.pattern)

        @settings(
            max_examples=12, database=None, deadline=None, phases=[Phase.generate]
        )
        @given(strategies.from_regex(without_lookarounds, fullmatch=True))
        def assert_contains_keyword(keywords, text):
            assert keywords & set(text.split(" "))

        assert_contains_keyword(set(rule.keywords.split()))


def test_resolves_overlaps_by_priority_then_length_then_order(spark):
    rules = [
        Rule("weak but long", "a", "a b c d", HINT),
        Rule("short", "c", "c", NAME),
        Rule("first", "c", "b c", NAME),
        Rule("second", "c", "c d", NAME),
        Rule("apart", "e", "e", HINT),
    ]
    (row,) = with_licenses(numbered(spark, ["a b c d e"]), rules).collect()
    assert {detection.label: detection.suppressed for detection in row.detections} == {
        "weak but long": "outranked",
        "short": "contained",
        "first": None,
        "second": "outranked",
        "apart": None,
    }
    assert (row.licenses, row.license_score) == (["apart", "first"], NAME.confidence)


def test_handles_edge_case_texts_duplicates_column_conflicts_and_empty_input(spark):
    docs = with_conflicting_columns(numbered(spark, EDGE_CASE_TEXTS))
    scanned = with_licenses(docs.union(docs)).select(
        "doc_id", "n_words", "licenses", "`a.b`"
    )
    expected = [
        (n, len(tokenize_words(text)), [], "mine")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert sorted(scanned.collect()) == sorted(expected * 2)
    assert with_licenses(numbered(spark, [])).collect() == []
