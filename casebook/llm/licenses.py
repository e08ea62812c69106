"""Rule-based detection of license statements.

Texts are normalized to lowercase words, so punctuation, comment markers and line breaks are
ignored. A keyword prefilter runs a rule's regex only if the text contains one of its keywords; most
texts contain none. When detections overlap, the higher-ranked one suppresses the other: "lesser
general public license" is reported as the LGPL only, although it contains the GPL's name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from casebook.llm.license_rules import RULES, Rule
from casebook.llm.words import ALPHANUMERIC_TABLE
from casebook.llm.workers import apply_text_udf

CONTAINED = "contained"
OUTRANKED = "outranked"

_DETECTION_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "rule": pa.int32(),
        "label": pa.string(),
        "confidence": pa.float64(),
        "suppressed": pa.string(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


class _LicenseScanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords.split():
                self._gated[keyword.encode()].append(rule_index)
        self._keywords = frozenset(self._gated)

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, rule_index)`` per match, in word offsets with ``end`` exclusive."""
        candidate_rules = {
            i for word in self._keywords.intersection(words) for i in self._gated[word]
        }
        if candidate_rules:
            text = b" ".join([b"", *words, b""])
            space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
            for rule_index in candidate_rules:
                for match in self._patterns[rule_index].finditer(text):
                    yield *np.searchsorted(
                        space_offsets, match.span()
                    ).tolist(), rule_index

    def _strength(self, match: tuple[int, int, int]) -> tuple:
        start, end, rule_index = match
        return (
            self._rules[rule_index].evidence.priority,
            end - start,
            -rule_index,
            -start,
        )

    def _scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words, match_by_position, detections = (
            text.translate(ALPHANUMERIC_TABLE).split(),
            {},
            [],
        )
        for match in sorted(self._matches(words), key=self._strength, reverse=True):
            span, rule = range(*match[:2]), self._rules[match[2]]
            overlapping = {match_by_position.get(pos) for pos in span}
            suppression_reason = None
            if overlapping == {None}:
                match_by_position |= dict.fromkeys(span, match)
            else:
                suppression_reason = CONTAINED if len(overlapping) == 1 else OUTRANKED
            detections.append(
                (*match, rule.label, rule.evidence.confidence, suppression_reason)
            )
        return len(words), sorted(detections)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._scan, texts.to_pylist()), _SCAN_RESULT_TYPE)


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct, non-null labels in an array of detections."""
    return F.sort_array(F.array_distinct(F.array_compact(detections["label"])))


def with_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, all ``detections``, the unsuppressed ``licenses`` and a ``license_score``.

    Each detection has a word span from ``start`` to ``end`` (exclusive) and its rule's index, label
    and confidence. Overlaps are resolved greedily by priority, then length, then rule order. A
    detection is ``suppressed`` as ``'contained'`` if it lies within an already accepted one, or as
    ``'outranked'`` if it otherwise overlaps one. The score is the highest confidence among the
    unsuppressed detections, or 0 if there are none.

    Words are runs of ASCII letters, digits and any non-ASCII characters. Null text is treated as
    empty. Rows are processed independently, with no shuffle.
    """
    scan_result = apply_text_udf(
        docs,
        text,
        _LicenseScanner(rules),
        from_arrow_type(_SCAN_RESULT_TYPE).simpleString(),
    )
    detections = F.col("detections.detections")
    unsuppressed = F.filter(
        detections, lambda detection: detection["suppressed"].isNull()
    )
    return docs.withColumn("detections", scan_result).withColumns(
        {
            "n_words": F.col("detections.n_words"),
            "licenses": distinct_labels(unsuppressed),
            "license_score": F.coalesce(
                F.array_max(unsuppressed["confidence"]), F.lit(0.0)
            ),
            "detections": detections,
        }
    )
