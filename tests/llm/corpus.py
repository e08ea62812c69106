"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources.tables import create_literal_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one TWO",
    "ÀB İ ẞ \u00a0 a\u2028b \x1c\x85 e\u0301 \U0001f600 \x00 ΟΔΟΣ",
    "12 34 !? ...",
    "same same same same same same same",
    "x" * 70_000,
    " ".join(f"w{n % 5003}" for n in range(400_000)),
)

# Names of the operators' intermediate and output columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "row_key",
    "document",
    "size",
    "queue",
    "item",
    "node",
    "key",
    "group",
    "digest",
    "match",
    "score",
    "features",
    "fingerprint",
    "toxicity",
    "language",
    "detections",
    "n_words",
    "mix_position",
    "positions",
    "col",
    "rank",
    "serial",
    "shard",
    "_salt",
    "_0",
    "a.b",
    "c`d",
)


def generate_random_text(
    rng: Random, n_words: int, syllables: Sequence[str] = "ba di ko lu me".split()
) -> str:
    """Generate a text of random words with one to five syllables each."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )
    return " ".join(words)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with a sequential ``doc_id`` starting at 0."""
    return create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_column_by_id(df: DataFrame, column_name: str) -> list:
    """Collect a column's values, sorted by the DataFrame's first column."""
    return [
        row[column_name]
        for row in sorted(df.select(df.columns[0], column_name).collect())
    ]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))


def brute_force_connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label nodes 0 to ``n_nodes - 1`` with their component's smallest id, checking all pairs."""
    labels = list(range(n_nodes))
    for a, b in combinations(range(n_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
