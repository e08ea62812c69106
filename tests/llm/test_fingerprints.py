"""Tests for MinHash estimates against the exact Jaccard similarity of word shingles."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.llm.fingerprints import MinHash, fingerprint_to_hex, with_fingerprint
from casebook.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    numbered,
    generate_random_text,
    spaced_words,
    with_conflicting_columns,
)


def jaccard_similarity(*texts):
    a, b = (
        set(zip(*(words[n:] for n in range(5)))) for words in map(spaced_words, texts)
    )
    return len(a & b) / len(a | b)


def estimates(spark, pairs, minhash):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    df = create_literal_df(spark, indexed_pairs, "n long, a string, b string")
    for name in "ab":
        df = with_fingerprint(df, minhash, text=name, name=name)
    return np.array(
        collect_column_by_id(
            df.withColumn("r", minhash.resemblance(F.col("a"), F.col("b"))), "r"
        )
    )


@pytest.mark.parametrize(("n_words", "bits"), [(14, 4), (80, 1), (3000, 4), (3000, 32)])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, n_words, bits):
    rng, pairs = Random(n_words), []
    for _ in range(150):
        n_shared = rng.randint(n_words * 2 // 3, n_words - 1)
        prefix = generate_random_text(rng, n_shared)
        pairs.append(
            [f"{prefix} {generate_random_text(rng, n_words - n_shared)}" for _ in "ab"]
        )
    errors = estimates(spark, pairs, MinHash(bits=bits)) - [
        jaccard_similarity(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"left {n}", f"right {n}") for n in range(300)]
    assert 0 <= estimates(spark, pairs, MinHash()).min()
    assert estimates(spark, pairs, MinHash()).max() < 0.1


def test_handles_edge_case_texts_duplicates_column_conflicts_and_empty_input(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\ntwo",
        EDGE_CASE_TEXTS[-1] + " " + generate_random_text(Random(0), 2000),
    ]
    docs = with_fingerprint(with_conflicting_columns(numbered(spark, texts)))
    fingerprints = collect_column_by_id(
        docs.withColumn("hex", fingerprint_to_hex(F.col("fingerprint"))), "hex"
    )
    originals = fingerprints[: len(EDGE_CASE_TEXTS)]
    duplicates = fingerprints[len(EDGE_CASE_TEXTS) : -2]
    assert originals == duplicates and {
        len(hex_digest) for hex_digest in fingerprints
    } == {256}
    assert len(set(originals[:3])) == 1 and len(set(originals)) == len(originals) - 2
    assert fingerprints[-2] == originals[4] and fingerprints[-1] not in originals
    assert with_fingerprint(numbered(spark, [])).collect() == []


def test_rejects_fingerprint_size_not_multiple_of_64_bits():
    with pytest.raises(ValueError, match="64-bit"):
        MinHash(n_bins=100, bits=1)
