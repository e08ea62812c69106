"""Tests for SimHash fingerprints and grouping against a brute-force, pure-Python reference."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from casebook.llm import simhash
from casebook.sources.tables import create_literal_df
from tests.helpers import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    numbered,
    generate_random_text,
    brute_force_connected_components,
    spaced_words,
)


def signed(number):
    return number - (number >> 63 << 64)


def fingerprint(text):
    words = spaced_words(text)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(xxh64_intdigest(shingle.encode(), 42) for shingle in shingles)
    bit_counts = (
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(shingles))


def groups(fingerprints, max_distance=3):
    def is_near_duplicate(a, b):
        return (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance

    return brute_force_connected_components(len(fingerprints), is_near_duplicate)


@pytest.mark.parametrize("max_distance", range(8))
def test_fingerprints_within_max_distance_share_a_cell(max_distance):
    for changed_bytes in combinations(range(8), max_distance):
        assert any(
            not {*changed_bytes} & {*cell}
            for cell in simhash.cell_positions(max_distance)
        )


def test_rejects_max_distance_too_large_to_guarantee_shared_byte():
    with pytest.raises(ValueError, match="0 to 7"):
        simhash.cell_positions(8)


@pytest.mark.parametrize(("max_distance", "block_size"), [(3, 768), (3, 9), (6, 40)])
def test_groups_chains_dense_clusters_and_exact_duplicates(
    spark_at_scale, max_distance, block_size
):
    rng = Random(block_size)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(400):
        fingerprints.append(
            flip_bits(rng.choice(fingerprints), rng.randint(-1, 1) + max_distance)
        )
    for _ in range(40):
        fingerprints.append(flip_bits(fingerprints[-1], max_distance))
    fingerprints += [
        flip_bits(fingerprints[7], 5, range(0, 64, 3)) for _ in range(150)
    ] + [fingerprints[9]] * 300
    rng.shuffle(fingerprints)
    rows = enumerate(map(signed, fingerprints))
    df = create_literal_df(spark_at_scale, rows, "id bigint, fingerprint bigint")
    grouped = simhash.group_fingerprints(df, max_distance, block_size)
    assert collect_column_by_id(grouped, "leader") == groups(fingerprints, max_distance)


def test_handles_edge_case_texts_near_duplicates_and_column_conflicts(spark):
    rng = Random(3)
    originals = [
        generate_random_text(rng, n_words) for n_words in (3, 4, 6, 50, 900, 2000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *(f"{text.upper()} extra" for text in originals),
    ]
    fingerprints = [fingerprint(text) for text in texts]
    grouped = simhash.find_near_duplicate_groups(
        corpus.with_conflicting_columns(numbered(spark, texts))
    )
    assert_rows_equal(
        grouped, zip(range(len(texts)), map(signed, fingerprints), groups(fingerprints))
    )
    assert groups(fingerprints)[:3] == [0, 0, 0] and groups(fingerprints)[
        -1
    ] == texts.index(originals[-1])


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    expected = [
        (3, "a b c", None, "s"),
        (3, "d e f", "en", None),
        (None, "g", None, None),
    ]
    expected += [(-(2**63), None, None, None)]
    duplicates = [
        *expected,
        (None, "A B C", "en", "s"),
        (2**63 - 1, "d  e f", "en", "s"),
        (0, "", "", ""),
    ]
    docs = corpus.with_conflicting_columns(
        create_literal_df(spark, duplicates + expected, corpus.DOCUMENTS_SCHEMA)
    )
    result = simhash.drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_rows_equal((row[:4] for row in result.collect()), expected)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(numbered(spark, [])).collect() == []
