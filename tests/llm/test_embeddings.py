"""Tests that the pivot-based similarity join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from casebook.llm.embeddings import find_near_duplicate_vectors, place
from casebook.sources.tables import create_literal_df
from tests.helpers import assert_rows_equal
from tests.llm.corpus import brute_force_connected_components, with_conflicting_columns


def joined(spark, rows, threshold=0.98, **options):
    vectors = create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    return find_near_duplicate_vectors(
        with_conflicting_columns(vectors), threshold, ["label"], **options
    )


def test_cell_assignment_colocates_close_pairs_and_prunes_most_cells():
    points = np.random.default_rng(0).normal(size=(2000, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    home_cells, probe_mask = place(
        points, np.vstack([points[:60], points[:2]]), radius=0.3
    )
    a, b = np.nonzero(np.linalg.norm(points[:, None] - points, axis=2) <= 0.3)
    assert (home_cells[a] != home_cells[b]).sum() > 1000
    assert (
        (home_cells[a] == home_cells[b])
        | probe_mask[a, home_cells[b]]
        | probe_mask[b, home_cells[a]]
    ).all()
    assert probe_mask.mean() < 0.08


@pytest.mark.parametrize(
    ("length", "threshold", "block_size"),
    [(3, 0.995, 1024), (4, 0.98, 7), (64, 0.98, 30)],
)
def test_neighbor_counts_and_components_match_brute_force(
    spark_at_scale, length, threshold, block_size
):
    rng = np.random.default_rng(length)
    scattered = rng.normal(size=(400, length))
    clustered = scattered[0] + rng.normal(scale=0.13, size=(200, length))
    vectors = np.vstack(
        [scattered, clustered, clustered[:3].repeat(30, axis=0), 5 * scattered[:20]]
    )
    vectors, labels = rng.permutation(vectors), rng.choice([0, 0, 1], len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    components = brute_force_connected_components(
        len(vectors), lambda a, b: adjacency[a, b]
    )
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    assert_rows_equal(
        joined(spark_at_scale, rows, threshold, block_size=block_size),
        [
            (n, int(adjacency[n].sum()) - 1, root, n == root)
            for n, root in enumerate(components)
        ],
    )


def test_invalid_vectors_are_singletons_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    singletons += [
        (23, [1.0, 1.0, 0.0], 1),
        (24, [-1.0, -1.0], 1),
        (None, [1.0, -1.0], 1),
    ]
    duplicates = [(31, [1.0, 1.0], 1)] * 2 + [
        (30, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    assert_rows_equal(
        joined(spark, singletons + duplicates),
        [(n, 0, n, True) for n, *_ in singletons]
        + [(n, 3, 30, n == 30) for n, *_ in duplicates],
    )


def test_handles_no_valid_vectors_and_empty_input(spark):
    assert_rows_equal(joined(spark, [(1, None, None)]), [(1, 0, 1, True)])
    assert joined(spark, []).collect() == []
