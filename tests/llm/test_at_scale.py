"""Tests that skewed groups are split and that task retries do not change results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from casebook.llm import queries
from casebook.llm.mixing import mix_documents
from casebook.llm.simhash import drop_near_duplicates
from casebook.llm.tiles import TILE_KEY, Tiling
from casebook.sources.tables import create_literal_df
from tests.helpers import assert_rows_equal
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_random_text
from tests.test_skew import fail_first_task_attempt


def test_skewed_cell_is_split_into_small_tiles_covering_each_pair_once(spark_at_scale):
    members = spark_at_scale.range(700).selectExpr(
        "id AS node", "greatest(id - 599, 0) AS cell"
    )
    tiled_df = Tiling(members, F.col("node") % 3 == 0, block_size=20).rows()
    tiles = tiled_df.groupBy(*TILE_KEY).agg(F.collect_list(F.struct("node", "block")))
    pair_counts = Counter()
    for _, left, right, tile_members in tiles.collect():
        assert len(tile_members) < 150
        for (a, block_a), (b, block_b) in combinations(sorted(tile_members), 2):
            pair_counts[a, b] += left in (block_a, block_b) and (
                block_a != block_b or left == right
            )
    expected_pairs = (
        pair for pair in combinations(range(600), 2) if pair[0] * pair[1] % 3 == 0
    )
    assert pair_counts == Counter(expected_pairs)


@pytest.mark.parametrize(
    "operator",
    [
        drop_near_duplicates,
        lambda docs: mix_documents(docs, queries.MIX),
        queries.packed_pieces,
    ],
    ids=["deduplicating", "mixing", "packing"],
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark_at_scale, operator):
    rng = Random(6)
    rows = [
        (n, generate_random_text(rng, n), None, f"source {n % 7}") for n in range(200)
    ]
    rows += [(n, "one hot text", None, "hot") for n in range(200, 300)]
    docs = create_literal_df(spark_at_scale, rows, DOCUMENTS_SCHEMA).repartition(
        3, "doc_id"
    )
    assert_rows_equal(
        fail_first_task_attempt(operator(fail_first_task_attempt(docs))), operator(docs)
    )
