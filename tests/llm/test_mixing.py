"""Tests that fair queueing meets each source's target and interleaves the sources evenly."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from casebook.functions.draws import deterministic_uniform
from casebook.llm.mixing import MixConfig, mix_documents, plan_mix
from casebook.sources.tables import create_literal_df
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    spaced_words,
    with_conflicting_columns,
)

MIX = MixConfig((5, 2, 1), budget_share=1.5, max_epochs=2)


def documents(spark, sources_and_sizes):
    rows = [
        (n, "w " * size, None, source)
        for n, (source, size) in enumerate(sources_and_sizes)
    ]
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA)


def test_unused_budget_of_small_sources_is_redistributed_iteratively(spark):
    # Weights: B 5, a 2, é 1 and null 5. Of the 1,500-word budget, B is capped at 100. That raises
    # null's share to 875, capped at 800, and a and é split the remaining 600 in a 2:1 ratio.
    sizes = {"B": 50, "a": 250, "é": 300, None: 400}
    docs = documents(
        spark, [(source, 10) for source, n in sizes.items() for _ in range(n // 10)]
    )
    plan = plan_mix(docs, MIX).groupBy("source", "source_size", "target")
    assert_rows_equal(
        plan.agg(F.sum("taken"), F.min("copies"), F.max("copies")),
        [
            ("B", 50, 100.0, 100, 2, 2),
            ("a", 250, 400.0, 400, 1, 2),
            ("é", 300, 200.0, 200, 0, 1),
            (None, 400, 800.0, 800, 2, 2),
        ],
    )


def test_mix_matches_reference_fair_queueing_regardless_of_partitioning(spark_at_scale):
    rng = Random(4)
    weights = {"hot": 3, "b": 2, "c": 1}
    doc_specs = [
        (rng.choice(["hot", *weights]), rng.randint(1, 60)) for _ in range(600)
    ]
    docs = documents(spark_at_scale, doc_specs)
    config = MixConfig(weights, budget_share=1.2, max_epochs=3)
    shuffled = docs.orderBy(
        deterministic_uniform(F.col("doc_id"), config.seed, "mix")
    ).collect()
    budget = 1.2 * sum(size for _, size in doc_specs)
    schedule = []
    words_taken = dict.fromkeys(weights, 0)
    for doc in shuffled * config.max_epochs:
        if words_taken[doc.source] < (target := budget / 6 * weights[doc.source]):
            words_taken[doc.source] += doc_specs[doc.doc_id][1]
            schedule.append((words_taken[doc.source] / target, doc.source, doc.doc_id))
    expected, position = [], 0
    for *_, doc_id in sorted(schedule):
        if position + doc_specs[doc_id][1] > budget:
            break
        expected.append((doc_id, position))
        position += doc_specs[doc_id][1]
    for input_df in (docs, docs.repartition(5, "source")):
        assert_rows_equal(
            mix_documents(input_df, config).select("doc_id", "mix_position"), expected
        )


def test_handles_edge_case_texts_null_ids_duplicates_and_column_conflicts(spark):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "a b", None, "s")] * 3 + [
        (3, "c", "en", "s"),
        (99, " ", "en", "wordless"),
    ]
    docs = with_conflicting_columns(create_literal_df(spark, rows, DOCUMENTS_SCHEMA))
    take_all_config = MixConfig((1,), budget_share=9, max_epochs=2)
    sizes = [len(spaced_words(row[1])) for row in rows]
    assert_rows_equal(
        plan_mix(docs, take_all_config).select("doc_id", "size", "taken"),
        [(row[0], size, 2 * size) for row, size in zip(rows, sizes)],
    )
    mixed = mix_documents(docs, take_all_config, position=None)
    assert mixed.dtypes == docs.dtypes
    assert_rows_equal(
        (row[:4] for row in mixed.collect()), [r for r, n in zip(rows, sizes) if n] * 2
    )


def test_samples_nothing_from_unlisted_sources_or_empty_input(spark):
    plan = plan_mix(documents(spark, [("a", 5), ("b", 5)]), MixConfig({"a": 1}))
    assert_rows_equal(
        plan.select("source", "target", "taken"), [("a", 5.0, 5), ("b", 0.0, 0)]
    )
    assert plan_mix(documents(spark, []), MIX).collect() == []


@pytest.mark.parametrize("settings", [[()], [(1, -1)], [(1,), -1], [(1,), 1, 0]])
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError, match="A mix needs"):
        MixConfig(*settings)
