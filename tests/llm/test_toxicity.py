"""Tests for the toxicity model on held-out rows. The "toxic" words are synthetic nonsense words."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from casebook.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity_model,
    fit_ftrl_proximal,
    with_toxicity,
)
from casebook.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    numbered,
    generate_random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# The last two phrases (a bigram and a skip-gram) differ between labels only in word order.
MARKER_PHRASES_BY_LABEL = {
    1: ["Zorp!", "you glub", "so {} frab"],
    0: ["", "glub you", "frab {} so"],
}


def generate_labeled_examples(seed, n):
    rng = Random(seed)
    labels = [int(i % 4 == 0) for i in range(n)]
    markers = (
        rng.choice(MARKER_PHRASES_BY_LABEL[label]).format(generate_random_text(rng, 1))
        for label in labels
    )
    return [
        f"{generate_random_text(rng, rng.randint(1, 99))} {m} {generate_random_text(rng, 9)}"
        for m in markers
    ], labels


@pytest.fixture(scope="module")
def training_set(spark):
    texts, labels = generate_labeled_examples(1, 900)
    return numbered(spark, texts), create_literal_df(
        spark, enumerate(labels), LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training_set):
    return fit_toxicity_model(*training_set)


def scores(spark, model, texts):
    return collect_column_by_id(
        with_toxicity(with_conflicting_columns(numbered(spark, texts)), model),
        "toxicity",
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts, labels = generate_labeled_examples(2, 400)
    assert [int(score >= 0.7) for score in scores(spark, model, texts)] == labels
    assert 3 <= len(model.weights) < 40


def test_scores_edge_case_texts_without_truncation(spark, model):
    *edge_case_scores, toxic_suffix_score = scores(
        spark, model, [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} zorp"]
    )
    assert edge_case_scores == pytest.approx(
        [1 / (1 + math.exp(-model.bias))] * len(edge_case_scores)
    )
    assert max(edge_case_scores) < 0.7 <= toxic_suffix_score
    assert scores(spark, model, []) == []


def test_fit_ignores_partitioning_duplicates_and_invalid_labels(
    spark, training_set, model, tmp_path
):
    docs, labels = training_set
    invalid_labels = create_literal_df(
        spark, [(0, None), (1, 7), (None, 1), (5000, 1)], LABELS_SCHEMA
    )
    duplicated_docs = with_conflicting_columns(docs.union(docs)).repartition(7)
    fit_toxicity_model(duplicated_docs, labels.union(invalid_labels)).save(
        spark, str(tmp_path / "model.json")
    )
    loaded = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    assert np.array_equal(loaded.features, model.features)
    assert np.array_equal(loaded.weights, model.weights) and loaded.bias == model.bias


def test_bias_corrects_for_class_downsampling(spark):
    docs = numbered(spark, map(str, range(2000)))
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) AS toxic")
    model = fit_toxicity_model(
        docs, labels, TrainingConfig(max_rows_per_class=200, alpha=0.1)
    )
    assert scores(spark, model, ["any"]) == [pytest.approx(0.1, abs=0.01)]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([0, 0], 0.25), ([1], 2 / 3)]
)
def test_single_class_or_empty_labels_give_constant_score(spark, labels, expected):
    model = fit_toxicity_model(
        numbered(spark, "ab"),
        create_literal_df(spark, enumerate(labels), LABELS_SCHEMA),
    )
    assert scores(spark, model, ["a", None]) == pytest.approx([expected] * 2)


def test_single_ftrl_step_matches_hand_computed_weights():
    # The gradient is -0.5 times each value. L1 zeroes the first weight and is not applied to the last.
    config = TrainingConfig(epochs=1, alpha=2.0, beta=1.0, l1=0.6, l2=1.0)
    weights = fit_ftrl_proximal(
        [np.array([0, 1, 3])], np.ones(1), np.array([1, 4, 1, 1.0]), config
    )
    assert weights == pytest.approx([0, (2 - 0.6) / (3 / 2 + 1), 0, 0.5 / (1.5 / 2)])
