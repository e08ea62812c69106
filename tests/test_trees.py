"""Tests that trees are independent of task layout and match Spark ML when sampling is off."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import functions as F

from casebook.models import ensemble, recipes
from casebook.models.binning import MAX_BINS, bin_edges, cached_blocks
from casebook.models.training import Model, fit
from tests.helpers import assert_rows_equal

FEATURE_NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    column_exprs = [
        "id",
        "id AS a",
        "1 + pmod(hash(id, 1), 7) AS b",
        "1 + pmod(hash(id, 2), 90) AS c",
    ]
    return (
        spark.range(3000, numPartitions=2)
        .selectExpr(*column_exprs)
        .selectExpr(
            "*",
            "int(b * 10 + c + pmod(hash(id, 3), 60) > 90) AS success",
            "b + c div 30 + a div 1000 + pmod(hash(id, 4), 3) AS targtype1_txt",
        )
    )


def fitted(recipe, rows, **settings):
    return fit(replace(recipe.tuned(**settings), predictors=FEATURE_NAMES), rows)


def scores(model, rows):
    return model.predict(rows).select("id", "predicted")


def fit_spark_ml_reference(estimator, rows, label_col):
    train_df = rows.select(
        "id", array_to_vector(F.array(*FEATURE_NAMES)).alias("features"), label_col
    )
    model = estimator.setLabelCol(label_col).fit(train_df)
    return model, model.transform(train_df)


def assert_same_with_small_subtrees(recipe, rows):
    whole_tree_nodes, subtree_nodes = (
        fitted(recipe, rows, numTrees=2, branch_rows=n).trees.stages[-1].nodes
        for n in (3000, 700)
    )
    assert whole_tree_nodes.count() > 400
    assert_rows_equal(subtree_nodes, whole_tree_nodes)


def test_balanced_forest_is_unchanged_when_trained_as_subtrees(rows):
    assert_same_with_small_subtrees(recipes.SUCCESS_FOREST, rows)


def test_multiclass_forest_is_unchanged_when_trained_as_subtrees(rows):
    assert_same_with_small_subtrees(recipes.TARGET_CLASS_FOREST, rows)


@pytest.fixture(scope="module")
def one_tree(rows):
    settings = {"numTrees": 1, "bootstrap": False, "maxDepth": 5, "branch_rows": 900}
    return fitted(recipes.TARGET_CODE_FOREST, rows, **settings)


@pytest.fixture(scope="module")
def spark_ml_tree(rows):
    return fit_spark_ml_reference(
        DecisionTreeRegressor(maxDepth=5), rows, "targtype1_txt"
    )


def test_regression_tree_trained_as_subtrees_matches_spark_ml(
    rows, one_tree, spark_ml_tree
):
    assert_rows_equal(
        scores(one_tree, rows), spark_ml_tree[1].select("id", "prediction")
    )


def test_forest_is_saved_as_node_table(spark, one_tree, tmp_path):
    one_tree.save(spark, str(tmp_path))
    nodes_df = spark.read.parquet(str(tmp_path / "trees"))
    assert_rows_equal(
        nodes_df.select("tree", "node"), [(0, node) for node in range(1, 64)]
    )


def test_shallow_forest_trains_from_histograms_only(rows):
    model = fitted(recipes.SUCCESS_FOREST, rows, numTrees=2, maxDepth=2, branch_rows=1)
    assert [tree.depth for tree in model.trees.stages[-1].trees] == [2, 2]


def test_batched_scoring_keeps_predictions_aligned_with_rows(
    rows, one_tree, monkeypatch
):
    expected = scores(one_tree, rows).collect()
    monkeypatch.setattr(ensemble, "_SCORED_ROWS", 15_000)
    replicated_df = rows.coalesce(1).withColumn(
        "copy", F.explode(F.lit(list(range(11))))
    )
    assert_rows_equal(scores(one_tree, replicated_df), expected * 11)


def test_rows_with_identical_bins_are_merged_into_weighted_rows(spark):
    rows = spark.range(250_000).selectExpr(
        "array(double(id % 5)) AS features", "1d AS actual"
    )
    with cached_blocks(rows, 250_000, [[1.5]]) as blocks:
        weights = [weight for _, block in blocks.collect() for weight in block.weight]
    assert sorted(weights) == [100_000, 150_000]


def test_forest_trained_as_subtrees_predicts_same_after_reload(
    spark, rows, one_tree, tmp_path
):
    one_tree.save(spark, str(tmp_path))
    assert_rows_equal(
        scores(Model.load(spark, str(tmp_path)), rows), scores(one_tree, rows)
    )


def test_bin_edges_are_uniform_for_keys_and_isolate_rare_flag(spark):
    rows = spark.range(64_000).selectExpr(
        "array(double(id), double(id < 10)) AS features"
    )
    key_edges, flag_edges = bin_edges(rows, 64_000, 2)
    assert key_edges == pytest.approx([2000 * n for n in range(1, MAX_BINS)], abs=1000)
    assert flag_edges == [0.5] and bin_edges(rows.repartition(3), 64_000, 2) == [
        key_edges,
        flag_edges,
    ]


def test_feature_importances_match_spark_ml(one_tree, spark_ml_tree):
    expected = spark_ml_tree[0].featureImportances.toArray()
    assert list(one_tree.importances().values()) == pytest.approx(expected)


def test_boosting_classifier_probabilities_match_spark_ml(rows):
    settings = recipes.BOOSTING_PARAMS | {"maxIter": 3, "maxDepth": 3}
    model = fitted(recipes.SUCCESS_BOOSTING, rows, **settings)
    _, expected_df = fit_spark_ml_reference(GBTClassifier(**settings), rows, "success")
    assert model.trees.stages[-1].nodes.filter("node = 1").count() == 3
    assert_rows_equal(
        scores(model, rows), expected_df.select("id", vector_to_array("probability")[1])
    )


def test_loaded_model_is_unaffected_by_overwriting_its_directory(
    spark, rows, one_tree, tmp_path
):
    model = fitted(recipes.SUCCESS_BOOSTING, rows, maxIter=2, maxDepth=2)
    model.save(spark, str(tmp_path))
    loaded_model = Model.load(spark, str(tmp_path))
    one_tree.save(spark, str(tmp_path))
    assert_rows_equal(scores(loaded_model, rows), scores(model, rows))


def test_boosted_trees_are_saved_in_single_file(spark, rows, tmp_path):
    fitted(recipes.SUCCESS_BOOSTING, rows, maxIter=22, maxDepth=1).save(
        spark, str(tmp_path)
    )
    (parquet_file,) = (tmp_path / "trees").glob("*.parquet")
    assert spark.read.parquet(str(parquet_file)).filter("node = 1").count() == 22


def test_boosting_regressor_predictions_match_spark_ml(rows):
    settings = recipes.BOOSTING_PARAMS | {"maxIter": 3, "maxDepth": 3}
    model = fitted(recipes.TARGET_CODE_BOOSTING, rows, **settings)
    _, expected_df = fit_spark_ml_reference(
        GBTRegressor(**settings), rows, "targtype1_txt"
    )
    assert model.trees.stages[-1].nodes.filter("node = 1").count() == 3
    assert_rows_equal(scores(model, rows), expected_df.select("id", "prediction"))
