"""Tests that tree training and scoring avoid redundant work and have low memory overhead."""

from __future__ import annotations

import pickle
import tracemalloc
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from casebook.models import boosting, ensemble, recipes, splits, training
from casebook.models.binning import MAX_BINS, BinnedRows, TargetStats
from casebook.models.experiment import SPLIT_KEY, Experiment
from casebook.models.forest import Forest
from casebook.models.selection import eliminate_predictors, score_out_of_fold
from casebook.models.splits import LEAF, Nodes, SplitRules, build_histogram
from casebook.operators.sampling import assign_fold
from casebook.sources.folders import get_folder_size
from casebook.sources.outputs import JobOutputs
from tests.helpers import assert_rows_equal, get_query_plan

FOREST = replace(recipes.SUCCESS_FOREST.tuned(numTrees=2), predictors=["a", "b", "c"])


@pytest.fixture(scope="module")
def table(spark):
    column_exprs = [
        "id",
        "id AS a",
        "pmod(hash(id, 1), 7) AS b",
        "pmod(hash(id, 2), 90) AS c",
    ]
    features_df = spark.range(3000, numPartitions=2).selectExpr(*column_exprs)
    return features_df.selectExpr(
        "*", "int(b * 10 + c + pmod(hash(id, 3), 60) > 90) AS success"
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def generate_random_rows(n_rows, n_features):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, MAX_BINS, (n_rows, n_features), np.uint8)
    return BinnedRows(bins, *rng.integers(1, 9, (2, n_rows)).astype(float))


def test_build_histogram_avoids_per_row_memory_overhead():
    rows = generate_random_rows(400_000, 4)
    node_indices = np.arange(400_000) % 2
    histogram, peak_bytes = measure_peak_memory(
        lambda: build_histogram(rows, node_indices, np.array([[0, 3], [2, 1]]), 1)
    )
    bins, target, weight = rows.take(np.flatnonzero(node_indices))
    assert np.array_equal(histogram[0, 1, 0], np.bincount(bins[:, 2], weight))
    assert np.array_equal(histogram[1, 1, 1], np.bincount(bins[:, 1], weight * target))
    assert peak_bytes < rows.weight.nbytes


def test_cross_validation_scores_all_depths_with_one_forest_per_fold(table):
    recipe = FOREST.tuned(branch_rows=300)
    depths = [1, 4, 7]
    with patch.object(
        training, "cached_blocks", wraps=training.cached_blocks
    ) as cached_blocks_spy:
        scores_df = score_out_of_fold(recipe, table, F.col("id"), depths, 2).filter(
            "fold = 0"
        )
    assert cached_blocks_spy.call_count == 2
    is_held_out = assign_fold(F.col("id"), 2) == 0
    for depth in depths:
        reference_model = training.fit(
            FOREST.tuned(maxDepth=depth), table.filter(~is_held_out)
        )
        assert_rows_equal(
            scores_df.filter(F.col("max_depth") == depth).select("id", "predicted"),
            reference_model.predict(table.filter(is_held_out)).select(
                "id", "predicted"
            ),
        )


def test_splitting_small_multiclass_nodes_skips_empty_bins():
    node_ids = np.arange(256, 512)
    histogram = np.zeros((21, 256, 4, MAX_BINS))
    histogram[[0, 3], :, :, 5], histogram[[0, 9], :, :, 20] = 2, 2
    candidate_features = np.tile([7, 1, 2, 3], (256, 1))
    rules = SplitRules(maxDepth=20)
    (level, children), peak_bytes = measure_peak_memory(
        lambda: rules.split(node_ids, candidate_features, histogram)
    )
    assert set(zip(level.feature, level.cut, level.gain)) == {(7, 5, 2.0)}
    assert children.value.argmax(axis=1).tolist() == [2, 8] * 256
    assert peak_bytes < histogram.nbytes / 2


@pytest.mark.parametrize("depth", [3, 20])
def test_rows_with_identical_bins_are_scored_once(spark, table, tmp_path, depth):
    training.fit(FOREST.tuned(numTrees=1, maxDepth=depth), table).save(
        spark, str(tmp_path)
    )
    nodes_by_id = {
        row.node: row for row in spark.read.parquet(str(tmp_path / "trees")).collect()
    }

    def traverse_tree(row_bins):
        current = nodes_by_id[1]
        while not current.value:
            current = nodes_by_id[
                2 * current.node + (row_bins[current.feature] > current.cut)
            ]
        return current.value[0]

    unique_bins = np.unique(generate_random_rows(500, 3).bins, axis=0)
    uri = (tmp_path / "trees").as_uri()
    bins = np.tile(unique_bins, (4, 1))
    with patch.object(ensemble, "route", wraps=ensemble.route) as route_spy:
        scores = ensemble._predict_batch(uri, ensemble.MEAN, bins)
    assert scores.to_pylist() == list(map(traverse_tree, bins.tolist()))
    assert route_spy.call_args.args[-1].size == unique_bins.size


def test_feature_elimination_computes_bin_edges_once(table):
    train_df = table.filter("id % 3 > 0")
    validation_df = table.filter("id % 3 = 0")
    with patch.object(training, "bin_edges", wraps=training.bin_edges) as bin_edges_spy:
        steps = eliminate_predictors(FOREST.tuned(maxDepth=4), train_df, validation_df)
    assert len(steps) > 1 and bin_edges_spy.call_count == 1
    reference_model = training.fit(steps[-1].recipe, train_df)
    assert_rows_equal(
        steps[-1].model.predict(validation_df), reference_model.predict(validation_df)
    )


def test_forest_samples_blocks_once_regardless_of_pass_count(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(block):
        read_count.add(1)
        return block

    blocks = spark.sparkContext.parallelize(
        enumerate([generate_random_rows(1500, 3)] * 2), 2
    ).map(count_read)
    target_stats = TargetStats(30_000, 8.0, False, 1, None)
    edges = [[0.5]] * 3
    whole_tree_model, subtree_model = (
        Forest(numTrees=2, maxDepth=8, branch_rows=n).fit(
            spark, blocks, target_stats, edges
        )
        for n in (3000, 10)
    )
    assert read_count.value == 4
    assert_rows_equal(subtree_model.nodes, whole_tree_model.nodes)


@pytest.mark.parametrize("n_features", [1, 4, 5])
def test_pairwise_feature_aggregation_matches_per_feature_histograms(n_features):
    rows = generate_random_rows(50_000, n_features)
    target_stats = TargetStats(800_000, 8.0, False, 1, None)
    stump = Nodes(
        np.array([1, 2, 3]), np.array([0, LEAF, LEAF]), np.array([9, 0, 0]), None, None
    )
    blocks = [boosting._PackedBlock.of((block_id, rows)) for block_id in range(2)]
    histogram = boosting._build_residual_histogram(
        blocks, target_stats, stump, stump.node[1:], n_features
    )
    node_indices = (rows.bins[:, 0] > 9).astype(np.intp)
    features = np.tile(range(n_features), (2, 1))
    assert np.array_equal(
        histogram, 2 * build_histogram(rows, node_indices, features, 1)
    )


def test_saving_forest_does_not_shuffle_nodes(spark, table, tmp_path):
    model = training.fit(FOREST, table)
    with patch.object(
        ensemble, "replace_table", wraps=ensemble.replace_table
    ) as replace_table_spy:
        model.save(spark, str(tmp_path))
    assert "Exchange" not in get_query_plan(replace_table_spy.call_args.args[0])
    loaded_model = training.Model.load(spark, str(tmp_path))
    assert loaded_model.predict(table).collect() == model.predict(table).collect()


def test_models_with_same_target_share_binned_rows(spark, table, tmp_path):
    boosting_recipe = replace(
        recipes.SUCCESS_BOOSTING.tuned(maxIter=2), predictors=FOREST.predictors
    )
    regression_recipe = replace(
        boosting_recipe, name="other", task=recipes.TaskType.NUMBER, target="b"
    )
    all_recipes = [boosting_recipe, regression_recipe, FOREST.tuned(maxDepth=3)]
    keyed_df = table.withColumn(SPLIT_KEY, F.col("id"))
    experiment = Experiment(keyed_df, None, JobOutputs(spark, str(tmp_path)))
    with patch.object(
        training, "cached_blocks", wraps=training.cached_blocks
    ) as cached_blocks_spy:
        models = experiment.fit_all(all_recipes)
    assert cached_blocks_spy.call_count == 2 and list(models) == [
        recipe.name for recipe in all_recipes
    ]
    for recipe, model in zip(all_recipes, models.values()):
        assert_rows_equal(
            model.trees.stages[-1].nodes, experiment.fit(recipe).trees.stages[-1].nodes
        )


def fit_boosted_nodes(spark, rows, **params):
    blocks = spark.sparkContext.parallelize(enumerate([rows] * 2), 3)
    target_stats = TargetStats(16 * len(rows.bins), 8.0, False, 1, None)
    edges = [range(MAX_BINS - 1)] * rows.bins.shape[1]
    return boosting.Boosting(**params).fit(spark, blocks, target_stats, edges).nodes


def test_boosting_checkpoints_only_one_value_per_row(spark, monkeypatch):
    rows = generate_random_rows(30_000, 10)
    expected_df = fit_boosted_nodes(spark, rows, maxIter=3, maxDepth=2)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    with patch.object(
        RDD, "checkpoint", autospec=True, side_effect=RDD.checkpoint
    ) as checkpoint_spy:
        assert_rows_equal(
            fit_boosted_nodes(spark, rows, maxIter=3, maxDepth=2), expected_df
        )
    (checkpointed_rdd,) = checkpoint_spy.call_args.args
    assert 8 * 60_000 <= len(pickle.dumps(checkpointed_rdd.collect())) < 9 * 60_000
    assert get_folder_size(spark, checkpointed_rdd.getCheckpointFile()) < 9 * 60_000


def test_bit_packed_bins_are_compact_and_preserve_feature_histograms():
    n_bins = [32, 32, 32, 1, 32, 17, 32, 32, 10, 3, 11]
    rows = generate_random_rows(50_000, len(n_bins))
    target_stats = TargetStats(400_000, 8.0, False, 1, None)
    rows = rows._replace(bins=rows.bins % np.array(n_bins, np.uint8))
    block = boosting._PackedBlock.of((0, rows), n_bins)
    assert block.words.nbytes == 6 * 50_000 and np.array_equal(
        block.columns(), rows.bins.T
    )
    stump = Nodes(
        np.array([1, 2, 3]), np.array([8, LEAF, LEAF]), np.array([6, 0, 0]), None, None
    )
    histogram = boosting._build_residual_histogram(
        [block], target_stats, stump, stump.node[2:], len(n_bins)
    )
    node_indices = (rows.bins[:, 8] <= 6).astype(np.intp)
    features = np.array([range(len(n_bins))])
    assert np.array_equal(histogram, build_histogram(rows, node_indices, features, 1))


def test_boosting_is_unchanged_when_level_is_aggregated_in_multiple_passes(
    spark, monkeypatch
):
    rows = generate_random_rows(2000, 4)
    expected_df = fit_boosted_nodes(spark, rows, maxIter=2)
    monkeypatch.setattr(boosting, "_NODES_PER_PASS", 1)
    assert_rows_equal(fit_boosted_nodes(spark, rows, maxIter=2), expected_df)


def test_blocks_in_same_partition_share_root_histograms(spark, monkeypatch):
    rows = generate_random_rows(300, 4)
    target_stats = TargetStats(96_000, 8.0, False, 1, None)
    combined_rows = BinnedRows(*(np.concatenate([values] * 40) for values in rows))

    def fit_nodes(blocks):
        blocks_rdd = spark.sparkContext.parallelize(enumerate(blocks), 1)
        estimator = boosting.Boosting(maxIter=3, maxDepth=2)
        return estimator.fit(
            spark, blocks_rdd, target_stats, [range(MAX_BINS - 1)] * 4
        ).nodes

    expected_df = fit_nodes([combined_rows])
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    with patch.object(
        RDD, "checkpoint", autospec=True, side_effect=RDD.checkpoint
    ) as checkpoint_spy:
        assert_rows_equal(fit_nodes([rows] * 40), expected_df)
    (checkpointed_rdd,) = checkpoint_spy.call_args.args
    root_histograms = checkpointed_rdd.values().collect()
    assert len(root_histograms) == 40 and sum(map(np.any, root_histograms)) == 3


def test_residual_histogram_unpacks_only_split_features():
    rows = generate_random_rows(5000, 10)
    target_stats = TargetStats(40_000, 8.0, False, 1, None)
    stump = Nodes(
        np.array([1, 2, 3]), np.array([7, LEAF, LEAF]), np.array([9, 0, 0]), None, None
    )
    unpacked = []

    class PackedBlockSpy(boosting._PackedBlock):
        def columns(self, *features):
            unpacked.append(super().columns(*features))
            return unpacked[-1]

    histogram = boosting._build_residual_histogram(
        [PackedBlockSpy.of((0, rows))], target_stats, stump, stump.node[1:], 10
    )
    node_indices = (rows.bins[:, 7] > 9).astype(np.intp)
    features = np.tile(range(10), (2, 1))
    assert np.array_equal(histogram, build_histogram(rows, node_indices, features, 1))
    assert [columns.shape for columns in unpacked] == [(1, 5000)]


def test_boosting_continues_after_tree_without_splits(spark):
    rows = generate_random_rows(200, 3)._replace(target=np.full(200, 4.0))
    nodes_df = fit_boosted_nodes(spark, rows, maxIter=2)
    assert_rows_equal(
        nodes_df.select("tree", "node", F.col("value")[0]), [(0, 1, 4.0), (1, 1, 0.0)]
    )


@pytest.mark.parametrize("depth", [0, 3, 9])
def test_route_returns_leaf_labels_when_given_labels(depth):
    node_ids = np.arange(1, 2 ** (depth + 1))
    columns = generate_random_rows(2000, 5).bins.T.copy()
    tree = (
        node_ids,
        np.where(node_ids < 2**depth, node_ids % 5, LEAF),
        node_ids * 7 % (MAX_BINS - 1),
    )
    labels = (node_ids * 37).astype(np.uint8)
    leaf_indices = splits.route(*tree, columns)
    assert np.array_equal(splits.route(*tree, columns, labels), labels[leaf_indices])
