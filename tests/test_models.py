"""Tests for model training, evaluation, persistence and selection, using small ensembles."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from casebook.models import recipes
from casebook.models.experiment import SPLIT_KEY, Experiment, write_importances
from casebook.models.features import features_from_incidents
from casebook.models.scoring import Scorer
from casebook.models.selection import (
    eliminate_predictors,
    select_predictor_to_drop,
    score_out_of_fold,
)
from casebook.models.training import fit
from casebook.operators.cleaning import clean
from casebook.plans.inputs import read_clean_incidents
from casebook.plans.shared_sql import CLEAN_SUBQUERY
from casebook.sources.outputs import JobOutputs
from casebook.streaming.updates import ScoredUpdatesJob
from tests.helpers import assert_rows_equal, crash_in, pairwise_auc, run_duckdb_query
from tests.tables import create_table_df, make_incident, update, write_parquet_file

FOREST = recipes.SUCCESS_FOREST.tuned(numTrees=5, maxDepth=3)
BOOSTING = recipes.SUCCESS_BOOSTING.tuned(maxIter=3)


@pytest.fixture(scope="module")
def experiment(spark, odd_dir, tmp_path_factory):
    outputs = JobOutputs(spark, str(tmp_path_factory.mktemp("experiment")))
    return Experiment.on_incidents(read_clean_incidents(spark, odd_dir), outputs)


def test_classifier_scores_all_test_rows_and_reports_metrics(experiment, odd_dir):
    trial = experiment.run(FOREST)
    labelled = run_duckdb_query(
        odd_dir, f"SELECT _id, success FROM {CLEAN_SUBQUERY} WHERE success IN (0, 1)"
    )
    assert_rows_equal(trial.predictions.select("_id", "success"), labelled)
    pdf = trial.predictions.toPandas()
    assert (pdf.predicted.between(0, 1) == (pdf.split == "test")).all()
    test = pdf[pdf.split == "test"]
    assert trial.metrics["auc"] == pytest.approx(
        pairwise_auc(test.success, test.predicted)
    )
    assert trial.metrics["mse"] == pytest.approx(
        ((test.success - test.predicted) ** 2).mean()
    )
    outputs = experiment.outputs.section(FOREST.name)
    confusion_matrix = outputs.read("confusion_matrix").toPandas()
    assert (
        confusion_matrix.called_1.sum()
        == (test.predicted >= trial.metrics["f1_threshold"]).sum()
    )
    assert outputs.read("roc_curve").count() == test.predicted.nunique()
    assert outputs.read("importances").toPandas().importance.sum() == pytest.approx(1)


def test_predicted_classes_are_decoded_to_training_labels(experiment, odd_dir):
    trial = experiment.run(recipes.TARGET_CLASS_FOREST.tuned(numTrees=3, maxDepth=3))
    labelled = run_duckdb_query(
        odd_dir,
        f"SELECT _id, targtype1_txt FROM {CLEAN_SUBQUERY} WHERE targtype1_txt <> ''",
    )
    assert_rows_equal(trial.predictions.select("_id", "actual"), labelled)
    (_, test), (_, train) = trial.predictions.toPandas().groupby("split")
    assert set(test.predicted) <= set(train.actual) and train.predicted.isna().all()
    assert trial.metrics["accuracy"] == pytest.approx(
        (test.actual == test.predicted).mean()
    )


def test_fit_is_independent_of_partitioning_and_test_labels(experiment):
    flipped_df = experiment.side("test").withColumn("success", 1 - F.col("success"))
    altered_df = (
        experiment.side("train").unionByName(flipped_df).drop("split").repartition(5)
    )
    assert_rows_equal(
        *(
            variant.fit(FOREST).predict(experiment.encoded).select("_id", "predicted")
            for variant in (experiment, replace(experiment, encoded=altered_df))
        )
    )


def test_multi_task_fit_is_independent_of_partitioning_and_core_count(
    spark, monkeypatch
):
    columns = [
        f"pmod(hash(id, {n}), 30) AS {name}"
        for n, name in enumerate(["nkill", "nwound"])
    ]
    df = spark.range(40_000).selectExpr(
        "id", *columns, "int(pmod(hash(id), 7) > 1) AS success"
    )
    recipe = replace(FOREST.tuned(maxDepth=12), predictors=["nkill", "nwound"])
    scores = []
    for cores, partitioned_df in [
        (2, df.coalesce(1)),
        (64, df.repartition(7, "nkill")),
    ]:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        scores.append(
            fit(recipe, partitioned_df).predict(df.where("id < 2000")).collect()
        )
    assert scores[0] == scores[1]


def test_forest_predicts_in_session_with_observed_metrics(spark):
    df = spark.newSession().range(50).selectExpr("id AS nkill", "id % 2 AS success")
    df.observe(Observation(), F.count("*")).collect()
    assert (
        len(fit(replace(FOREST, predictors=["nkill"]), df).predict(df).collect()) == 50
    )


def test_forest_capacity_is_limited_only_by_max_depth(spark):
    grid_columns = ["id % 16 AS a", "id div 16 % 16 AS b", "id div 256 % 16 AS c"]
    df = spark.range(8192).selectExpr(
        *grid_columns, "pmod(hash(id % 4096), 20) AS targtype1_txt"
    )
    single_tree_recipe = recipes.TARGET_CODE_FOREST.tuned(numTrees=1, bootstrap=False)
    model = fit(replace(single_tree_recipe, predictors=["a", "b", "c"]), df)
    (tree,) = model.trees.stages[-1].trees
    assert tree.depth == 20 and tree.numNodes > 5000
    assert model.predict(df).where("predicted = targtype1_txt").count() > 0.75 * 8192


@pytest.mark.parametrize("recipe", [FOREST, BOOSTING], ids=["forest", "boosting"])
def test_saved_model_reproduces_test_scores(spark, experiment, odd_dir, recipe):
    test_df = (
        experiment.run(recipe)
        .predictions.where("split = 'test'")
        .select("_id", "predicted")
    )
    scorer = Scorer.load(spark, experiment.outputs.path(f"{recipe.name}/model"))
    scores_df = scorer.score(
        features_from_incidents(read_clean_incidents(spark, odd_dir), "_id"), "_id"
    )
    assert_rows_equal(scores_df.join(test_df, "_id", "left_semi"), test_df)


@pytest.mark.parametrize(("balanced", "expected"), [(True, 0.5), (False, 0.9)])
def test_balancing_weights_classes_equally(spark, balanced, expected):
    df = spark.range(500).selectExpr("0 AS nkill", "int(id >= 50) AS success")
    recipe = replace(
        FOREST.tuned(bootstrap=False), predictors=["nkill"], balanced=balanced
    )
    assert fit(recipe, df).predict(df).first().predicted == pytest.approx(expected)


@pytest.mark.parametrize("training_rows", ["false", "success = 0", "success = 1"])
@pytest.mark.parametrize("recipe", [FOREST, BOOSTING], ids=["forest", "boosting"])
def test_empty_or_single_class_training_set_yields_constant_model(
    spark, experiment, tmp_path, recipe, training_rows
):
    model = fit(recipe, experiment.encoded.where(training_rows))
    importances_df = write_importances({"m": model}, JobOutputs(spark, str(tmp_path)))
    assert importances_df.where("importance + scaled = 0").count() == 10
    model.save(spark, str(tmp_path))
    scores = (
        model.load(spark, str(tmp_path))
        .predict(experiment.encoded)
        .toPandas()
        .predicted
    )
    assert scores.nunique() == 1 and scores.between(0, 1).all()


def test_loaded_model_treats_unseen_categories_as_missing(spark, experiment, tmp_path):
    scorer = Scorer(experiment.fit(BOOSTING), experiment.dictionaries)
    scorer.save(str(tmp_path))
    columns = ["country_txt", "gname", "attacktype1_txt", "weaptype1_txt", "success"]
    records = [
        make_incident(1, **dict.fromkeys(columns, value)) for value in (None, "", "1")
    ]
    features_df = features_from_incidents(
        clean(create_table_df(spark, "incidents", records))
    )
    scores_df = Scorer.load(spark, str(tmp_path)).score(features_df, "gname")
    assert_rows_equal(scores_df, scorer.score(features_df, "gname"))
    assert_rows_equal(
        scores_df, [(name, scores_df.first().score) for name in (None, "", "1")]
    )


def test_streaming_scores_match_batch_scores_after_crash(spark, experiment, tmp_path):
    feed_dir, output_dir, model_dir = (
        str(tmp_path / name) for name in ("feed", "output", "model")
    )
    scorer = Scorer(experiment.fit(BOOSTING), experiment.dictionaries)
    scorer.save(model_dir)
    valid_updates = [update(number, number, nkill=str(number)) for number in range(6)]
    skipped_updates = [update(7, 1, withdrawn=True), update(8, 1, iday="0")]
    write_parquet_file(
        tmp_path / "feed" / "1.parquet",
        "incident_updates",
        valid_updates[:4] + skipped_updates,
    )
    with crash_in(ScoredUpdatesJob, "_score"):
        ScoredUpdatesJob(spark, feed_dir, output_dir, model_dir).catch_up()
    write_parquet_file(
        tmp_path / "feed" / "2.parquet", "incident_updates", valid_updates[2:]
    )
    job = ScoredUpdatesJob(spark, feed_dir, output_dir, model_dir)
    job.catch_up()
    clean_df = clean(
        create_table_df(spark, "incident_updates", valid_updates), keep=["update_id"]
    )
    expected = scorer.score(
        features_from_incidents(clean_df, "update_id"), "update_id", "success"
    )
    assert_rows_equal(job.result(), expected)


def test_out_of_fold_scores_have_no_label_leakage(spark):
    columns = [f"id AS {SPLIT_KEY}", "id % 30 AS nkill", "id div 30 AS nwound"]
    noise_df = spark.range(900).selectExpr(*columns, "pmod(hash(id), 2) AS success")
    overfitting_recipe = replace(FOREST, predictors=["nkill", "nwound"])
    scores = score_out_of_fold(
        overfitting_recipe, noise_df, F.col(SPLIT_KEY), [14], 3
    ).toPandas()
    assert sorted(scores[SPLIT_KEY]) == list(range(900))
    assert pairwise_auc(scores.success, scores.predicted) == pytest.approx(
        0.5, abs=0.07
    )


def test_weaker_correlated_predictor_is_dropped_before_least_important():
    importances = {"a": 0.5, "b": 0.4, "c": 0.1}
    assert select_predictor_to_drop(importances, [("gone", "a"), ("a", "b")]) == (
        "b",
        "correlated",
    )
    assert select_predictor_to_drop(importances, [("gone", "a")]) == (
        "c",
        "unimportant",
    )


def test_elimination_drops_only_duplicate_and_noise_predictors(spark):
    columns = [
        "id % 10 AS a",
        "id % 10 AS twin",
        "id % 7 AS b",
        "pmod(hash(id), 9) AS noise",
    ]
    df = spark.range(2100).selectExpr(
        "id", *columns, "int(id % 10 + id % 7 > 7) AS success"
    )
    recipe = replace(FOREST.tuned(maxDepth=8), predictors=["a", "twin", "b", "noise"])
    steps = eliminate_predictors(recipe, df.where("id < 1400"), df.where("id >= 1400"))
    assert [(step.reason, step.accepted) for step in steps[1:]] == [
        ("correlated", True),
        ("unimportant", True),
        ("unimportant", False),
    ]
    assert steps[2].recipe.predictors in (["a", "b"], ["twin", "b"])
