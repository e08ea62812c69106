"""Compare the full-size models with a simple baseline on held-out rows of the sample tables.

The baseline predicts from the attack type alone, the strongest single predictor.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from casebook.catalog import JOBS
from casebook.models.features import PREDICTORS
from casebook.models.training import Model
from casebook.plans.backfills_sql import STREAM_CLEAN_UPDATES
from casebook.plans.inputs import read_clean_incidents
from casebook.plans.warehouse_reports_sql import EXTRACT_ANALYTIC_TABLE
from tests.helpers import assert_rows_equal, pairwise_auc, run_duckdb_query

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def output_root(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def runs(request, spark, sample_dir, output_root):
    """Run the selected jobs concurrently, because boosting leaves most cores idle."""

    def run_job(name):
        # The source files of the next larger sample contain over 10,000 incidents.
        scale_factor = "sf0.1" if name == "run_full_analysis" else "sf0.01"
        return JOBS[name](
            spark,
            str(Path(sample_dir).with_name(scale_factor)),
            str(output_root / name),
        )

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = {item.callspec.params["job"] for item in selected_tests}
    with ThreadPoolExecutor(len(job_names)) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture
def result(runs, job):
    return runs[job].result()


@pytest.fixture(scope="module")
def incidents(spark, sample_dir):
    pdf = read_clean_incidents(spark, sample_dir).toPandas().set_index("_id")
    return pdf.fillna({"attacktype1_txt": "", "targtype1_txt": ""})


def with_attack_type(result_df, incidents):
    return result_df.toPandas().set_index("_id").join(incidents.attacktype1_txt)


def baseline(train, test, target, agg_func="mean"):
    by_attack_type = train.groupby("attacktype1_txt")[target].agg(agg_func)
    return test.attacktype1_txt.map(by_attack_type)


def split_train_test(result_df, incidents, prediction_col):
    pdf = with_attack_type(result_df, incidents)
    assert (pdf[prediction_col].notna() == (pdf.split == "test")).all()
    assert pdf.groupby("eventid").split.nunique().max() == 1
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def r_squared(actual, predicted):
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)


@pytest.mark.parametrize(
    "job", ["forest_success_classifier", "boosted_success_classifier"]
)
def test_outcome_classifiers_beat_baseline_auc(result, incidents):
    train, test = split_train_test(result, incidents, "score")
    assert len(train) + len(test) == incidents.success.isin([0, 1]).sum()
    baseline_auc = pairwise_auc(test.success, baseline(train, test, "success"))
    assert pairwise_auc(test.success, test.score) > baseline_auc


@pytest.mark.parametrize("job", ["boosted_success_classifier"])
def test_boosted_probabilities_beat_base_rate(result, incidents):
    _, test = split_train_test(result, incidents, "score")
    assert r_squared(test.success, test.score) > 0


@pytest.mark.parametrize("job", ["forest_target_regressor", "boosted_target_regressor"])
def test_target_regressors_reach_half_of_baseline_r2(result, incidents):
    train, test = split_train_test(result, incidents, "predicted")
    codes = {
        label: code
        for code, label in enumerate(sorted(set(incidents.targtype1_txt) - {""}))
    }
    assert (test.actual == incidents.targtype1_txt[test.index].map(codes)).all()
    baseline_r2 = r_squared(test.actual, baseline(train, test, "actual"))
    assert r_squared(test.actual, test.predicted) >= baseline_r2 / 2 > 0


@pytest.mark.parametrize("job", ["forest_target_classifier"])
def test_target_classifier_accuracy_is_within_tolerance_of_baseline(result, incidents):
    train, test = split_train_test(result, incidents, "predicted_txt")
    majority_labels = baseline(
        train, test, "targtype1_txt", lambda labels: labels.mode()[0]
    )
    baseline_accuracy = (test.targtype1_txt == majority_labels).mean()
    assert (test.targtype1_txt == test.predicted_txt).mean() >= baseline_accuracy - 0.08


@pytest.mark.parametrize("job", ["variable_importance"])
def test_feature_importances_are_ranked_and_normalized(result):
    by_model = result.toPandas().sort_values("rank").groupby("model_name")
    assert len(by_model) == 3
    for _, pdf in by_model:
        ranking = list(pdf.predictor)
        assert sorted(ranking) == sorted(PREDICTORS)
        assert ranking.index("attacktype1_txt") < ranking.index("suicide")
        assert pdf.importance.is_monotonic_decreasing and pdf.scaled.iloc[0] == 1
        assert pdf.importance.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("job", "rows_sql", "least_auc"),
    [
        ("score_warehouse_with_saved_model", EXTRACT_ANALYTIC_TABLE, 0.75),
        ("stream_score_updates", STREAM_CLEAN_UPDATES, 0.65),
    ],
    ids=["warehouse", "feed"],
)
def test_saved_models_generalize_to_other_datasets(
    result, sample_dir, rows_sql, least_auc
):
    passthrough_df = result.drop("score")
    assert_rows_equal(
        passthrough_df,
        run_duckdb_query(
            sample_dir, f"SELECT {','.join(passthrough_df.columns)} FROM ({rows_sql})"
        ),
    )
    pdf = result.toPandas()
    assert pdf.score.between(0, 1).all()
    assert pairwise_auc(pdf.success, pdf.score) > least_auc


@pytest.mark.parametrize("job", ["cross_validate_forest_depth"])
def test_cross_validation_selects_depth_with_best_pooled_auc(result, incidents):
    pdf = with_attack_type(result, incidents)
    assert pdf.groupby("eventid").fold.nunique().max() == 1
    assert pdf.fold.value_counts(normalize=True).between(0.3, 0.37).all()
    aucs = {
        depth: pairwise_auc(group.success, group.score)
        for depth, group in pdf.groupby("max_depth")
    }
    best_depth = max(aucs, key=aucs.get)
    assert (
        list(aucs) == [5, 10, 20]
        and (pdf.chosen == (pdf.max_depth == best_depth)).all()
    )
    chosen_pdf = pdf[pdf.chosen].sort_values("fold")
    baseline_scores = [
        rate
        for fold, held_out in chosen_pdf.groupby("fold")
        for rate in baseline(chosen_pdf[chosen_pdf.fold != fold], held_out, "success")
    ]
    assert aucs[best_depth] > pairwise_auc(chosen_pdf.success, baseline_scores)


@pytest.mark.parametrize("job", ["select_predictors"])
def test_feature_selection_keeps_test_auc_within_tolerance(result):
    initial, (selected,) = (
        result.where("step = 0").first(),
        result.where("selected").collect(),
    )
    assert "attacktype1_txt" in selected.predictors
    assert not {"eventid", "fecha"} <= set(selected.predictors)
    assert selected.test_auc > initial.test_auc - 0.02


@pytest.mark.parametrize(
    ("job", "n_trees", "depth"),
    [
        ("forest_success_classifier", 50, 20),
        ("forest_target_regressor", 50, 20),
        ("boosted_success_classifier", 200, 5),
        ("boosted_target_regressor", 200, 5),
    ],
)
def test_saved_models_have_expected_tree_count_and_depth(
    spark, result, output_root, job, n_trees, depth
):
    trees = (
        Model.load(spark, str(output_root / job / job / "model")).trees.stages[-1].trees
    )
    assert (len(trees), max(tree.depth for tree in trees)) == (n_trees, depth)


@pytest.mark.parametrize("job", ["permutation_importance"])
def test_keys_and_dates_have_low_permutation_importance(result):
    for model_name, pdf in result.toPandas().groupby("model_name"):
        ranks = pdf.set_index("predictor")["rank"]
        if model_name == "forest_target_regressor":
            assert ranks.attacktype1_txt == 1
        else:
            informative_cols = ["attacktype1_txt", "nkill", "nwound", "propvalue"]
            assert ranks[informative_cols].max() < ranks[["eventid", "fecha"]].min()


@pytest.mark.parametrize("job", ["time_ordered_backtest"])
def test_backtest_beats_attack_type_baseline(result, incidents):
    pdf = with_attack_type(result, incidents)
    auc_gains = []
    aucs = []
    for fold, test in pdf[pdf.fold > 0].groupby("fold"):
        baseline_scores = baseline(pdf[pdf.fold < fold], test, "success").fillna(0.5)
        aucs.append(pairwise_auc(test.success, test.score))
        auc_gains.append(aucs[-1] - pairwise_auc(test.success, baseline_scores))
    assert len(aucs) == 4 and sum(aucs) / 4 < 0.93 and sum(auc_gains) > 0


@pytest.mark.parametrize("job", ["train_models_from_warehouse"])
def test_warehouse_models_meet_quality_thresholds(result):
    for model_name, test in (
        result.where("split = 'test'").toPandas().groupby("model_name")
    ):
        if model_name == "forest_target_regressor":
            assert r_squared(test.actual, test.predicted) > 0.15
        else:
            assert pairwise_auc(test.actual, test.predicted) > 0.75


@pytest.mark.parametrize("job", ["run_full_analysis"])
def test_full_analysis_models_meet_quality_thresholds(result):
    stages = {row.stage: row for row in result.collect()}
    assert stages["facts"].n_rows > 10_000 and stages["forest_regressor"].metric > 0.15
    assert (
        min(stages["forest_classifier"].metric, stages["boosted_classifier"].metric)
        > 0.75
    )
