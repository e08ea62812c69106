"""Tests for permutation importance, backtests, warehouse training and PCA, with small ensembles."""

from __future__ import annotations

import math

import numpy as np
import pytest

from casebook.models.features import PREDICTORS
from casebook.models.permutation import build_permuted_variants
from casebook.operators.projection import PrincipalComponents
from casebook.plans import modelling
from casebook.plans.encoding_sql import PREPARE_MODEL_TABLE
from casebook.sources.tables import create_literal_df
from tests.helpers import assert_rows_equal, connect_duckdb, run_duckdb_query, report
from tests.tables import make_incident, write_tables
from tests.test_full_analysis import SMALL_RECIPES


def make_predictable_incident(number, **overrides):
    """Build an incident whose attack type determines its outcome and target type."""
    correlated_fields = dict.fromkeys(
        ["success", "attacktype1_txt", "targtype1_txt"], str(number // 7 % 2)
    )
    return make_incident(number, **correlated_fields | overrides)


def test_each_variant_permutes_one_predictor_across_all_partitions(spark_at_scale):
    df = spark_at_scale.range(300).selectExpr(
        "id AS _id", "nullif(id, 5) AS a", "-id AS b"
    )
    permuted_df = build_permuted_variants(df, ["a", "b"])
    variants = dict(
        list(permuted_df.toPandas().set_index("_id").sort_index().groupby("variant"))
    )
    assert variants["a"].b.equals(variants[""].b) and variants["b"].a.equals(
        variants[""].a
    )
    assert_rows_equal(permuted_df.where("variant = 'a'").select("a"), df.select("a"))
    assert abs(variants["a"].a.corr(variants[""].a)) < 0.15
    assert_rows_equal(
        build_permuted_variants(df.repartition(7), ["a", "b"]), permuted_df
    )


def test_permutation_loss_is_nonzero_only_for_used_predictor(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, incidents=[make_predictable_incident(n) for n in range(300)]
    )
    pdf = modelling.permutation_importance(
        spark, data_dir, models=SMALL_RECIPES
    ).toPandas()
    assert (
        len(pdf) == 30
        and (pdf.baseline == 1).all()
        and pdf.n_test.between(40, 80).all()
    )
    for _, ranked in pdf.sort_values("rank").groupby("model_name"):
        unused_predictors = sorted({*PREDICTORS} - {"attacktype1_txt"})
        assert list(ranked.predictor) == ["attacktype1_txt", *unused_predictors]
        assert ranked.loss.iloc[0] > 0.3 and (ranked.loss.iloc[1:] == 0).all()


def test_backtest_has_no_leakage_from_current_or_later_folds(spark, tmp_path):
    def run_backtest(name, later_group):
        years = [1990, 1991, 1995, 0] * 40
        records = [
            make_predictable_incident(n, iyear=str(year))
            for n, year in enumerate(years)
        ]
        records += [
            make_incident(900 + n, iyear="1995", gname=later_group)
            for n in range(len(name))
        ]
        data_dir = write_tables(tmp_path / name, incidents=records)
        return modelling.time_ordered_backtest(
            spark, data_dir, data_dir, model=SMALL_RECIPES[0]
        )

    first_df = run_backtest("a", "Ash")
    second_df = run_backtest("other", None)
    assert_rows_equal(first_df.where("fold < 3"), second_df.where("fold < 3"))
    assert_rows_equal(
        first_df.groupBy("iyear", "fold").agg({"score": "count"}),
        [(1990, 0, 0), (1991, 1, 40), (1995, 3, 41)],
    )
    folds_df = spark.read.parquet(str(tmp_path / "a" / "folds"))
    assert_rows_equal(
        folds_df.drop("auc"),
        [(1, [1990], [1991], 40, 40), (3, [1990, 1991], [1995], 80, 41)],
    )
    assert folds_df.first().auc == 1


def test_models_are_trained_on_warehouse_tables(spark, odd_dir, tmp_path):
    result_df = modelling.train_models_from_warehouse(
        spark, odd_dir, str(tmp_path), threshold=0.0, models=SMALL_RECIPES
    )
    for recipe in SMALL_RECIPES:
        label_filter = (
            "success IN (0, 1)"
            if recipe.target == "success"
            else "targtype1_txt IS NOT NULL"
        )
        columns = f"eventid, weaptype1_txt, {recipe.target}"
        predictions_df = result_df.where(result_df.model_name == recipe.name)
        expected = run_duckdb_query(
            odd_dir,
            f"SELECT {columns} FROM ({PREPARE_MODEL_TABLE}) WHERE {label_filter}",
        )
        assert_rows_equal(
            predictions_df.select("eventid", "weaptype1_txt", "actual"), expected
        )
        (mse,) = predictions_df.selectExpr("avg(pow(actual - predicted, 2))").first()
        assert report(tmp_path / recipe.name, "metrics")["mse"] == pytest.approx(mse)
    predictions_df = result_df.toPandas()
    assert (predictions_df.predicted.notna() == (predictions_df.split == "test")).all()
    assert predictions_df.groupby("eventid").split.nunique().max() == 1
    pairs = spark.read.parquet(
        str(tmp_path / "correlations" / "correlation_pairs")
    ).toPandas()
    assert (pairs.is_high == pairs.r.notna()).all()


def test_pca_matches_numpy_svd(spark, odd_dir, tmp_path):
    with connect_duckdb(odd_dir) as connection:
        model_pdf = connection.sql(PREPARE_MODEL_TABLE).df()
    features = model_pdf[list(PREDICTORS)].astype(float).replace(math.inf, math.nan)
    z_scores = ((features - features.mean()) / features.std()).fillna(0).to_numpy()
    _, singular_values, components = np.linalg.svd(z_scores, full_matrices=False)
    expected = (
        z_scores
        @ np.array([v * np.sign(v[np.abs(v).argmax()]) for v in components[:6]]).T
    )
    projected_pdf = modelling.principal_components(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    assert sorted(projected_pdf.eventid) == sorted(model_pdf.eventid)
    actual = projected_pdf.sort_values("pc1").iloc[:, 3:].to_numpy()
    assert actual == pytest.approx(expected[expected[:, 0].argsort()], abs=1e-7)
    variance_ratios = (
        spark.read.parquet(str(tmp_path / "loadings"))
        .toPandas()
        .groupby("component")
        .share
    )
    assert list(variance_ratios.max()) == pytest.approx(
        singular_values**2 / (singular_values**2).sum()
    )


def test_pca_projects_constants_missing_values_and_single_row_to_zero(spark):
    rows = [(1.0, 0.1, None), (3.0, 0.1, math.nan), (None, 0.1, 7.0)]
    df = create_literal_df(spark, rows, "a double, b double, c double")
    expected = [
        (1.0, -math.sqrt(0.5), 0.0),
        (3.0, math.sqrt(0.5), 0.0),
        (None, 0.0, 0.0),
    ]
    assert_rows_equal(PrincipalComponents.fit(df, "abc").project(df, 2, "a"), expected)
    single_row_df = df.where("a = 1")
    assert_rows_equal(
        PrincipalComponents.fit(single_row_df, "abc").project(single_row_df, 2, "a"),
        [(1.0, 0.0, 0.0)],
    )


def test_empty_tables_return_no_rows_or_null_metrics(spark, empty_dir):
    for job in (
        modelling.time_ordered_backtest,
        modelling.train_models_from_warehouse,
        modelling.principal_components,
    ):
        assert job(spark, empty_dir).collect() == []
    importances_df = modelling.permutation_importance(spark, empty_dir).drop(
        "model_name"
    )
    ranked = enumerate(sorted(PREDICTORS), start=1)
    assert_rows_equal(
        importances_df, [(name, 0, None, None, None, rank) for rank, name in ranked] * 3
    )
