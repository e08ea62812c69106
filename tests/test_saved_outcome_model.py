"""Tests that training a model only to save it keeps just the columns needed for fitting."""

from __future__ import annotations

from casebook.models import recipes
from casebook.models.experiment import SPLIT_KEY, Experiment
from casebook.models.scoring import Scorer
from casebook.operators.columns import string_columns
from casebook.plans.inputs import read_clean_incidents
from casebook.plans.modelling import save_outcome_model
from casebook.sources.outputs import JobOutputs
from tests.helpers import assert_rows_equal
from tests.tables import make_incident, write_tables


def test_saved_model_matches_evaluated_model_and_is_fitted_without_record_ids(
    spark, tmp_path
):
    records = [
        make_incident(n, success=str(int(n % 7 > 2)), nkill=str(n % 14))
        for n in range(200)
    ]
    for index, record in enumerate(records[:60]):
        record["eventid"] = [None, "pending", "007"][index % 3]
    incidents = read_clean_incidents(
        spark, write_tables(tmp_path / "in", incidents=records)
    )
    recipe = recipes.SUCCESS_BOOSTING.tuned(maxIter=2)
    outputs = JobOutputs(spark, str(tmp_path))

    saved_model = Scorer.load(
        spark, save_outcome_model(incidents, outputs, recipe)
    ).model
    evaluated_model = Experiment.on_incidents(
        incidents, outputs.section("evaluated")
    ).fit(recipe)

    assert list(string_columns(outputs.read("training/encoded"))) == [SPLIT_KEY]
    assert_rows_equal(
        saved_model.trees.stages[-1].nodes, evaluated_model.trees.stages[-1].nodes
    )
