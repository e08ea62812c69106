"""Jobs for train/test splitting, class balancing, and training and scoring tree models.

Each training job writes its model, predictions, metrics, feature importances and, where applicable,
its confusion matrix and ROC curve to a directory named after the model. It returns every labelled
incident with its split assignment, plus a prediction for rows in the test set.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.concurrency import run_concurrently
from casebook.models import backtest, recipes
from casebook.models.experiment import (
    EVENT_TEXT,
    SPLIT_KEY,
    Experiment,
    write_importances,
)
from casebook.models.features import (
    OUTCOME,
    PREDICTORS,
    TARGET_TYPE,
    features_from_incidents,
    features_from_warehouse,
    encode_and_write,
)
from casebook.models.permutation import compute_permutation_losses
from casebook.models.recipes import Recipe
from casebook.models.scoring import Scorer
from casebook.models.selection import (
    EliminationStep,
    eliminate_predictors,
    compute_holdout_auc,
    score_out_of_fold,
    compute_roc_auc,
)
from casebook.operators.projection import LOADINGS_SCHEMA, PrincipalComponents
from casebook.operators.sampling import (
    TEST,
    TRAIN,
    assign_fold,
    incident_key,
    replicate_rows,
    split_label,
    with_oversampling,
)
from casebook.plans.correlation import HIGH_CORRELATION, store_correlations
from casebook.plans.inputs import read_clean_incidents
from casebook.schema import EVENT_ID, ROW_ID
from casebook.sources.outputs import JobOutputs
from casebook.warehouse.star import read_exported_tables

# Feature selection holds out one of this many training folds as its validation set.
_VALIDATION_FOLDS = 4


def _create_experiment(
    spark: SparkSession, data_dir: str, job: str, output_dir: str | None
) -> Experiment:
    outputs = JobOutputs.for_job(spark, job, output_dir)
    return Experiment.on_incidents(read_clean_incidents(spark, data_dir), outputs)


def _run_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None, recipe: Recipe
) -> DataFrame:
    return (
        _create_experiment(spark, data_dir, recipe.name, output_dir)
        .run(recipe)
        .predictions
    )


def _select_incident_predictions(
    predictions: DataFrame, actual: Column, prediction_alias: str
) -> DataFrame:
    predicted = F.col("predicted").alias(prediction_alias)
    return predictions.select(
        ROW_ID, F.col(EVENT_TEXT).alias(EVENT_ID), actual, "split", predicted
    )


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic, roughly 80/20 train/test split of the clean incidents.

    All records of an incident go to the same split, so duplicates cannot leak into the test set.
    """
    outputs = JobOutputs.for_job(spark, "train_test_split", output_dir)
    split_df = read_clean_incidents(spark, data_dir).withColumn(
        "split", split_label(incident_key())
    )
    return outputs.write("incidents", split_df, by="split").select(
        ROW_ID, EVENT_ID, "split"
    )


def balance_outcome_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a training set balanced by oversampling the minority outcome class.

    Returns each record's weight and its number of copies in that set.
    """
    outputs = JobOutputs.for_job(spark, "balance_outcome_classes", output_dir)
    weighted_df = with_oversampling(
        read_clean_incidents(spark, data_dir), OUTCOME, ROW_ID
    )
    outputs.write("balanced", replicate_rows(weighted_df.drop("weight")))
    return weighted_df.select(ROW_ID, OUTCOME, "weight", "copies")


def forest_success_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a class-balanced random forest to predict a recorded incident's success label."""
    predictions = _run_predictions(spark, data_dir, output_dir, recipes.SUCCESS_FOREST)
    return _select_incident_predictions(predictions, F.col(OUTCOME), "score")


def boosted_success_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train boosted trees to estimate the probability that an incident was labelled successful."""
    predictions = _run_predictions(
        spark, data_dir, output_dir, recipes.SUCCESS_BOOSTING
    )
    return _select_incident_predictions(predictions, F.col(OUTCOME), "score")


def forest_target_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest regressor on a recorded incident's target type code."""
    predictions = _run_predictions(
        spark, data_dir, output_dir, recipes.TARGET_CODE_FOREST
    )
    return _select_incident_predictions(
        predictions, F.col(TARGET_TYPE).alias("actual"), "predicted"
    )


def boosted_target_regressor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a boosted tree regressor on a recorded incident's target type code."""
    predictions = _run_predictions(
        spark, data_dir, output_dir, recipes.TARGET_CODE_BOOSTING
    )
    return _select_incident_predictions(
        predictions, F.col(TARGET_TYPE).alias("actual"), "predicted"
    )


def forest_target_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest classifier on target type, avoiding bias from its arbitrary codes."""
    predictions = _run_predictions(
        spark, data_dir, output_dir, recipes.TARGET_CLASS_FOREST
    )
    return _select_incident_predictions(
        predictions, F.col("actual").alias(TARGET_TYPE), "predicted_txt"
    )


def variable_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the ten predictors by feature importance in each of the three standard models."""
    outputs = JobOutputs.for_job(spark, "variable_importance", output_dir)
    experiment = Experiment.for_fitting(read_clean_incidents(spark, data_dir), outputs)
    return write_importances(experiment.fit_all(recipes.STANDARD_RECIPES), outputs)


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[Recipe] = recipes.STANDARD_RECIPES,
) -> DataFrame:
    """Rank each model's predictors by the drop in test performance when they are permuted."""
    experiment = _create_experiment(
        spark, data_dir, "permutation_importance", output_dir
    )

    def rank_predictors(recipe: Recipe) -> list[tuple]:
        losses = compute_permutation_losses(
            recipe, experiment.fit(recipe), experiment.side(TEST)
        )
        return [(recipe.name, *loss, rank) for rank, loss in enumerate(losses, start=1)]

    rankings = run_concurrently(
        spark, [partial(rank_predictors, recipe) for recipe in models]
    )
    schema = (
        "model_name string, predictor string, n_test bigint, baseline double, shuffled double, "
        "loss double, rank bigint"
    )
    return experiment.outputs.write_rows(
        "permutation_importance", chain(*rankings), schema
    )


def time_ordered_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = 5,
    model: Recipe = recipes.SUCCESS_FOREST,
) -> DataFrame:
    """Run a walk-forward backtest, scoring each fold with a model trained only on earlier years."""
    outputs = JobOutputs.for_job(spark, "time_ordered_backtest", output_dir)
    labelled_df = read_clean_incidents(spark, data_dir).filter(
        F.col(OUTCOME).isin(0, 1)
    )
    features_df = features_from_incidents(
        labelled_df, ROW_ID, F.col(EVENT_ID).alias(EVENT_TEXT), "iyear"
    )
    folds = outputs.write(
        "model_columns", backtest.with_year_folds(features_df, n_folds), by="fold"
    )
    scores = backtest.score_walk_forward(
        model, folds, ROW_ID, EVENT_TEXT, "iyear", OUTCOME
    )
    written_scores = outputs.write(
        "scores", scores.withColumnRenamed(EVENT_TEXT, EVENT_ID)
    )
    evaluation_df = written_scores.withColumnsRenamed(
        {OUTCOME: "actual", "score": "predicted"}
    )
    outputs.write_rows(
        "folds", backtest.build_fold_report(evaluation_df), backtest.FOLD_REPORT_SCHEMA
    )
    return written_scores


def train_models_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = HIGH_CORRELATION,
    models: Sequence[Recipe] = recipes.STANDARD_RECIPES,
) -> DataFrame:
    """Encode warehouse features, compute correlations, then train, save and evaluate the models.

    Returns each model's labelled rows. Test rows are scored by the saved and reloaded model.
    """
    outputs = JobOutputs.for_job(spark, "train_models_from_warehouse", output_dir)
    features_df = features_from_warehouse(read_exported_tables(spark, data_dir))
    base_experiment = Experiment.on_table(
        features_df, F.col(EVENT_ID).cast("string"), outputs
    )
    store_correlations(
        base_experiment.encoded, outputs.section("correlations"), threshold
    )
    keyed_df = base_experiment.encoded.withColumn(
        "fact", F.struct(EVENT_ID, "weaptype1_txt")
    )
    experiment = Experiment(keyed_df, base_experiment.dictionaries, outputs)

    def train_and_predict(recipe: Recipe) -> DataFrame:
        predictions = experiment.run(recipe, reload=True).predictions
        model_name = F.lit(recipe.name).alias("model_name")
        actual = F.col("actual").cast("bigint")
        return predictions.select(model_name, "fact.*", actual, "split", "predicted")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(train_and_predict, r) for r in models]),
    )


def principal_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_components: int = 6,
) -> DataFrame:
    """Reduce the warehouse's ten predictors with PCA and write the component loadings."""
    outputs = JobOutputs.for_job(spark, "principal_components", output_dir)
    encoded_df, _ = encode_and_write(
        features_from_warehouse(read_exported_tables(spark, data_dir)), outputs
    )
    pca = PrincipalComponents.fit(encoded_df, PREDICTORS)
    outputs.write_rows("loadings", pca.loadings(), LOADINGS_SCHEMA)
    projected_df = pca.project(encoded_df, n_components, EVENT_ID, OUTCOME, TARGET_TYPE)
    return outputs.write("reduced", projected_df)


def save_outcome_model(
    incidents: DataFrame, outputs: JobOutputs, recipe: Recipe = recipes.SUCCESS_BOOSTING
) -> str:
    """Fit a model on the training split of the clean incidents, save it, and return its path."""
    experiment = Experiment.for_fitting(incidents, outputs.section("training"))
    Scorer(experiment.fit(recipe), experiment.dictionaries).save(outputs.path("model"))
    return outputs.path("model")


def score_warehouse_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the boosted outcome model, then reload it and score the warehouse."""
    outputs = JobOutputs.for_job(spark, "score_warehouse_with_saved_model", output_dir)
    scorer = Scorer.load(
        spark, save_outcome_model(read_clean_incidents(spark, data_dir), outputs)
    )
    features_df = outputs.write(
        "model_columns", features_from_warehouse(read_exported_tables(spark, data_dir))
    )
    return outputs.write(
        "scores", scorer.score(features_df, EVENT_ID, "weaptype1_txt", OUTCOME)
    )


def cross_validate_forest_depth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (5, 10, 20),
    n_folds: int = 3,
) -> DataFrame:
    """Return the outcome forest's out-of-fold scores per depth, flagging the best as ``chosen``.

    The best depth has the highest ROC AUC pooled over all folds. The AUCs per depth and per fold
    are also written.
    """
    experiment = _create_experiment(
        spark, data_dir, "cross_validate_forest_depth", output_dir
    )
    outputs = experiment.outputs
    forest_recipe = recipes.SUCCESS_FOREST
    scores = score_out_of_fold(
        forest_recipe, experiment.encoded, F.col(SPLIT_KEY), depths, n_folds
    )
    scores = outputs.write("scores", scores)
    outputs.write("auc_by_fold", compute_roc_auc(scores, ["max_depth", "fold"]))
    auc_by_depth = outputs.write("auc_by_depth", compute_roc_auc(scores, ["max_depth"]))
    best_depth = (
        auc_by_depth.orderBy(F.desc_nulls_last("auc"), "max_depth")
        .limit(1)
        .select("max_depth")
    )
    return scores.select(
        ROW_ID,
        "max_depth",
        F.col(EVENT_TEXT).alias(EVENT_ID),
        OUTCOME,
        "fold",
        F.col("predicted").alias("score"),
        (F.col("max_depth") == best_depth.scalar()).alias("chosen"),
    )


def select_predictors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run backward feature elimination on the outcome forest while its ROC AUC is maintained.

    Returns one row per fit, with the last accepted fit flagged as ``selected``. Selection uses a
    validation subset of the training rows, so its ``test_auc`` compares fairly with the first fit's.
    """
    experiment = _create_experiment(spark, data_dir, "select_predictors", output_dir)
    train_df = experiment.side(TRAIN)
    test_df = experiment.side(TEST)
    is_validation = assign_fold(F.col(SPLIT_KEY), _VALIDATION_FOLDS) == 0
    steps = eliminate_predictors(
        recipes.SUCCESS_FOREST,
        train_df.filter(~is_validation),
        train_df.filter(is_validation),
    )
    selected_step = next(step for step in reversed(steps) if step.accepted)

    def build_row(index: int, step: EliminationStep) -> tuple:
        needs_test_auc = index == 0 or step is selected_step
        test_auc = (
            compute_holdout_auc(step.recipe, step.model, test_df)
            if needs_test_auc
            else None
        )
        step_details = step.dropped, step.reason, list(step.recipe.predictors)
        return (
            index,
            *step_details,
            step.auc,
            step.accepted,
            step is selected_step,
            test_auc,
        )

    schema = (
        "step bigint, dropped string, reason string, predictors array<string>, "
        "validation_auc double, accepted boolean, selected boolean, test_auc double"
    )
    rows = [build_row(index, step) for index, step in enumerate(steps)]
    return experiment.outputs.write_rows("selection", rows, schema)
