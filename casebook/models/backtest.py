"""Walk-forward backtesting: evaluate a model on later years than it was trained on.

A random split leaks the test period into training. Instead, the years are split into consecutive
folds, and each fold is scored by a model trained only on earlier folds.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.concurrency import run_concurrently
from casebook.models.features import CODED_COLUMNS
from casebook.models.recipes import Recipe
from casebook.models.scoring import Scorer
from casebook.models.selection import compute_roc_auc
from casebook.models.training import fit
from casebook.operators.dictionaries import encode, fit_dictionaries
from casebook.sources.scratch import pin

FOLD_REPORT_SCHEMA = (
    "fold bigint, train_years array<bigint>, test_years array<bigint>, n_train bigint, "
    "n_test bigint, auc double"
)


def with_year_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Filter to years 1 to 9999 and add a ``fold`` column that splits the distinct years evenly."""
    valid_df = df.filter(F.col("iyear").between(1, 9999))
    years = sorted(year for (year,) in valid_df.select("iyear").distinct().collect())
    year_index = (
        F.array_position(F.lit(years).cast("array<bigint>"), F.col("iyear")) - 1
    )
    return valid_df.withColumn(
        "fold", F.floor(F.try_divide(n_folds * year_index, F.lit(len(years))))
    )


def score_walk_forward(
    recipe: Recipe, df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Score an unencoded modelling table, returning ``passthrough_columns``, ``fold`` and ``score``.

    The dictionaries are also fitted only on earlier folds. Fold 0 has no training data, so its
    score is null.
    """
    fold = F.col("fold")

    def score_fold(fold_id: int) -> DataFrame:
        train_df = df.filter(fold < fold_id)
        dictionaries = pin(fit_dictionaries(train_df, CODED_COLUMNS))
        scorer = Scorer(
            fit(recipe, encode(train_df, dictionaries, CODED_COLUMNS)), dictionaries
        )
        return pin(
            scorer.score(df.filter(fold == fold_id), *passthrough_columns, "fold")
        )

    test_folds = df.filter(fold > 0).select(fold).distinct().collect()
    scored_dfs = run_concurrently(
        df.sparkSession, [partial(score_fold, n) for (n,) in test_folds], at_once=2
    )
    first_fold_df = df.filter(fold == 0).select(*passthrough_columns, fold)
    return reduce(
        DataFrame.union,
        scored_dfs,
        first_fold_df.withColumn("score", F.lit(None).cast("double")),
    )


def build_fold_report(scores: DataFrame) -> list[tuple]:
    """Build ``FOLD_REPORT_SCHEMA`` rows from ``fold``, ``iyear``, ``actual`` and ``predicted``."""
    auc_by_fold = dict(
        compute_roc_auc(scores.filter("fold > 0"), ["fold"])
        .select("fold", "auc")
        .collect()
    )
    fold_stats_df = scores.groupBy("fold").agg(
        F.sort_array(F.collect_set("iyear")), F.count("*")
    )
    rows, train_years, n_train = [], [], 0
    for fold, test_years, n_test in sorted(fold_stats_df.collect()):
        rows.append(
            (fold, train_years, test_years, n_train, n_test, auc_by_fold.get(fold))
        )
        train_years = train_years + test_years
        n_train = n_train + n_test
    return rows[1:]
