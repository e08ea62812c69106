"""Model definitions: the target, learner and hyperparameters of each model in the analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.models.boosting import Boosting
from casebook.models.features import OUTCOME, PREDICTORS, TARGET_TYPE
from casebook.models.forest import Forest
from casebook.schema import SEED


class TaskType(Enum):
    """The type of prediction a model produces."""

    PROBABILITY = "probability"
    CLASS = "class"
    NUMBER = "number"


@dataclass(frozen=True)
class Recipe:
    """A model specification: learner, hyperparameters, target and predictors.

    A ``balanced`` recipe gives both classes of a binary target the same total weight.
    """

    name: str
    task: TaskType
    target: str
    learner: type[Forest | Boosting]
    settings: Mapping[str, Any]
    balanced: bool = False
    predictors: Sequence[str] = PREDICTORS

    def tuned(self, **settings: Any) -> Recipe:
        """Return a copy with the given hyperparameters overridden."""
        return replace(self, settings={**self.settings, **settings})

    def without(self, predictor: str) -> Recipe:
        """Return a copy with ``predictor`` removed."""
        return replace(
            self, predictors=[name for name in self.predictors if name != predictor]
        )

    def labelled(self, encoded_df: DataFrame) -> DataFrame:
        """Filter to rows with a valid target and add it as the double column ``actual``."""
        target = F.col(self.target)
        has_label = (
            target.isin(0, 1)
            if self.task is TaskType.PROBABILITY
            else target.isNotNull()
        )
        return encoded_df.filter(has_label).withColumn("actual", target.cast("double"))


# Only depth limits tree size: at most about a million leaves, and at most one per training row.
FOREST_PARAMS = {"numTrees": 50, "maxDepth": 20, "seed": SEED}
# minInfoGain prevents spurious splits caused by rounding errors in equal residuals.
BOOSTING_PARAMS = {
    "maxIter": 200,
    "maxDepth": 5,
    "stepSize": 0.1,
    "seed": SEED,
    "minInstancesPerNode": 10,
    "minInfoGain": 1e-12,
}

SUCCESS_FOREST = Recipe(
    "forest_success_classifier",
    TaskType.PROBABILITY,
    OUTCOME,
    Forest,
    FOREST_PARAMS,
    balanced=True,
)
SUCCESS_BOOSTING = Recipe(
    "boosted_success_classifier",
    TaskType.PROBABILITY,
    OUTCOME,
    Boosting,
    BOOSTING_PARAMS,
)
TARGET_CODE_FOREST = Recipe(
    "forest_target_regressor", TaskType.NUMBER, TARGET_TYPE, Forest, FOREST_PARAMS
)
TARGET_CODE_BOOSTING = Recipe(
    "boosted_target_regressor", TaskType.NUMBER, TARGET_TYPE, Boosting, BOOSTING_PARAMS
)
TARGET_CLASS_FOREST = Recipe(
    "forest_target_classifier", TaskType.CLASS, TARGET_TYPE, Forest, FOREST_PARAMS
)

STANDARD_RECIPES = (SUCCESS_FOREST, TARGET_CODE_FOREST, SUCCESS_BOOSTING)
