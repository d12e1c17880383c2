"""Candidate classifiers. All are fitted with class-balanced weights and output class probabilities."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.learning.blocks import MarginFunction, linear_margins
from emberlens.learning.boosting import fit_boosted_trees
from emberlens.learning.forest import ForestModel, fit_forest
from emberlens.learning.margin_model import MarginModel
from emberlens.learning.newton import LinearModel, fit_by_newton
from emberlens.learning.training_data import Matrix
from emberlens.learning.tree_growth import Boosting
from emberlens.operators.splits import SEED
from emberlens.workspace import run_concurrently

_COLUMNS = {
    "labelCol": "class",
    "weightCol": "weight",
    "predictionCol": "",
    "rawPredictionCol": "",
}
# A Spark ML fit makes a few hundred passes; below this many rows per task, scheduling overhead dominates.
_ROWS_PER_TASK = 40_000
# Newton's method aggregates a Hessian, whose size is quadratic in the number of coefficients.
_MOST_NEWTON_COEFFICIENTS = 1_000
# Weighted sums of features up to this magnitude do not overflow.
_LARGEST_FEATURE = 1e290


def _to_ml_dataset(rows: DataFrame, num_classes: int) -> DataFrame:
    """Convert rows to Spark ML's input format. The label metadata preserves classes that have no rows."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    label = F.col("class").cast("double").alias("class", metadata=label_metadata)
    return rows.select(label, "weight", array_to_vector("features").alias("features"))


@dataclass(frozen=True)
class Logistic:
    """Multinomial logistic regression: minimises ``c`` times the weighted log loss plus half the squared weights.

    Uses Spark ML, whose many cheap passes suit single-task datasets and very wide models, or else Newton's method.
    """

    c: float = 3.0
    max_iterations: int = 2000
    tolerance: float = 1e-6

    def fit(
        self, rows: DataFrame, size: int, num_classes: int
    ) -> LogisticRegressionModel | LinearModel:
        num_partitions = math.ceil(size / _ROWS_PER_TASK)
        if num_partitions > 1:
            [num_features] = rows.select(F.size("features")).first()
            if num_classes * (num_features + 1) <= _MOST_NEWTON_COEFFICIENTS:
                return fit_by_newton(
                    rows,
                    num_features,
                    num_classes,
                    self.c,
                    self.max_iterations,
                    self.tolerance,
                )
        # Spark divides the loss by the total weight, and balanced weights sum to the row count.
        estimator = LogisticRegression(
            family="multinomial",
            regParam=1 / (self.c * size),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            **_COLUMNS,
        )
        # Repartition rather than coalesce, so the upstream feature computation still uses all cores.
        return estimator.fit(
            _to_ml_dataset(rows, num_classes).repartition(num_partitions)
        )

    def convergence(
        self, model: LogisticRegressionModel | LinearModel
    ) -> dict[str, int | bool]:
        """Return the iteration count and whether the fit converged.

        The optimiser can also stop early on failure, so convergence requires a stable loss.
        """
        history = (
            model.getOrDefault("losses")
            if isinstance(model, LinearModel)
            else model.summary.objectiveHistory
        )
        iterations = len(history) - 1
        last_losses = history[-2:]
        is_loss_stable = math.isclose(
            last_losses[0], last_losses[-1], rel_tol=self.tolerance
        )
        return {
            "iterations": iterations,
            "converged": is_loss_stable and iterations < self.max_iterations,
        }


@dataclass(frozen=True)
class RandomForest:
    """Random forest. Uses Spark ML for single-task datasets and trains from staged blocks for larger ones."""

    trees: int = 40
    max_depth: int = 8
    min_leaf_rows: int = 20
    seed: int = SEED

    def fit(
        self, rows: DataFrame, size: int, num_classes: int
    ) -> RandomForestClassificationModel | ForestModel:
        if size > _ROWS_PER_TASK:
            return fit_forest(
                rows,
                size,
                num_classes,
                self.trees,
                self.max_depth,
                self.min_leaf_rows,
                self.seed,
            )
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=min(self.min_leaf_rows, size),
            seed=self.seed,
            **_COLUMNS,
        )
        return estimator.fit(_to_ml_dataset(rows, num_classes))


Learner = Logistic | RandomForest | Boosting

# Hyperparameters of the two boosted candidates when tuning is disabled.
_FIXED_BOOSTING = {
    "boosted_trees": Boosting(
        max_rounds=800, learning_rate=0.02, max_depth=8, min_leaf_rows=25
    ),
    "sampled_trees": Boosting(
        max_rounds=800, learning_rate=0.02, max_depth=8, row_share=0.8, column_share=0.8
    ),
}


def get_boosting_presets(stopping_share: float, min_gain: float) -> dict[str, Boosting]:
    early_stopping = {"stopping_share": stopping_share, "min_gain": min_gain}
    return {
        name: replace(preset, **early_stopping)
        for name, preset in _FIXED_BOOSTING.items()
    }


def fit_all(
    requests: Sequence[tuple[Learner, Matrix]],
    seed: int = SEED,
    trials_only: bool = False,
) -> list[Transformer]:
    """Fit one model per request. Boosted models share passes over the data; the others are fitted concurrently."""
    boosting_requests = [
        (learner, matrix)
        for learner, matrix in requests
        if isinstance(learner, Boosting)
    ]
    other_fits = [
        partial(learner.fit, matrix.fitted, matrix.size, len(matrix.classes))
        for learner, matrix in requests
        if not isinstance(learner, Boosting)
    ]
    spark = requests[0][1].fitted.sparkSession
    boosted_models, *other_models = run_concurrently(
        spark,
        [partial(fit_boosted_trees, boosting_requests, seed, trials_only), *other_fits],
    )
    return [
        (boosted_models if isinstance(learner, Boosting) else other_models).pop(0)
        for learner, _ in requests
    ]


def fit_ensemble_members(
    learners: Mapping[str, Learner], matrix: Matrix, seed: int = SEED
) -> dict[str, Transformer]:
    return dict(
        zip(
            learners,
            fit_all([(learner, matrix) for learner in learners.values()], seed),
            strict=True,
        )
    )


def with_probabilities(rows: DataFrame, models: Mapping[str, Transformer]) -> DataFrame:
    """Replace the ``features`` array with one class probability array per model, named after the model."""
    numpy_models = {
        name: model for name, model in models.items() if isinstance(model, MarginModel)
    }
    # Score these models in one projection so the features are transferred to Python only once.
    scored_df = rows.withColumns(
        {
            name: model.probabilities(F.col("features"))
            for name, model in numpy_models.items()
        }
    ).withColumn("features", array_to_vector(_clip_features(F.col("features"))))
    for name, model in models.items():
        if name not in numpy_models:
            scored_df = model.transform(scored_df).select(
                *scored_df.columns, vector_to_array("probability").alias(name)
            )
    return scored_df.select(
        *(name for name in rows.columns if name != "features"), *models
    )


def _clip_features(features: Column) -> Column:
    limit = F.lit(_LARGEST_FEATURE)
    clipped = F.transform(
        features, lambda value: F.greatest(F.least(value, limit), -limit)
    )
    return F.when(
        F.greatest(F.array_max(features), -F.array_min(features)) > limit, clipped
    ).otherwise(features)


def get_margin_function(model: LogisticRegressionModel | MarginModel) -> MarginFunction:
    if isinstance(model, MarginModel):
        return model.margins()
    return partial(linear_margins, *get_coefficients(model))


def get_coefficients(
    model: LogisticRegressionModel | LinearModel,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight matrix (classes by features) and intercepts of a logistic model from either solver."""
    if isinstance(model, LinearModel):
        return np.array(model.getOrDefault("weights")), np.array(
            model.getOrDefault("intercepts")
        )
    return model.coefficientMatrix.toArray(), model.interceptVector.toArray()
