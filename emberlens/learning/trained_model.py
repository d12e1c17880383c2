"""A trained model ready for scoring: its preprocessor, ensemble members and voting weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from emberlens.functions.features import with_derived_features
from emberlens.functions.probabilities import (
    RISK_SCORE_EXPR,
    level_probabilities,
    argmax_class_from_array,
)
from emberlens.functions.sql import Scalar
from emberlens.learning.learners import with_probabilities
from emberlens.learning.preprocessing import Preprocessor
from emberlens.operators.stored_model import StoredModel
from emberlens.operators.voting import Weights, combine_probability_arrays
from emberlens.schema import LEVEL_COLUMN, REQUEST_ID
from emberlens.sources import files
from emberlens.sources.documents import publish_document, read_document
from emberlens.sources.tables import require_columns
from emberlens.sources.versions import current_version
from emberlens.workspace import run_concurrently


@dataclass(frozen=True)
class TrainedModel:
    """A fitted preprocessor and ensemble. The training run's ``target`` and ``seed`` suffice to rebuild the holdout."""

    name: str
    target: str
    seed: int
    preprocessor: Preprocessor
    members: Mapping[str, Transformer]
    weights: Weights | None = None

    @property
    def classes(self) -> Sequence[Scalar]:
        return self.preprocessor.classes

    def classify(self, features_df: DataFrame) -> DataFrame:
        """Replace preprocessed ``features`` with ``probabilities`` in class order and the ``predicted`` class."""
        ensemble_expr = combine_probability_arrays(
            list(self.members), len(self.classes), self.weights
        )
        scored_df = with_probabilities(features_df, self.members).selectExpr(
            "*", f"{ensemble_expr} AS probabilities"
        )
        prediction_expr = argmax_class_from_array("probabilities", self.classes)
        return scored_df.drop(*self.members).selectExpr(
            "*", f"{prediction_expr} AS predicted"
        )

    def predict(self, df: DataFrame, id_column: str) -> DataFrame:
        """Preprocess and ``classify`` a DataFrame that contains the model's input columns."""
        require_columns(df.columns, self.preprocessor.inputs.order, "The input")
        return self.classify(self.preprocessor.with_features(df, id_column))

    def score(self, answers_df: DataFrame, id_column: str = REQUEST_ID) -> DataFrame:
        """Add the probability of each level, the ``predicted`` level and the ``risk_score`` to raw answers."""
        if self.target != LEVEL_COLUMN:
            raise ValueError(
                f"Risk scores need a model of {LEVEL_COLUMN}, but this one predicts {self.target}."
            )
        predictions_df = self.predict(with_derived_features(answers_df), id_column)
        by_level_df = predictions_df.selectExpr(
            *answers_df.columns, *level_probabilities("probabilities"), "predicted"
        )
        return by_level_df.selectExpr("*", f"{RISK_SCORE_EXPR} AS risk_score")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to a directory from ``new_version``, which publishes all its artefacts atomically."""
        metadata = {
            "name": self.name,
            "target": self.target,
            "seed": self.seed,
            "members": list(self.members),
            "weights": self.weights,
            "classes": self.classes,
            "feature_order": self.preprocessor.inputs.order,
        }
        writer = PipelineModel(list(self.members.values())).write().session(spark)
        run_concurrently(
            spark,
            [
                lambda: writer.save(f"{model_dir}/members"),
                lambda: self.preprocessor.save(spark, model_dir),
            ],
        )
        publish_document(spark, metadata, model_dir, "model")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TrainedModel:
        model_dir = current_version(spark, model_dir)
        metadata = read_document(spark, model_dir, "model")
        files.require_artefact(spark, f"{model_dir}/members")
        reader = PipelineModel.read().session(spark)
        preprocessor, pipeline_model = run_concurrently(
            spark,
            [
                lambda: Preprocessor.load(spark, model_dir),
                lambda: reader.load(f"{model_dir}/members"),
            ],
        )
        members = dict(zip(metadata["members"], pipeline_model.stages, strict=True))
        return cls(
            metadata["name"],
            metadata["target"],
            metadata["seed"],
            preprocessor,
            members,
            metadata["weights"],
        )


def load_scorer(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> TrainedModel | StoredModel:
    """Load the trained model from ``model_dir`` if given, otherwise the stored ensemble from ``data_dir``."""
    return (
        TrainedModel.load(spark, model_dir)
        if model_dir
        else StoredModel.load(spark, data_dir)
    )
