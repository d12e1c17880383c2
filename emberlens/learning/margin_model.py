"""Base class for models that are scored with NumPy."""

from __future__ import annotations

from abc import abstractmethod

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.learning.blocks import (
    MarginFunction,
    lists_to_matrix,
    softmax,
    matrix_to_lists,
)


class MarginModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that computes a ``probability`` vector from the ``features`` vector, like Spark ML classifiers."""

    @abstractmethod
    def margins(self) -> MarginFunction:
        """Return a function that computes the model's margins and can run on executors."""

    def probabilities(self, features: Column) -> Column:
        """Return an array column of class probabilities for an array column of features."""
        margin_fn = self.margins()

        def predict(batch: pa.Array) -> pa.Array:
            return matrix_to_lists(softmax(margin_fn(lists_to_matrix(batch))))

        return F.arrow_udf(predict, "array<double>")(features)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "probability",
            array_to_vector(self.probabilities(vector_to_array("features"))),
        )
