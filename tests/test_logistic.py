"""Tests for logistic regression on synthetic features."""

import numpy as np
import pyarrow as pa
import pytest

from emberlens.learning.blocks import softmax
from emberlens.learning.learners import (
    Logistic,
    get_margin_function,
    with_probabilities,
)

ROW_COUNT = 300


def make_training_df(spark, features, labels):
    table = pa.table(
        {
            "id": range(len(labels)),
            "class": labels,
            "features": np.transpose(features).tolist(),
        }
    )
    return spark.createDataFrame(table).selectExpr("*", "1D AS weight")


def predicted(df, model):
    return np.array(
        [row.p for row in with_probabilities(df, {"p": model}).orderBy("id").collect()]
    ).T


@pytest.fixture(scope="module")
def fitted(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2, ROW_COUNT))
    labels = np.digitize(
        2 * (features[0] - features[1]) + rng.normal(size=ROW_COUNT), [-1, 1]
    )
    return (
        features,
        labels,
        Logistic().fit(make_training_df(spark, features, labels), ROW_COUNT, 3),
    )


def test_probabilities_match_softmax_of_margins(spark, fitted):
    features, labels, model = fitted
    assert predicted(make_training_df(spark, features, labels), model) == pytest.approx(
        softmax(get_margin_function(model)(features))
    )


def test_probabilities_sum_to_one_for_extreme_features_with_opposing_weights(
    spark, fitted
):
    extreme_features = np.tile([np.inf, -np.inf, 1.7e308], (2, 1))
    assert predicted(
        make_training_df(spark, extreme_features, [0, 0, 0]), fitted[2]
    ).sum(axis=0) == pytest.approx(1)
