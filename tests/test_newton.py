"""Tests for logistic regression on tables too large for one task, using nearly collinear synthetic features."""

from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from emberlens.learning import learners
from emberlens.learning.blocks import lists_to_matrix, softmax
from emberlens.learning.learners import (
    Logistic,
    get_margin_function,
    with_probabilities,
)

ROW_COUNT = 45_000


@pytest.fixture(scope="module")
def rows(spark):
    random_df = spark.range(ROW_COUNT, numPartitions=3).selectExpr(
        "id", "randn(1) AS a", "randn(20) AS b", "randn(300) AS e"
    )
    return random_df.selectExpr(
        "id",
        "array(a, a + b / 50, exp(b), 0D) AS features",
        "int(2 * a + b + e > -1) + int(2 * a + b + e > 1) AS class",
        "0.5D + id % 2 AS weight",
    )


@pytest.fixture(scope="module")
def model(rows):
    return Logistic().fit(rows, ROW_COUNT, 3)


def test_distributed_fit_does_not_cache_rows(spark, rows):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    count_before = get_cached_rdds().size()
    counts_during = []
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(Logistic(max_iterations=2).fit, rows, ROW_COUNT, 3)
        while wait([future], timeout=0.02).not_done:
            counts_during.append(get_cached_rdds().size())
    assert max(counts_during) <= count_before
    assert Logistic(max_iterations=2).convergence(future.result()) == {
        "iterations": 2,
        "converged": False,
    }


def test_distributed_fit_converges_to_spark_ml_solution_in_few_iterations(
    rows, model, monkeypatch
):
    convergence = Logistic().convergence(model)
    assert convergence["converged"] and convergence["iterations"] <= 12

    monkeypatch.setattr(learners, "_MOST_NEWTON_COEFFICIENTS", 0)
    spark_ml_model = Logistic(tolerance=1e-14).fit(rows, ROW_COUNT, 3)
    features = np.eye(4, 5)
    assert (
        Logistic().convergence(spark_ml_model)["iterations"]
        == spark_ml_model.summary.totalIterations
    )
    assert get_margin_function(model)(features) == pytest.approx(
        get_margin_function(spark_ml_model)(features), abs=2e-3
    )


def test_empty_class_keeps_its_index_with_near_zero_probability(rows):
    probabilities = softmax(
        get_margin_function(Logistic().fit(rows, ROW_COUNT, 4))(np.zeros((4, 1)))
    )
    assert len(probabilities) == 4 and probabilities[3] < 1e-5


def test_save_and_load_preserves_predictions(rows, model, tmp_path):
    PipelineModel([model]).save(str(tmp_path / "model"))
    [loaded_model], sample_df = PipelineModel.load(
        str(tmp_path / "model")
    ).stages, rows.filter("id < 50")
    actual = lists_to_matrix(
        with_probabilities(sample_df, {"p": loaded_model}).toArrow()["p"]
    )
    assert actual == pytest.approx(
        softmax(
            get_margin_function(model)(lists_to_matrix(sample_df.toArrow()["features"]))
        )
    )
