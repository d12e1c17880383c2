"""Expressions evaluated on every training pass must support codegen, which Spark SQL lambdas do not."""

import re

from emberlens.learning.preprocessing import CategoricalStats
from emberlens.operators.splits import StratifiedSplit


def test_folds_are_assigned_without_a_lambda(spark, capsys):
    df = spark.range(1000).selectExpr("id AS employee_id", "id % 2 AS label")
    split = StratifiedSplit.fit(df, folds=25)
    split.assign(df).explain()
    assert "lambda" not in capsys.readouterr().out
    assert dict(split.assign(df).groupBy("fold").count().collect()) == {
        0: 200,
        **dict.fromkeys(range(1, 26), 32),
    }
    assert split.assign(df.selectExpr("employee_id", "2 AS label")).first().fold is None


def test_low_cardinality_columns_are_one_hot_encoded_without_a_lambda(spark, capsys):
    df = spark.range(1).selectExpr("explode(array('0', NULL, 'unseen')) AS answer")
    for count in (3, 100):
        stats = CategoricalStats(
            {"answer": "1"}, {"answer": list(map(str, range(count)))}
        )
        encoded_df = df.selectExpr(f"{stats.one_hot('answer')} AS slots")
        encoded_df.explain()
        assert ("lambda" in capsys.readouterr().out) == (count == 100)
        assert [row.slots for row in encoded_df.collect()] == [
            [i == hot for i in range(count)] for hot in (0, 1, None)
        ]
