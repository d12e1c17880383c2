"""Tests that full-table shuffle parallelism scales with table size, regardless of the session's partition count."""

import pytest
from emberlens.operators import ordering
from emberlens.operators.joins import ROWS_PER_TASK_SETTING
from emberlens.workspace import SizedTable, stage

ROWS_PER_TASK = 100


@pytest.fixture
def few_partitions(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK))
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


def max_group_size(df, group_key):
    return max(n for _, n in df.groupBy(group_key).count().collect())


def test_running_totals_use_bounded_range_partitions(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(ordering, "task_slots", lambda _: 1)
    monkeypatch.setattr(ordering, "_ROWS_PER_RANGE", ROWS_PER_TASK)
    monkeypatch.setattr(
        ordering, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    table = SizedTable(spark.range(1000).selectExpr("id", "0 AS kind"), is_small=False)
    assert (
        ordering.with_running_total(table, ["kind"], ["id"], "1")
        .filter("before = id")
        .count()
        == 1000
    )
    assert max_group_size(staged_dfs[0], "_range") < 1.5 * ROWS_PER_TASK
