"""Tests that streaming results match batch results regardless of arrival order, restarts and replayed batches."""

import random

import pytest

from emberlens.plans.cleaning_sql import DEDUP_RESPONSES
from emberlens.plans.ingest_sql import CSV_REJECTED_LINES
from emberlens.streaming import jobs
from emberlens.streaming.tables import MAX_CHANGES_SETTING, MergeTable
from tests import made_up

SOURCES = {
    "stream_score_requests": "risk_requests",
    "stream_daily_warnings": "risk_requests",
    "stream_ingest_csv": "survey_lines",
    "stream_dedup_responses": "survey_responses",
    "stream_level_shares": "survey_responses",
    "stream_numeric_profile": "survey_responses",
    "stream_vote_confusion": "member_scores",
}


def remove_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    [commits_dir] = output_dir.glob("checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def test_merge_table_is_idempotent_and_ignores_partial_writes(spark, tmp_path):
    batch_df = spark.range(3, numPartitions=1).selectExpr("id", "1L AS n")
    table = MergeTable(
        str(tmp_path),
        batch_df.limit(0),
        lambda df: df.groupBy("id").sum("n").toDF("id", "n"),
    )
    assert table.read().collect() == []
    for batch_id in (0, 0, 1, 1, 2, 3, 3):
        table.add(batch_df, batch_id)
    batch_df.write.parquet(str(tmp_path / "snapshots" / "batch=4"))
    (tmp_path / "snapshots" / "batch=4" / "_SUCCESS").unlink()
    assert dict(table.read().collect()) == {0: 4, 1: 4, 2: 4}
    table.add(batch_df, 4)
    assert dict(table.read().collect()) == {0: 5, 1: 5, 2: 5}
    assert len(table.read().inputFiles()) < 5


def test_merge_table_limits_retained_directories(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_CHANGES_SETTING, "2")
    batch_df = session.range(20_000, numPartitions=1).selectExpr("id", "1L AS n")
    table = MergeTable(
        str(tmp_path),
        batch_df.limit(0),
        lambda df: df.groupBy("id").sum("n").toDF("id", "n"),
    )
    for batch_id in range(15):
        table.add(batch_df.filter("id = 0") if batch_id else batch_df, batch_id)
        assert (
            len(list(tmp_path.glob("snapshots/*"))) <= 2
            and len(list(tmp_path.glob("changes/*"))) <= 4
        )
    assert table.read().selectExpr("count(*)", "max(n)").first() == (20_000, 15)


def test_scoring_stream_does_not_start_without_a_model(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, survey_responses=[], risk_requests=[])
    with pytest.raises(FileNotFoundError, match="stored model"):
        jobs.stream_score_requests(spark, data_dir)
    with pytest.raises(ValueError, match="no terms"):
        jobs.stream_score_requests(
            spark, made_up.write_tables(tmp_path, model_terms=[])
        )
