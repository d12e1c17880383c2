from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from emberlens.llm.sharding import (
    assign_shards,
    equal_shards,
    find_moved_records,
    assign_shard,
    write_shards,
)
from tests.comparison import collect_rows
from tests.llm.corpora import (
    make_corpus,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

KEY_COUNT = 40_000


@pytest.fixture(scope="module")
def records(spark):
    return spark.range(KEY_COUNT).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(records):
    sizes = dict(
        records.groupBy(assign_shard(F.col("doc_id"), {0: 1, 3: 2, 4: 0, 9: 5}))
        .count()
        .collect()
    )
    assert sizes == pytest.approx(
        {0: KEY_COUNT / 8, 3: KEY_COUNT / 4, 9: 5 * KEY_COUNT / 8}, rel=0.04
    )


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (equal_shards(9), "to_shard", 8, 1 / 9),
        ({**equal_shards(8), 2: 0}, "from_shard", 2, 1 / 8),
        ({**equal_shards(8), 5: 3}, "to_shard", 5, 3 / 10 - 1 / 8),
    ],
)
def test_resharding_minimizes_data_movement(records, after, side, shard, share):
    moved_counts = dict(
        find_moved_records(records, equal_shards(8), after)
        .groupBy(side)
        .count()
        .collect()
    )
    assert moved_counts == pytest.approx({shard: share * KEY_COUNT}, rel=0.05)


def test_shard_assignment_is_independent_of_key_type(records):
    int_shard, str_shard = (
        assign_shard(F.col("doc_id").cast(dtype), equal_shards(16))
        for dtype in ("int", "string")
    )
    assert records.filter(int_shard != str_shard).isEmpty()


def test_slots_are_contiguous_and_ordered_by_key_with_edge_case_rows(session):
    rows = (
        [(i, "text") for i in range(200)]
        + [(7, "text")] * 30
        + [(None, ""), (None, None), (-1, "long " * 500_000)]
    )
    docs = with_conflicting_columns(make_corpus(session, rows)).withColumn(
        "slot", F.lit("stale")
    )
    actual = collect_rows(assign_shards(docs, equal_shards(3)))
    keys_by_shard = defaultdict(list)
    for row in sorted(actual, key=lambda row: row["slot"]):
        assert row["slot"] == len(keys_by_shard[row["shard"]])
        keys_by_shard[row["shard"]].append(
            -99 if row["doc_id"] is None else row["doc_id"]
        )
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert all(keys == sorted(keys) for keys in keys_by_shard.values())
    assert sum(len(set(keys)) for keys in keys_by_shard.values()) == 202


def test_written_shards_contain_assigned_records(spark, tmp_path):
    docs = make_corpus(spark, ["text"] * 50)
    output_dir = str(tmp_path / "shards")
    write_shards(docs, output_dir, equal_shards(4))
    expected_df = assign_shards(docs, equal_shards(4)).drop("slot")
    assert sorted(spark.read.parquet(output_dir).collect()) == sorted(
        expected_df.collect()
    )


def test_handles_empty_input(session):
    assert assign_shards(make_corpus(session, []), equal_shards(2)).isEmpty()


@pytest.mark.parametrize("shards", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        assign_shard(F.lit(1), shards)
