"""Weighted rendezvous hashing: each key is scored against every shard and assigned to the highest-scoring one.

A score depends only on the key, the shard id and the shard weight. Adding a shard or raising its weight only moves
records into that shard, and removing a shard or lowering its weight only moves records out of it. No others move.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.functions.sql import literal, quoted
from emberlens.llm.frames import let, unwrap_struct, wrap_in_struct
from emberlens.operators.ordering import with_position
from emberlens.workspace import releasing_stages

ShardWeights = Mapping[int, float]
"""Mapping from shard id to weight. Keys are distributed in proportion to the weights."""


def equal_shards(count: int) -> ShardWeights:
    return dict.fromkeys(range(count), 1.0)


def assign_shard(key: Column, shards: ShardWeights) -> Column:
    """Return the shard id for a key. Keys are hashed as strings, so 7 and '7' share a shard; null is a distinct key."""
    if not any(shards.values()) or not all(
        0 <= weight < math.inf for weight in shards.values()
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )
    candidates_sql = ", ".join(
        f"({shard} AS shard, {literal(float(w))} AS weight)"
        for shard, w in shards.items()
        if w
    )

    def score_shard(key_hash: Column, candidate: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, candidate["shard"]), 12) + 0.5
        ) / float(1 << 52)
        return F.struct(
            (F.log(uniform) / candidate["weight"]).alias("bid"),
            candidate["shard"].alias("shard"),
        )

    def select_shard(key_hash: Column) -> Column:
        return F.array_max(
            F.transform(
                F.expr(f"array({candidates_sql})"), lambda x: score_shard(key_hash, x)
            )
        )["shard"]

    return let(F.xxhash64(key.cast("string")), select_shard)


@releasing_stages
def assign_shards(
    records: DataFrame, shards: ShardWeights, key: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its zero-based position within the shard in key order, nulls first.

    Records with the same key get the same shard and consecutive slots. Shards too large for one task are
    split into key ranges for numbering. Empty input produces empty output.
    """
    key_col = F.col(quoted(key))
    numbered = with_position(
        wrap_in_struct(records, key=key_col, shard=assign_shard(key_col, shards)),
        ["shard"],
        ["key"],
    )
    return unwrap_struct(numbered, shard=F.col("shard"), slot=F.col("position") - 1)


def find_moved_records(
    records: DataFrame, before: ShardWeights, after: ShardWeights, key: str = "doc_id"
) -> DataFrame:
    """Return the records that move during resharding, with ``from_shard`` and ``to_shard`` columns."""
    shard_cols = {
        "from_shard": assign_shard(F.col(quoted(key)), before),
        "to_shard": assign_shard(F.col(quoted(key)), after),
    }
    return records.withColumns(shard_cols).filter("from_shard != to_shard")


def write_shards(
    records: DataFrame, folder: str, shards: ShardWeights, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by ``shard``. The files in each partition hold ascending key ranges."""
    sharded = records.withColumn("shard", assign_shard(F.col(quoted(key)), shards))
    ordered = sharded.repartitionByRange("shard", quoted(key)).sortWithinPartitions(
        "shard", quoted(key)
    )
    ordered.write.partitionBy("shard").parquet(folder)
