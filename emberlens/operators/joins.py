"""Joins that handle skewed keys and lookup tables of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.workspace import SizedTable, session_defaults, stage

ROWS_PER_TASK_SETTING = "spark.emberlens.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# A key outside the 100,000 most frequent accounts for less than 0.001% of the rows, so it needs no salting.
_MAX_SALTED_KEYS = 100_000
_MAX_PUSHDOWN_RANGES = 32


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def _get_partition_count_override(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for ``row_count`` rows, or None if the session's shuffle partitions suffice."""
    num_partitions = math.ceil(row_count / rows_per_task(spark))
    return (
        num_partitions
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def scale_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager:
    """Temporarily size AQE's initial partition count for ``row_count`` rows. Spark coalesces small partitions."""
    num_partitions = _get_partition_count_override(spark, row_count)
    return session_defaults(
        spark,
        {_INITIAL_PARTITIONS_SETTING: str(num_partitions)} if num_partitions else {},
    )


def sized_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_count: int,
    how: str = "inner",
) -> DataFrame:
    """Join two unskewed tables of up to ``row_count`` rows, repartitioning as needed to bound the rows per task."""
    if num_partitions := _get_partition_count_override(left.sparkSession, row_count):
        left, right = (df.repartition(num_partitions, *on) for df in (left, right))
    return left.join(right, list(on), how)


def lookup_join(
    df: DataFrame, lookup_table: SizedTable, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``df`` with ``lookup_table``, which must have at most one row per key. Null keys never match.

    A small lookup table is broadcast. Otherwise ``salted_join`` is used, which requires ``df`` to be a batch DataFrame.
    """
    if lookup_table.is_small:
        return df.join(F.broadcast(lookup_table.frame), list(on), "left")
    return salted_join(df, lookup_table.frame, on, spread_by, "left")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting each skewed key in proportion to its row count in ``df``.

    The salt is a hash of the ``spread_by`` column, so its values should vary within a join key. Pass a
    precomputed ``count`` per key in ``counts`` to save a scan of ``df``.
    """
    salt_counts_df = F.broadcast(
        _compute_salt_counts(df.groupBy(*on).count() if counts is None else counts, on)
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        joined_df = input_df.withColumn("_key_hash", F.xxhash64(*on)).join(
            salt_counts_df, "_key_hash", "left"
        )
        return joined_df.fillna({"_salts": 1}).drop("_key_hash")

    salted_df = with_salt_count(df).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), "_salts")
    )
    replicated_df = with_salt_count(lookup_df).selectExpr(
        "*", "explode(sequence(0L, _salts - 1)) AS _salt"
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _compute_salt_counts(counts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the key hash and number of salts for each skewed key, up to ``_MAX_SALTED_KEYS`` keys."""
    max_rows_per_task = rows_per_task(counts.sparkSession)
    skewed_keys_df = counts.filter(F.col("count") > max_rows_per_task).select(
        F.xxhash64(*on).alias("_key_hash"), "count"
    )
    top_keys_df = skewed_keys_df.orderBy(F.desc("count")).limit(_MAX_SALTED_KEYS)
    return stage(
        top_keys_df.groupBy("_key_hash").agg(
            F.ceil(F.sum("count") / max_rows_per_task).alias("_salts")
        )
    )


def build_range_predicate(df: DataFrame, key: str) -> str:
    """Build a file-skipping predicate from a few ranges that cover every integer ``key`` value in ``df``."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return "false"
    ranges_df = df.groupBy(
        F.expr(f"{key} div {(max_key - min_key) // _MAX_PUSHDOWN_RANGES + 1}")
    ).agg(F.min(key), F.max(key))
    return " OR ".join(
        f"{key} >= {lower} AND {key} <= {upper}"
        for _, lower, upper in ranges_df.dropna().collect()
    )
