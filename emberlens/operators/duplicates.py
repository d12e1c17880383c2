"""Row deduplication."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.sql import (
    to_aliased_columns,
    to_column_map,
    literal_list,
    quoted,
    row_hash,
)
from emberlens.workspace import break_codegen_stage

DISTINCT_ROWS_SETTING = "spark.emberlens.distinctRowsPerTask"
_DEFAULT_DISTINCT_ROWS = 125_000
# Skew is detected from hash bucket counts. Use enough buckets that few other rows collide with the frequent ones.
_BUCKETS_PER_TASK = 64
_MAX_SKEWED_BUCKETS = 10_000


def deduplicate_with_counts(
    df: DataFrame, id_column: str, keep: Collection[str] | None = None
) -> DataFrame:
    """Deduplicate on all columns except the id, keeping the lowest id and the row count as ``copies``.

    Uses an aggregate rather than a window, so a response repeated millions of times is reduced to one row per
    input partition before the shuffle. In a large table, only frequent rows are aggregated map-side: for the rest,
    a task would buffer its whole partition for little gain, so they are first repartitioned into fixed-size tasks.

    If ``keep`` is given, other non-id columns are shuffled as a 128-bit hash and omitted from the result.
    """
    output_columns = [
        name for name in df.columns if keep is None or name in keep or name == id_column
    ]
    hashed_columns = [quoted(name) for name in df.columns if name not in output_columns]
    return _aggregate_duplicates(
        df,
        output_columns,
        id_column,
        "count(*)",
        [row_hash(hashed_columns, seed) for seed in (1, 2) if hashed_columns],
    )


def merge_duplicate_counts(partial_counts_df: DataFrame, id_column: str) -> DataFrame:
    """Merge a union of partial ``deduplicate_with_counts`` results into the result for the whole table."""
    return _aggregate_duplicates(
        partial_counts_df,
        partial_counts_df.drop("copies").columns,
        id_column,
        "sum(copies)",
    )


def _aggregate_duplicates(
    df: DataFrame,
    output_columns: Sequence[str],
    id_column: str,
    count_expr: str,
    hash_exprs: Sequence[str] = (),
) -> DataFrame:
    hash_columns = {f"_hash{index}": expr for index, expr in enumerate(hash_exprs)}
    keys = [
        *hash_columns,
        *(quoted(name) for name in output_columns if name != id_column),
    ]
    agg_exprs = {id_column: f"min({quoted(id_column)})", "copies": count_expr}

    def deduplicate(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            input_df.groupBy(*extra_keys, *keys)
            .agg(*to_aliased_columns(agg_exprs))
            .selectExpr(*map(quoted, output_columns), "copies")
        )

    spark, row_count = df.sparkSession, df.count()
    num_tasks = math.ceil(
        row_count
        / int(spark.conf.get(DISTINCT_ROWS_SETTING, str(_DEFAULT_DISTINCT_ROWS)))
    )
    if num_tasks <= 1 or not keys:
        return deduplicate(df.withColumns(to_column_map(hash_columns)))
    # The _route hash only selects the partition; rows with the same hash are still compared on all keys.
    hashed_df = (
        break_codegen_stage(df)
        .withColumns(to_column_map(hash_columns))
        .withColumn("_route", F.hash(*keys))
    )

    def repartition_and_deduplicate(input_df: DataFrame) -> DataFrame:
        return deduplicate(
            input_df.repartition(
                max(num_tasks, spark.sparkContext.defaultParallelism), "_route"
            ),
            "_route",
        )

    max_skewed_buckets = min(num_tasks, _MAX_SKEWED_BUCKETS)
    bucket_expr = f"pmod(_route, {max_skewed_buckets * _BUCKETS_PER_TASK})"
    skewed_buckets = (
        hashed_df.groupBy(F.expr(bucket_expr))
        .count()
        .filter(F.col("count") > row_count / max_skewed_buckets)
        .collect()
    )
    if not skewed_buckets:
        return repartition_and_deduplicate(hashed_df)
    is_skewed = F.expr(
        f"{bucket_expr} IN ({literal_list(bucket_id for bucket_id, _ in skewed_buckets)})"
    )
    return repartition_and_deduplicate(hashed_df.filter(~is_skewed)).union(
        deduplicate(hashed_df.filter(is_skewed))
    )


def keep_first(
    df: DataFrame, id_column: str, keep: Collection[str] | None = None
) -> DataFrame:
    """Drop duplicate rows, keeping the one with the lowest id."""
    return deduplicate_with_counts(df, id_column, keep).drop("copies")


def keep_latest(df: DataFrame, key_column: str, version_column: str) -> DataFrame:
    """Return the highest-version row for each key. Spark also prunes older rows before the shuffle."""
    window = Window.partitionBy(key_column).orderBy(F.desc(version_column))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )
