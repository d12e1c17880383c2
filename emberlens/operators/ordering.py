"""Running totals, row numbers and top-N rows for groups that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.sql import to_aliased_columns
from emberlens.workspace import SizedTable, stage, task_slots

SortOrder = Sequence[Column | str]

_RANGES_PER_CORE = 4
_ROWS_PER_RANGE = 2_000_000
_TOP_ROW_LANES = 256


def with_running_total(
    table: SizedTable,
    by: Sequence[str],
    order: SortOrder,
    weight: str,
    ranks: Sequence[str] = (),
    **extra_sums: str,
) -> DataFrame:
    """Add each group's exclusive running sum of ``weight`` as ``before``, plus its ``total`` and ``extra_sums``.

    ``order`` must have no ties within a group. A small table uses a plain window. A large one is
    range-partitioned; each range is summed independently and offset by the total of the preceding ranges,
    so no task processes more than one range of a group. If ``ranks`` (SQL expressions over ``total``) is given,
    ranges containing none of those ranks are not sorted and their ``before`` is null.
    """
    sum_exprs = {"total": weight, **extra_sums}
    if table.is_small:
        return _with_window_sums(table.frame, by, order, weight, sum_exprs)

    min_ranges = _RANGES_PER_CORE * task_slots(table.frame.sparkSession)
    num_ranges = max(min_ranges, math.ceil(table.frame.count() / _ROWS_PER_RANGE))
    # Range boundaries are sampled, so stage the result to give all downstream reads the same partitioning.
    partitioned_df = stage(
        table.frame.repartitionByRange(num_ranges, *by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_totals_df = partitioned_df.groupBy(*by, "_range").agg(
        *to_aliased_columns(
            {f"_{name}": f"sum({expr})" for name, expr in sum_exprs.items()}
        )
    )
    # A struct join key is null-safe, so groups with a null key also match their offsets.
    join_key = F.struct(*by, "_range").alias("_piece")
    needs_sort = (
        " OR ".join(f"{rank} BETWEEN before AND before + _total" for rank in ranks)
        or "true"
    )
    offsets_df = _with_window_sums(
        range_totals_df,
        by,
        ["_range"],
        "_total",
        {name: f"_{name}" for name in sum_exprs},
    ).select(
        join_key,
        *to_aliased_columns({"_offset": "before", "_matters": needs_sort}),
        *sum_exprs,
    )
    joined_df = partitioned_df.select("*", join_key).join(stage(offsets_df), "_piece")
    ranked_df = _with_window_sums(
        joined_df.filter("_matters"), ["_range", *by], order, weight, {}
    )
    return (
        ranked_df.withColumn("before", F.expr("before + _offset"))
        .unionByName(joined_df.filter("NOT _matters"), allowMissingColumns=True)
        .drop("_piece", "_range", "_offset", "_matters")
    )


def _with_window_sums(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    weight: str,
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_sum = F.sum(F.expr(weight)).over(running_window) - F.expr(weight)
    return df.withColumns(
        {
            "before": preceding_sum,
            **{
                name: F.sum(F.expr(expr)).over(full_window)
                for name, expr in sum_exprs.items()
            },
        }
    )


def with_position(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Add a one-based row number per group as ``position``. Scales to groups of any size."""
    running_counts_df = with_running_total(SizedTable.staged(df), by, order, weight="1")
    return running_counts_df.withColumn("position", F.expr("before + 1")).drop(
        "before", "total"
    )


def top_rows(
    df: DataFrame, by: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based ``position``.

    Spark keeps ``limit`` rows per group in each input partition before the shuffle. These are first reduced in a
    fixed number of buckets, so the final stage does not grow with the number of partitions.
    """

    def limit_per_group(input_df: DataFrame, *keys: str) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn("position", position).filter(f"position <= {limit}")

    bucketed_df = df.withColumn(
        "_lane", F.pmod(F.spark_partition_id(), F.lit(_TOP_ROW_LANES))
    )
    return limit_per_group(
        limit_per_group(bucketed_df, *by, "_lane").drop("_lane"), *by
    )
