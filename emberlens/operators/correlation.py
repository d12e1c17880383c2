"""Pairwise-complete Pearson correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.sql import to_aliased_columns, literal_list, literal, quoted

ColumnPair = tuple[str, str]

# Values with a magnitude above _HUGE could overflow when squared, so they are divided by _HUGE_UNIT first.
_HUGE, _HUGE_UNIT = 1e140, 2.0**600


def lower_triangle_pairs(columns: Sequence[str]) -> list[ColumnPair]:
    return [(a, b) for index, a in enumerate(columns) for b in columns[:index]]


def full_matrix_pairs(columns: Sequence[str]) -> list[ColumnPair]:
    return [(a, b) for a in columns for b in columns]


def compute_correlations(
    df: DataFrame, pairs: Sequence[ColumnPair], groups: DataFrame | None = None
) -> DataFrame:
    """Return (column_a, column_b, n, r) for each column pair, using the rows where both values are non-null.

    ``groups`` holds the group keys to report on; every pair is returned for each group, even an empty one.
    ``r`` is null if either column is constant. Symmetric pairs are computed once, all pairs share a single
    scan, and only a few partial aggregates per pair are shuffled.
    """
    group_cols = groups.columns if groups is not None else []
    columns = sorted({name for pair in pairs for name in pair})
    pair_indices = {pair: tuple(sorted(map(columns.index, pair))) for pair in pairs}
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    unique_pairs_sql = ", ".join(
        f"struct({i}, {j})" for i, j in sorted(set(pair_indices.values()))
    )
    pair_values = (
        df.selectExpr(*group_cols, f"array({values_sql}) AS cells")
        .selectExpr(
            *group_cols, "cells", f"inline(array({unique_pairs_sql})) AS (i, j)"
        )
        .selectExpr(*group_cols, "i", "j", "get(cells, i) AS a", "get(cells, j) AS b")
    )
    correlations = _pearson(
        pair_values.filter("NOT isnull(a + b)"), [*group_cols, "i", "j"]
    )
    requested_pairs_sql = ", ".join(
        f"struct({literal_list([*pair, *pair_indices[pair]])})" for pair in pairs
    )
    group_keys = (
        groups if groups is not None else df.sparkSession.range(1, numPartitions=1)
    )
    return (
        group_keys.selectExpr(
            *group_cols,
            f"inline(array({requested_pairs_sql})) AS (column_a, column_b, i, j)",
        )
        .join(correlations, [*group_cols, "i", "j"], "left")
        .selectExpr(
            *group_cols,
            "column_a",
            "column_b",
            "coalesce(n, 0) AS n",
            "if(abs(r) > 1, sign(r), r) AS r",
        )
    )


def _pearson(pair_values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count ``n`` and Pearson ``r`` of columns ``a`` and ``b`` for each group.

    To avoid overflow, very large values are scaled and aggregated separately, then the partial aggregates are merged.
    """
    scale_exprs = {
        col: f"if(abs({col}) > {literal(_HUGE)}, {literal(_HUGE_UNIT)}, 1D)"
        for col in "ab"
    }
    with_scales = pair_values.selectExpr(
        "*", *(f"{scale_exprs[col]} AS {col}_unit" for col in "ab")
    )
    scaled = with_scales.withColumns(
        {col: F.col(col) / F.col(f"{col}_unit") for col in "ab"}
    )
    moments = {"n": "count(*)", "covariance": "covar_pop(a, b)"}
    for col in "ab":
        moments[f"{col}_mean"] = f"if(min({col}) = max({col}), min({col}), avg({col}))"
        moments[f"{col}_variance"] = f"if(min({col}) = max({col}), 0D, var_pop({col}))"
    partials = scaled.groupBy(*group_cols, "a_unit", "b_unit").agg(
        *to_aliased_columns(moments)
    )
    window = Window.partitionBy(*group_cols)
    for col in "ab":
        partials = partials.withColumn(
            f"{col}_factor", F.col(f"{col}_unit") / F.max(f"{col}_unit").over(window)
        )
    for col in "ab":
        mean = F.col(f"{col}_mean") * F.col(f"{col}_factor")
        partials = partials.withColumn(
            f"{col}_gap",
            mean - F.sum(F.col("n") * mean).over(window) / F.sum("n").over(window),
        )

    norms = (
        f"sqrt(sum(n * ({x}_variance * {x}_factor * {x}_factor + {x}_gap * {x}_gap)))"
        for x in "ab"
    )
    has_variance = (
        f"(max({x}_variance) > 0 OR min({x}_gap) < max({x}_gap))" for x in "ab"
    )
    r = f"try_divide(sum(n * (covariance * a_factor * b_factor + a_gap * b_gap)), {' * '.join(norms)})"
    return partials.groupBy(*group_cols).agg(
        *to_aliased_columns(
            {"n": "sum(n)", "r": f"if({' AND '.join(has_variance)}, {r}, NULL)"}
        )
    )
