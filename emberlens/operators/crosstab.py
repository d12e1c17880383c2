"""Counts and shares of the burnout levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.sql import to_aliased_columns, literal_list, literal
from emberlens.schema import LEVEL_COLUMN, LEVELS


def with_share(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each count's ``share`` of its group total. The window runs over aggregated counts, not raw rows."""
    return counts.withColumn(
        "share", F.try_divide("n", F.sum("n").over(Window.partitionBy(*group_cols)))
    )


def label_shares(
    df: DataFrame, group_cols: Sequence[str], label_col: str = LEVEL_COLUMN
) -> DataFrame:
    """Cross-tabulate ``label_col`` against ``group_cols``, excluding rows with a null in any of those columns."""
    non_null_df = df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*group_cols, label_col))
    )
    return with_share(
        non_null_df.groupBy(*group_cols, label_col).agg(F.expr("count(*) AS n")),
        group_cols,
    )


def level_counts(
    df: DataFrame, groups: DataFrame | None = None, weight: str = "1"
) -> DataFrame:
    """Return one row per level with its display ``position``, count ``n`` and ``percent`` of labelled rows.

    ``n`` and ``percent`` are null for a level with no rows; ``total`` counts all rows regardless of label. Rows are
    weighted by the SQL expression ``weight``. ``groups`` holds the group keys to report on; every level is returned
    for each group, even an empty one.
    """
    group_cols = groups.columns if groups is not None else []
    level_counts_sql = ", ".join(
        f"sum(if({LEVEL_COLUMN} = {literal(level)}, {weight}, NULL))"
        for level in LEVELS
    )
    aggs = {
        "counts": f"array({level_counts_sql})",
        "labelled": f"sum(if({LEVEL_COLUMN} IN ({literal_list(LEVELS)}), {weight}, 0))",
        "total": f"sum({weight})",
    }
    counts = df.groupBy(group_cols).agg(*to_aliased_columns(aggs))
    if groups is not None:
        counts = groups.join(counts, group_cols, "left")
    return counts.selectExpr(
        "*", f"posexplode(array({literal_list(LEVELS)})) AS (place, level)"
    ).selectExpr(
        *group_cols,
        "level",
        "place + 1 AS position",
        "counts[place] AS n",
        "try_divide(100D * counts[place], labelled) AS percent",
        "coalesce(total, 0) AS total",
    )
