"""Helpers for reshaping data from wide to long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from emberlens.functions.sql import literal_list, quoted
from emberlens.workspace import create_small_df


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def melt_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns``, nulls included, to ``keep``, the column index ``place``, and ``value`` as ``data_type``.

    Grouping by index is cheaper than grouping by name; ``resolve_column_names`` restores the names afterwards.
    """
    cast_exprs = ", ".join(f"cast({quoted(name)} AS {data_type})" for name in columns)
    return df.selectExpr(
        *keep,
        f"posexplode(cast(array({cast_exprs}) AS array<{data_type}>)) AS (place, value)",
    )


def resolve_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``place`` index from ``melt_columns`` with ``column_name``."""
    name_expr = F.expr(f"cast(array({literal_list(columns)}) AS array<string>)[place]")
    return df.withColumn("place", name_expr).withColumnRenamed("place", "column_name")


def value_counts(
    df: DataFrame, columns: Sequence[str], data_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return (``by``, column_name, value, n) for all ``columns`` in one scan. Null is counted like any value."""
    counts_df = (
        melt_columns(df, columns, data_type, by)
        .groupBy(*by, "place", "value")
        .agg(F.expr("count(*) AS n"))
    )
    return resolve_column_names(counts_df, columns)


def add_placeholder_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a placeholder row with ``n`` = 0 per column, so every column is reported even for empty input."""
    names_expr = (
        f"explode(cast(array({literal_list(columns)}) AS array<string>)) AS column_name"
    )
    placeholders_df = counts_df.sparkSession.range(1, numPartitions=1).selectExpr(
        names_expr, "0L AS n"
    )
    return counts_df.unionByName(placeholders_df, allowMissingColumns=True)


def fill_missing_column_rows(
    column_stats_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each missing column. The input must have at most one row per ``column_name``."""
    names_df = create_small_df(
        column_stats_df.sparkSession,
        [(name,) for name in columns],
        "column_name string",
    )
    return names_df.join(F.broadcast(column_stats_df), "column_name", "left")
