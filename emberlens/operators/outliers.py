"""IQR outlier fences that are fitted on one table and can be applied to any other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from emberlens.functions.fences import IQR_FENCE_EXPRS, is_above, is_below, is_outside
from emberlens.functions.sql import (
    to_aliased_columns,
    compact_array,
    flag,
    literal,
    quoted,
    total,
)
from emberlens.operators.distribution import QUARTILES, Distribution
from emberlens.sources.tables import publish, read_published
from emberlens.workspace import create_small_df

# A single extreme value may be legitimate, so a row needs this many flagged columns to count as an outlier.
OUTLIER_FLAGS = 2


@dataclass(frozen=True)
class Fence:
    """The quartiles and IQR fences of one column; all None if it had no non-null values."""

    q1: float | None
    q3: float | None
    low: float | None
    high: float | None


@dataclass(frozen=True)
class Fences:
    """Quartiles and fences per column. They are inlined as literals, so applying them requires no join."""

    by_column: Mapping[str, Fence]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Fences:
        """Fit fences from the exact quartiles of ``columns``."""
        return cls.from_quartiles(
            Distribution.of_columns(df, columns).quantiles(QUARTILES)
        )

    @classmethod
    def from_quartiles(cls, quartiles_df: DataFrame) -> Fences:
        """Build fences from one (column_name, q1, q3) row per column."""
        rows = quartiles_df.select(
            "column_name", "q1", "q3", *to_aliased_columns(IQR_FENCE_EXPRS)
        ).collect()
        return cls({name: Fence(*values) for name, *values in sorted(rows)})

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Fences:
        return cls.from_quartiles(read_published(spark, directory, "fences"))

    def save(self, spark: SparkSession, directory: str) -> None:
        publish(self.to_frame(spark).coalesce(1), directory, "fences")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *astuple(fence)) for name, fence in self.by_column.items()]
        return create_small_df(
            spark,
            rows,
            "column_name string, q1 double, q3 double, low double, high double",
        )

    def is_below(self, column: str) -> str:
        return is_below(quoted(column), literal(self.by_column[column].low))

    def is_above(self, column: str) -> str:
        return is_above(quoted(column), literal(self.by_column[column].high))

    def is_outside(self, column: str) -> str:
        fence = self.by_column[column]
        return is_outside(quoted(column), literal(fence.low), literal(fence.high))

    def flag_count(self) -> str:
        """Return SQL that counts a row's values outside the fences."""
        return total([flag(self.is_outside(column)) for column in self.by_column])

    def warnings(self, column_order: Sequence[str] | None = None) -> str:
        """Return a SQL array of (column_name, value, low, high) for a row's outliers, by ``column_order`` or name."""
        ordered_fences = {
            column: self.by_column[column] for column in column_order or self.by_column
        }
        return compact_array(
            (
                self.is_outside(column),
                f"struct({literal(column)} AS column_name, double({quoted(column)}) AS value,"
                f" double({literal(fence.low)}) AS low, double({literal(fence.high)}) AS high)",
            )
            for column, fence in ordered_fences.items()
        )
