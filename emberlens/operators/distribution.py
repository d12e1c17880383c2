"""Exact per-group statistics for numeric values, computed from a single frequency table.

Spark's exact ``percentile`` buffers all distinct values of a group in one task's memory. This module instead
aggregates rows to (group, value, count), which allows map-side aggregation and distributes a skewed group
across the cluster by value. Quantiles are the values at which the cumulative count passes the target ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.fences import IQR_FENCE_EXPRS, TOLERANCE, is_outside
from emberlens.functions.moments import sample_kurtosis, sample_skew
from emberlens.functions.sql import to_aliased_columns, to_column_map, literal
from emberlens.operators.joins import lookup_join
from emberlens.operators.ordering import with_running_total
from emberlens.operators.reshape import value_counts, add_placeholder_counts
from emberlens.workspace import SizedTable

HISTOGRAM_BINS = 40
MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_NON_NULL_COUNT_EXPR = "if(value IS NULL, 0, n)"
# Values are scaled down so that their sums cannot overflow. Dividing by a power of two loses no precision.
_OVERFLOW_SCALE = 2.0**64


class Distribution:
    """Frequency table of ``value`` (a nullable double), grouped by the ``by`` columns."""

    def __init__(self, counts: DataFrame, by: Sequence[str]):
        """``counts`` must contain ``by``, ``value`` and its count ``n``, with non-null values unique per group."""
        self.by = list(by)
        self._counts = SizedTable.staged(counts.select(*by, "value", "n"))

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Distribution:
        """Build the distributions of several columns in one scan, keyed by ``column_name``."""
        counts = value_counts(df, columns, "double", by)
        return cls(
            counts if by else add_placeholder_counts(counts, columns),
            [*by, "column_name"],
        )

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return n, missing, min_value, max_value and the linearly interpolated quantiles for each group."""
        return (
            self._ranked(probabilities)
            .groupBy(self.by)
            .agg(*to_aliased_columns(_order_statistics(probabilities)))
        )

    def describe(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return ``quantiles`` plus the mean, population std (``deviation``), and sample std, skew and kurtosis.

        Values are centered on the precomputed mean to stay accurate far from zero, then scaled by the mean
        absolute value so that their powers cannot overflow.
        """
        scaled_expr = f"value * {literal(1 / _OVERFLOW_SCALE)} * n"
        ranked_df = self._ranked(
            probabilities, value_sum=scaled_expr, size_sum=f"abs({scaled_expr})"
        )
        is_constant = "min(value) = max(value)"
        agg_exprs = {
            **_order_statistics(probabilities),
            "mean": f"if({is_constant}, min(value), max(centre))",
            "unit": "max(unit)",
            "squares": f"if({is_constant}, 0D, sum(n * gap * gap))",
            "cubes": "sum(n * gap * gap * gap)",
            "fourths": "sum(n * gap * gap * gap * gap)",
        }
        moment_exprs = {
            "deviation": "unit * sqrt(try_divide(squares, n))",
            "std": "if(n > 1, unit * sqrt(squares / (n - 1)), NULL)",
            "skew": sample_skew(
                "n", "try_divide(sqrt(n) * cubes, pow(squares, 1.5))", "squares = 0"
            ),
            "kurtosis": sample_kurtosis(
                "n", "try_divide(n * fourths, pow(squares, 2)) - 3", "squares = 0"
            ),
        }
        sum_columns = {"centre": "value_sum", "unit": "size_sum"}
        centered_df = ranked_df.selectExpr(
            "*",
            *(
                f"try_divide({column}, total) * {literal(_OVERFLOW_SCALE)} AS {name}"
                for name, column in sum_columns.items()
            ),
        ).selectExpr("*", "2 * try_divide(value / 2 - centre / 2, unit) AS gap")
        stats_df = (
            centered_df.groupBy(self.by)
            .agg(*to_aliased_columns(agg_exprs))
            .select("*", *to_aliased_columns(moment_exprs))
        )
        return stats_df.drop("unit", "squares", "cubes", "fourths")

    def box_stats(self) -> DataFrame:
        """Return per-group box plot statistics: n, missing, quartiles, IQR fences, whiskers and outlier count."""
        fences_df = self.quantiles(QUARTILES).select(
            *self.by, *QUARTILES, *to_aliased_columns(IQR_FENCE_EXPRS)
        )
        is_outlier = is_outside("value", "low", "high")
        agg_exprs = {
            "n": f"sum({_NON_NULL_COUNT_EXPR})",
            "missing": "sum(if(value IS NULL, n, 0))",
            **{name: f"max({name})" for name in (*QUARTILES, *IQR_FENCE_EXPRS)},
            "whisker_low": f"min(if({is_outlier}, NULL, value))",
            "whisker_high": f"max(if({is_outlier}, NULL, value))",
            "outliers": f"sum(if({is_outlier}, n, 0))",
        }
        return (
            self._attach(fences_df, self.by)
            .groupBy(self.by)
            .agg(*to_aliased_columns(agg_exprs))
        )

    def histogram(
        self,
        num_bins: int,
        range_by: Sequence[str] | None = None,
        keep_empty_bins: bool = True,
        narrowest_range: float = 0.0,
    ) -> DataFrame:
        """Return the count ``n`` per group and equal-width ``bin`` between ``range_min`` and ``range_max``.

        Groups with the same ``range_by`` values share a range; by default each has its own. A range no wider than
        ``narrowest_range`` is padded by 0.5 on both sides. Only the last bin includes its upper edge.
        """
        range_by = list(range_by or self.by)
        padding = f"if(max(value) - min(value) <= {literal(narrowest_range)}, 0.5D, 0D)"
        range_exprs = {
            "range_min": f"min(value) - {padding}",
            "range_max": f"max(value) + {padding}",
        }
        ranges_df = self._counts.frame.groupBy(range_by).agg(
            *to_aliased_columns(range_exprs)
        )
        bin_offset = (
            f"try_divide({num_bins} * (value - range_min), range_max - range_min)"
        )
        bin_counts_df = (
            self._attach(ranges_df, range_by)
            .filter("value IS NOT NULL")
            .withColumn(
                "bin",
                F.expr(
                    f"int(least(floor({bin_offset} + {literal(TOLERANCE)}), {num_bins - 1}))"
                ),
            )
            .groupBy(*self.by, "bin", *range_exprs)
            .agg(F.expr("sum(n) AS n"))
        )
        if not keep_empty_bins:
            return bin_counts_df
        return (
            bin_counts_df.groupBy(*self.by, *range_exprs)
            .agg(F.expr("map_from_entries(collect_list(struct(bin, n))) AS counts"))
            .selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin")
            .withColumns(
                to_column_map({"n": "coalesce(try_element_at(counts, bin), 0)"})
            )
            .select(bin_counts_df.columns)
        )

    def _ranked(
        self, probabilities: Mapping[str, float], **extra_sums: str
    ) -> DataFrame:
        ranks = [
            rank
            for probability in probabilities.values()
            for rank in _bounding_ranks(probability)
        ]
        return with_running_total(
            self._counts, self.by, ["value"], _NON_NULL_COUNT_EXPR, ranks, **extra_sums
        )

    def _attach(self, group_stats_df: DataFrame, on: Sequence[str]) -> DataFrame:
        return lookup_join(
            self._counts.frame,
            self._counts.summary(group_stats_df),
            on,
            spread_by="value",
        )


def _order_statistics(probabilities: Mapping[str, float]) -> dict[str, str]:
    return {
        "n": "max(total)",
        "missing": "sum(if(value IS NULL, n, 0))",
        "min_value": "min(value)",
        "max_value": "max(value)",
        **{
            name: _interpolated_quantile(probability)
            for name, probability in probabilities.items()
        },
    }


def _bounding_ranks(probability: float) -> list[str]:
    """Return SQL for the zero-based floor and ceiling ranks of probability * (total - 1)."""
    return [
        f"{round_func}({literal(probability)} * (total - 1))"
        for round_func in ("floor", "ceil")
    ]


def _interpolated_quantile(probability: float) -> str:
    """Return a SQL aggregate over cumulative counts that interpolates a quantile between its bounding values."""
    lower, upper = (
        f"max(if(before <= {rank} AND {rank} < before + n, value, NULL))"
        for rank in _bounding_ranks(probability)
    )
    fraction = f"({literal(probability)} * (max(total) - 1) % 1)"
    return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
