"""Deterministic random splits that depend only on the ids and seed, not on row order, partitioning or retries."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.sql import (
    Scalar,
    to_column_map,
    literal_list,
    map_lookup,
    total,
)
from emberlens.schema import RESPONSE_ID
from emberlens.workspace import collect_bounded, create_small_df

SEED = 42
FOLDS = 5
HOLDOUT_SHARE = Fraction(1, 5)
HOLDOUT_FOLD = 0

MOST_CLASSES = 100
# Approximate limit on the number of counts collected per pass of the cut point search.
_COUNTS_PER_PASS = 1 << 14

ClassRank = tuple[int, int]


def draw(id_column: str, seed: int) -> str:
    """Return SQL that hashes the id to a random sort key. For a given seed, distinct ids map to distinct longs."""
    return f"xxhash64(bigint({seed}), bigint({id_column}))"


def is_sampled(id_column: str, fraction: Fraction, seed: int) -> str:
    """Return a SQL predicate that samples about ``fraction`` of the ids, stable as rows are added or removed."""
    return f"{draw(id_column, seed)} < {int(fraction * (2**64 - 1)) - 2**63}"


def random_bucket(id_column: str, num_buckets: int, seed: int) -> str:
    """Return SQL for a uniformly random, zero-based bucket index. Buckets are balanced regardless of data skew."""
    return f"pmod({draw(id_column, seed)}, {num_buckets})"


def class_sizes(rows: DataFrame) -> dict[Scalar, int]:
    """Return the row count for each ``label``, in ascending label order."""
    counts = collect_bounded(
        rows.groupBy("label").count(), MOST_CLASSES, "classes in the target"
    )
    return dict(sorted(counts))


def class_index(classes: Sequence[Scalar]) -> str:
    """Return SQL for the zero-based index of a row's ``label`` in ``classes``."""
    return f"int({map_lookup('label', {label: index for index, label in enumerate(classes)})})"


def balanced_weight(class_counts: Mapping[Scalar, int]) -> str:
    """Return SQL for a sample weight that averages 1 and gives every non-empty class the same total weight."""
    nonzero_counts = {label: count for label, count in class_counts.items() if count}
    total_rows = sum(nonzero_counts.values())
    return f"double({map_lookup('label', {label: total_rows / (len(nonzero_counts) * n) for label, n in nonzero_counts.items()})})"


@dataclass(frozen=True)
class StratifiedSplit:
    """An exact stratified holdout and k-fold split, stored as cut points in each class's hash order.

    Ranking rows within each class would sort a third of the table in one task. Instead, a few counting
    passes over id and label find the hash values at the split boundaries. Rows are then assigned by
    comparing their hash with these constants, so the table itself is never shuffled.
    """

    sizes: Mapping[Scalar, int]
    starts: Mapping[Scalar, Sequence[int]]
    cuts: Mapping[Scalar, Sequence[int]]
    seed: int
    id_column: str

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        holdout_share: Fraction = HOLDOUT_SHARE,
        folds: int = FOLDS,
        seed: int = SEED,
        id_column: str = RESPONSE_ID,
    ) -> StratifiedSplit:
        """Compute the split boundaries for ``rows``, which must have a unique integer id and a ``label``."""
        if folds < 1 or not 0 <= holdout_share < 1:
            raise ValueError(
                "A split needs at least one fold and a holdout share from 0 to below 1."
            )
        sizes = class_sizes(rows)
        start_ranks = {}
        for label, size in sizes.items():
            holdout_size = int(size * holdout_share)
            start_ranks[label] = [
                holdout_size + (size - holdout_size) * fold // folds
                for fold in range(folds)
            ]
        hashes_df = rows.selectExpr(
            f"{class_index(list(sizes))} AS class", f"{draw(id_column, seed)} AS draw"
        )
        targets = [
            (i, rank) for i, ranks in enumerate(start_ranks.values()) for rank in ranks
        ]
        cut_points = _find_cut_points(hashes_df, list(sizes.values()), targets)
        cuts_by_label = {
            label: [cut_points[i, rank] for rank in start_ranks[label]]
            for i, label in enumerate(sizes)
        }
        return cls(sizes, start_ranks, cuts_by_label, seed, id_column)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a one-based ``fold`` column. Holdout rows get ``HOLDOUT_FOLD``."""
        cut_arrays = ", ".join(
            f"array({literal_list(cuts)})" for cuts in self.cuts.values()
        )
        class_cuts_expr = f"get(cast(array({cut_arrays}) AS array<array<bigint>>), {class_index(list(self.cuts))})"
        temp_columns = {
            "_cuts": class_cuts_expr,
            "_place": draw(self.id_column, self.seed),
        }
        cut_flags = [
            f"int(get(_cuts, {i}) <= _place)"
            for i in range(max(map(len, self.cuts.values()), default=1))
        ]
        # A plain sum supports codegen, whereas a lambda over the cut points is interpreted. Exploding the single
        # result stops Spark from inlining the whole expression into every filter on the fold.
        fold_expr = f"explode(array({total(cut_flags)})) AS fold"
        return (
            rows.withColumns(to_column_map(temp_columns))
            .selectExpr("*", fold_expr)
            .drop(*temp_columns)
        )

    def class_sizes_in(self, folds: Collection[int]) -> dict[Scalar, int]:
        """Return each class's total row count across ``folds``."""
        bounds_by_label = {
            label: [0, *starts, self.sizes[label]]
            for label, starts in self.starts.items()
        }
        return {
            label: sum(bounds[fold + 1] - bounds[fold] for fold in folds)
            for label, bounds in bounds_by_label.items()
        }


def _find_cut_points(
    hashes_df: DataFrame, sizes: Sequence[int], targets: Sequence[ClassRank]
) -> dict[ClassRank, int]:
    """For each (class, rank), find a long with exactly ``rank`` of the class's hashes below it.

    Uses radix selection: each pass counts hashes by their next few bits, within ranges that still contain a target.
    A target is resolved once it is the first row of its range. Hashes are uniform, so a trillion rows take five passes.
    """
    cut_points = {}
    pending = {
        target: _CutPointSearch(prefix=0, rows=sizes[target[0]], rank=target[1])
        for target in targets
    }
    low_bits = 64
    while pending:
        if low_bits == 0:
            raise ValueError("A stratified split needs unique ids.")
        range_sizes = {
            (target[0], search.prefix): search.rows
            for target, search in pending.items()
        }
        radix_bits = max(4, (_COUNTS_PER_PASS // len(range_sizes)).bit_length() - 1)
        next_low_bits = (
            0
            if sum(range_sizes.values()) <= _COUNTS_PER_PASS
            else max(0, low_bits - radix_bits)
        )
        prefix_counts = _count_by_prefix(
            hashes_df, range_sizes, low_bits, next_low_bits
        )
        low_bits = next_low_bits

        next_pending = {}
        for target, search in pending.items():
            prefixes, counts = zip(
                *prefix_counts[target[0], search.prefix], strict=True
            )
            start_ranks = [0, *accumulate(counts)]
            index = bisect_right(start_ranks, search.rank) - 1
            if search.rank == start_ranks[index]:
                cut_points[target] = prefixes[index] << low_bits
            else:
                next_pending[target] = _CutPointSearch(
                    prefixes[index], counts[index], search.rank - start_ranks[index]
                )
        pending = next_pending
    return cut_points


class _CutPointSearch(NamedTuple):
    """Search state for a cut point at ``rank`` among the ``rows`` hashes whose leading bits are ``prefix``."""

    prefix: int
    rows: int
    rank: int


def _count_by_prefix(
    hashes_df: DataFrame,
    ranges: Collection[tuple[int, int]],
    low_bits: int,
    next_low_bits: int,
) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """Return sorted (child prefix, row count) pairs for each (class, prefix) in ``ranges``."""
    prefixed_df = hashes_df.withColumn(
        "prefix", F.shiftright("draw", low_bits) if low_bits < 64 else F.lit(0)
    )
    if low_bits < 64:
        ranges_df = create_small_df(
            hashes_df.sparkSession, ranges, "class int, prefix bigint"
        )
        prefixed_df = prefixed_df.join(
            F.broadcast(ranges_df), ["class", "prefix"], "left_semi"
        )
    counts = (
        prefixed_df.groupBy("class", "prefix", F.shiftright("draw", next_low_bits))
        .count()
        .toArrow()
    )
    prefix_counts = {key: [] for key in ranges}
    for class_id, prefix, child_prefix, row_count in sorted(
        zip(*counts.to_pydict().values(), strict=True)
    ):
        prefix_counts[class_id, prefix].append((child_prefix, row_count))
    return prefix_counts
