"""Multiclass target encoding with empirical-Bayes shrinkage (Micci-Barreca, 2001).

Each category is encoded by its class frequencies, shrunk toward the class priors; rarer categories shrink more.
Only class counts are needed, so out-of-fold counts are computed by subtraction rather than by another scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.sql import Scalar, to_aliased_columns, literal, total
from emberlens.operators.reshape import melt_columns, resolve_column_names

ENCODING_FOLDS = 5
"""Number of cross-fitting folds. Each fold of the training rows is encoded using the other folds."""

NO_HELD_OUT_FOLD = 0
"""Sentinel ``encoding_fold`` for encodings fitted on all training rows, which are applied to unseen rows."""


def class_count_columns(classes: Sequence[Scalar]) -> list[str]:
    return [f"n_{index}" for index in range(len(classes))]


def class_counts(
    df: DataFrame,
    columns: Sequence[str],
    classes: Sequence[Scalar],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return (``by``, column_name, value, n) plus one count per ``label`` class, for all columns in one scan."""
    agg_exprs = {"n": "count(*)"}
    for name, label in zip(class_count_columns(classes), classes, strict=True):
        agg_exprs[name] = f"count_if(label = {literal(label)})"
    melted = melt_columns(df, columns, "string", [*by, "label"] if classes else by)
    return resolve_column_names(
        melted.groupBy(*by, "place", "value").agg(*to_aliased_columns(agg_exprs)),
        columns,
    )


def compute_class_priors(class_sizes: Sequence[int]) -> list[float]:
    """Return the class priors, used to encode unseen categories. Priors are uniform if there are no rows."""
    return [
        size / sum(class_sizes) if any(class_sizes) else 1 / len(class_sizes)
        for size in class_sizes
    ]


def smoothed_target_encoding(counts: Sequence[str], prior: str) -> str:
    """Build a SQL array of per-class encodings from a category's class ``counts`` and the ``prior`` array."""
    n = total(counts)
    encodings = []
    for index, count in enumerate(counts):
        class_prior = f"{prior}[{index}]"
        frequency = f"try_divide({count}, {n})"
        scaled_variance = f"{n} * {class_prior} * (1 - {class_prior})"
        weight = f"try_divide({scaled_variance}, {scaled_variance} + {frequency} * (1 - {frequency}))"
        encodings.append(
            f"coalesce({weight} * {frequency} + (1 - {weight}) * {class_prior}, {class_prior})"
        )
    return f"cast(array({', '.join(encodings)}) AS array<double>)"


def compute_out_of_fold_counts(
    counts: DataFrame, by: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Replace the ``count_columns`` of each ``encoding_fold`` with their totals over all other folds.

    Each group also gets a ``NO_HELD_OUT_FOLD`` row with its full counts. Expects at most one row per group and fold.
    """
    window = Window.partitionBy(*by)
    totals = {f"all_{name}": F.sum(name).over(window) for name in count_columns}
    with_totals = counts.withColumns(
        {**totals, "first_fold": F.min("encoding_fold").over(window)}
    )
    held_out = f"if(encoding_fold = first_fold, array(encoding_fold, {NO_HELD_OUT_FOLD}), array(encoding_fold))"
    return with_totals.selectExpr("*", f"explode({held_out}) AS left_out").selectExpr(
        *by,
        "left_out AS encoding_fold",
        *(
            f"all_{name} - if(left_out = {NO_HELD_OUT_FOLD}, 0, {name}) AS {name}"
            for name in count_columns
        ),
    )
