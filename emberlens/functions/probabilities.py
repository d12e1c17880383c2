"""Expressions over class probabilities."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from emberlens.functions.sql import Scalar, literal
from emberlens.schema import MODEL_LEVELS, PROBABILITY_COLUMNS

# Stored probabilities are rounded, so ties may differ by rounding error after averaging.
TIE_TOLERANCE = 1e-9

# Midpoint of each level's 25-point band on the 0-100 risk scale.
RISK_POINTS = {"Low": 12.5, "Moderate": 37.5, "High": 62.5, "Severe": 87.5}

PROBABILITY_COLUMN_BY_LEVEL = dict(zip(MODEL_LEVELS, PROBABILITY_COLUMNS, strict=True))
RISK_SCORE_EXPR = " + ".join(
    f"{literal(points)} * {PROBABILITY_COLUMN_BY_LEVEL[level]}"
    for level, points in RISK_POINTS.items()
)


def greatest_expr(values: Sequence[str]) -> str:
    return f"greatest({', '.join(values)})" if len(values) > 1 else values[0]


def argmax_class(
    probabilities: Sequence[str] = PROBABILITY_COLUMNS,
    classes: Sequence[Scalar] = MODEL_LEVELS,
    tolerance: float = TIE_TOLERANCE,
) -> str:
    """Select the first class whose probability is within ``tolerance`` of the maximum; null if all are null."""
    threshold = f"{greatest_expr(probabilities)} - {literal(tolerance)}"
    pairs = zip(probabilities, classes, strict=True)
    return (
        "CASE "
        + " ".join(
            f"WHEN {p} >= {threshold} THEN {literal(label)}" for p, label in pairs
        )
        + " END"
    )


def argmax_class_from_array(array: str, classes: Sequence[Scalar]) -> str:
    """Select the most likely class from a probability array, breaking ties by lowest index."""
    return argmax_class(
        [f"{array}[{index}]" for index in range(len(classes))], classes, tolerance=0.0
    )


def level_probabilities(array: str) -> list[str]:
    """Expand a probability array in ``MODEL_LEVELS`` order into named columns."""
    return [
        f"{array}[{index}] AS {name}" for index, name in enumerate(PROBABILITY_COLUMNS)
    ]


def clamp_margin(margin: str) -> str:
    """Clamp ``margin`` to the finite double range so that softmax is still defined after an overflow."""
    max_double = literal(sys.float_info.max)
    return f"least(greatest({margin}, -{max_double}), {max_double})"
