"""Tukey's outlier fences."""

from __future__ import annotations

from emberlens.functions.sql import literal

# Values such as 7.1 are inexact in floating point; the tolerance stops boundary values being flagged as outliers.
TOLERANCE = 1e-9

IQR_FENCE_EXPRS = {"low": "q1 - 1.5D * (q3 - q1)", "high": "q3 + 1.5D * (q3 - q1)"}


def is_below(value: str, lower_bound: str) -> str:
    return f"({value} < {lower_bound} - {literal(TOLERANCE)})"


def is_above(value: str, upper_bound: str) -> str:
    return f"({value} > {upper_bound} + {literal(TOLERANCE)})"


def is_outside(value: str, lower_bound: str, upper_bound: str) -> str:
    """Check for an outlier. A null value or null bounds yield null, which filters and counts treat as in range."""
    return f"({is_below(value, lower_bound)} OR {is_above(value, upper_bound)})"
