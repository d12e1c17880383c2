"""Bias-corrected skewness and kurtosis. Spark's built-in ``skewness`` and ``kurtosis`` are population statistics."""

from __future__ import annotations


def sample_skew(n: str, population_skew: str, is_constant: str) -> str:
    """Compute sample skewness (G1); null for fewer than 3 values, 0 for a constant column."""
    corrected = f"({population_skew}) * sqrt({n} * ({n} - 1D)) / ({n} - 2)"
    return (
        f"CASE WHEN {n} < 3 THEN NULL WHEN {is_constant} THEN 0D ELSE {corrected} END"
    )


def sample_kurtosis(n: str, population_kurtosis: str, is_constant: str) -> str:
    """Convert population excess kurtosis to the sample form (G2); null for fewer than 4 values, 0 if constant."""
    corrected = f"({n} - 1D) / (({n} - 2D) * ({n} - 3D)) * (({n} + 1D) * ({population_kurtosis}) + 6)"
    return (
        f"CASE WHEN {n} < 4 THEN NULL WHEN {is_constant} THEN 0D ELSE {corrected} END"
    )
