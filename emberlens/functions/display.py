"""Expressions that format names and scores for the dashboard."""

from __future__ import annotations

from emberlens.functions.features import DERIVED_FEATURES
from emberlens.functions.sql import literal_list, literal

# Minimum per-class F1 scores for the "great" and "good" bands.
GREAT_F1 = 0.75
GOOD_F1 = 0.55
F1_BANDS = ("great", "good", "weak")


def title_case(name: str) -> str:
    """Replace underscores with spaces and capitalise each run of letters, e.g. 'phq9_score' -> 'Phq9 Score'."""
    words = rf"split(replace({name}, '_', ' '), r'(?<=\P{{L}})(?=\p{{L}})')"
    return f"array_join(transform({words}, run -> upper(left(run, 1)) || lower(substr(run, 2))), '')"


def short_label(name: str) -> str:
    """Format a name as a chart axis label, e.g. 'work_life_balance_score' -> 'Work Life Balance'."""
    return title_case(f"replace({name}, '_score', '')")


def feature_kind(name: str) -> str:
    return f"if({name} IN ({literal_list(DERIVED_FEATURES)}), 'Engineered', 'Original')"


def f1_band(f1: str) -> str:
    """Bucket an F1 score into one of ``F1_BANDS``; null if the score is null."""
    return (
        f"CASE WHEN {f1} >= {literal(GREAT_F1)} THEN 'great' WHEN {f1} >= {literal(GOOD_F1)} THEN 'good'"
        f" WHEN {f1} IS NOT NULL THEN 'weak' END"
    )
