"""Derived features. They are stateless, so training and scoring use the same expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from emberlens.functions.sql import to_column_map, finite_or_null, flag, map_lookup

# Ordinal categories in ascending order. Unrecognised values default to the middle rank.
SENIORITY_LEVELS = ("Junior", "Mid", "Senior", "Lead", "Manager", "Principal")
COMPANY_SIZES = (
    "Startup (1-50)",
    "Small (51-200)",
    "Mid (201-1000)",
    "Large (1001-5000)",
    "Enterprise (5000+)",
)
DEFAULT_RANK = 3


def _ordinal_encode(column: str, categories: Sequence[str]) -> str:
    return map_lookup(
        column,
        {category: rank for rank, category in enumerate(categories, 1)},
        DEFAULT_RANK,
    )


def _per_hour_of_sleep(column: str) -> str:
    # Avoid greatest(): it skips nulls, so a missing value would become one hour.
    return f"{column} / if(sleep_hours_per_night < 1, 1D, sleep_hours_per_night)"


def _per_year_of_experience(column: str) -> str:
    return f"try_divide({column}, years_experience + 1D)"


# Formulas that can overflow are wrapped in ``finite_or_null``; dividing by 1 or more cannot overflow.
FEATURE_FORMULAS = {
    "seniority_ord": _ordinal_encode("seniority_level", SENIORITY_LEVELS),
    "company_size_ord": _ordinal_encode("company_size", COMPANY_SIZES),
    "work_recovery_ratio": _per_hour_of_sleep("work_hours_per_week"),
    "pressure_vs_support": finite_or_null(
        "deadline_pressure_score - manager_support_score - social_support_score"
    ),
    "resilience_index": (
        "(sleep_hours_per_night / 10 + exercise_days_per_week / 7 + vacation_days_taken / 30"
        " + work_life_balance_score / 10) / 4"
    ),
    "tenure_experience_ratio": _per_year_of_experience("years_at_company"),
    "salary_per_experience": _per_year_of_experience("salary_usd"),
    "meetings_burden": finite_or_null("meetings_per_day * work_hours_per_week"),
    "log_salary": "log1p(salary_usd)",
    "log_team_size": "log1p(team_size)",
    "overworked": flag("work_hours_per_week > 50"),
    "sleep_deprived": flag("sleep_hours_per_night < 6"),
    "no_vacation": flag("vacation_days_taken < 5"),
    "high_meetings": flag("meetings_per_day > 7"),
    "no_exercise": flag("exercise_days_per_week = 0"),
    "stress_x_hours": finite_or_null("stress_score * work_hours_per_week"),
    "stress_x_sleep_inv": _per_hour_of_sleep("stress_score"),
    "pressure_x_imbalance": finite_or_null(
        "deadline_pressure_score * (11 - work_life_balance_score)"
    ),
    "stress_x_no_support": finite_or_null(
        "stress_score * (11 - manager_support_score)"
    ),
}
DERIVED_FEATURES = tuple(FEATURE_FORMULAS)


def with_derived_features(df: DataFrame) -> DataFrame:
    """Add the 19 derived features. Expects NaN and infinities to be replaced with null, as the readers do.

    A missing input or an undefined result yields null, or 0 for flags.
    """
    return df.withColumns(to_column_map(FEATURE_FORMULAS))


def get_dependent_features(column: str) -> set[str]:
    """Return the derived features whose formula references ``column``."""
    return {
        name
        for name, formula in FEATURE_FORMULAS.items()
        if column in re.findall(r"\w+", formula)
    }
