"""DuckDB SQL that several jobs' restatements build on. The constants are common table expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from emberlens.functions.features import COMPANY_SIZES, SENIORITY_LEVELS
from emberlens.operators.feature_selection import ALL_INPUTS
from emberlens.schema import ANSWERS, FENCE_COLUMNS, LEVELS, MODEL_LEVELS, TABLES

LEVEL_NAMES = tuple(level.lower() for level in MODEL_LEVELS)


def format_each(template: str, names: Iterable[str]) -> str:
    """``template`` filled in with each name, separated by commas."""
    return ", ".join(template.format(name) for name in names)


def finite_values_subquery(name: str) -> str:
    doubles = (column for column, kind in TABLES[name].items() if kind == "double")
    return f"(SELECT * REPLACE ({format_each('if(isfinite({0}), {0}, NULL) AS {0}', doubles)}) FROM {name})"


def unpivot(table: str, columns: Sequence[str], kind: str = "DOUBLE") -> str:
    """``table`` once per column, with that ``column_name`` and its ``value``."""
    values = format_each("{0}::" + kind, columns)
    return f"(SELECT *, unnest({list(columns)}) AS column_name, unnest([{values}]) AS value FROM {table})"


def unpivot_or_nulls(table: str, columns: Sequence[str], kind: str = "DOUBLE") -> str:
    """``cells``, with one row of nulls per column if the table is empty."""
    names = f"(SELECT unnest({list(columns)}) AS column_name)"
    return (
        f"(FROM {names} LEFT JOIN {unpivot(table, columns, kind)} USING (column_name))"
    )


def with_features(table: str) -> str:
    sleep = "CASE WHEN sleep_hours_per_night < 1 THEN 1 ELSE sleep_hours_per_night END"
    measures = {
        "work_recovery_ratio": f"work_hours_per_week / {sleep}",
        "pressure_vs_support": "deadline_pressure_score - manager_support_score - social_support_score",
        "resilience_index": """(sleep_hours_per_night / 10 + exercise_days_per_week / 7
            + vacation_days_taken / 30 + work_life_balance_score / 10) / 4""",
        "tenure_experience_ratio": "years_at_company / (years_experience::DOUBLE + 1)",
        "salary_per_experience": "salary_usd / (years_experience::DOUBLE + 1)",
        "meetings_burden": "meetings_per_day * work_hours_per_week",
        "log_salary": "ln(if(salary_usd > -1, salary_usd::DOUBLE + 1, NULL))",
        "log_team_size": "ln(if(team_size > -1, team_size::DOUBLE + 1, NULL))",
        "stress_x_hours": "stress_score * work_hours_per_week",
        "stress_x_sleep_inv": f"stress_score / {sleep}",
        "pressure_x_imbalance": "deadline_pressure_score * (11 - work_life_balance_score)",
        "stress_x_no_support": "stress_score * (11 - manager_support_score)",
    }
    return f"""(
        SELECT *,
            coalesce(list_position({list(SENIORITY_LEVELS)}, seniority_level), 3) AS seniority_ord,
            coalesce(list_position({list(COMPANY_SIZES)}, company_size), 3) AS company_size_ord,
            if(work_hours_per_week > 50, 1, 0) AS overworked,
            if(sleep_hours_per_night < 6, 1, 0) AS sleep_deprived,
            if(vacation_days_taken < 5, 1, 0) AS no_vacation,
            if(meetings_per_day > 7, 1, 0) AS high_meetings,
            if(exercise_days_per_week = 0, 1, 0) AS no_exercise,
            {", ".join(f"try(if(isfinite({sql}), {sql}, NULL)) AS {name}" for name, sql in measures.items())}
        FROM {table})"""


def box_stats(values: str, by: str) -> str:
    """Box plot statistics of the column ``value`` per group."""
    return f"""
        SELECT {by}, count(value) AS n, q1, median, q3,
            min(value) FILTER (NOT is_outside) AS whisker_low, max(value) FILTER (NOT is_outside) AS whisker_high,
            count(*) FILTER (is_outside) AS outliers
        FROM (
            SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_outside
            FROM {values} JOIN (
                SELECT {by}, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
                FROM {values} GROUP BY ALL
            ) USING ({by}))
        GROUP BY {by}, q1, median, q3"""


SKEW = "CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE skewness(value) END"
KURTOSIS = "CASE WHEN count(value) < 4 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE kurtosis(value) END"

PREDICTED = """
    CASE WHEN p_high >= greatest(p_high, p_low, p_moderate, p_severe) - 1e-9 THEN 'High'
         WHEN p_low >= greatest(p_high, p_low, p_moderate, p_severe) - 1e-9 THEN 'Low'
         WHEN p_moderate >= greatest(p_high, p_low, p_moderate, p_severe) - 1e-9 THEN 'Moderate'
         ELSE 'Severe' END"""

LEVEL_LIST = (
    f"(SELECT unnest({list(LEVELS)}) AS level, unnest([1, 2, 3, 4]) AS position)"
)

REQUESTS = (
    f"requests AS (SELECT DISTINCT * FROM {finite_values_subquery('risk_requests')})"
)

RESPONSES = f"""
    responses AS {finite_values_subquery("survey_responses")},
    labelled AS (SELECT *, burnout_level AS label FROM responses WHERE burnout_level IN {LEVELS})"""

DEDUPLICATED = f"""{RESPONSES},
    deduplicated AS (
        FROM responses QUALIFY row_number() OVER (PARTITION BY {", ".join(ANSWERS)} ORDER BY employee_id) = 1)"""

FENCES = f"""{DEDUPLICATED},
    fences AS (
        SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM {unpivot_or_nulls("deduplicated", FENCE_COLUMNS)} GROUP BY column_name)"""

IS_OUTLIER = "(value < low - 1e-9 OR value > high + 1e-9)"

CLEANED = f"""{FENCES},
    flag_counts AS (
        SELECT employee_id, (count(*) FILTER {IS_OUTLIER})::INT AS flags
        FROM {unpivot("deduplicated", FENCE_COLUMNS)} JOIN fences USING (column_name) GROUP BY employee_id),
    cleaned AS (FROM deduplicated JOIN flag_counts USING (employee_id) WHERE flags < 2),
    training AS (
        SELECT employee_id, burnout_level AS label, {", ".join(ALL_INPUTS.order)}
        FROM {with_features("cleaned")} WHERE burnout_level IN {LEVELS})"""
