"""DuckDB SQL equivalents of the prediction page jobs."""

from emberlens.operators.feature_selection import ALL_INPUTS
from emberlens.operators.forms import PROFILE_COLUMNS
from emberlens.plans.forms_sql import FORM_FIELDS
from emberlens.plans.scoring import KEY_SLIDERS
from emberlens.plans.shared_sql import (
    FENCES,
    IS_OUTLIER,
    LEVEL_NAMES,
    PREDICTED,
    REQUESTS,
    RESPONSES,
    unpivot,
    format_each,
    with_features,
)
from emberlens.schema import FENCE_COLUMNS, LEVELS


def _scoring_ctes(table: str, key: str) -> str:
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN {name}::DOUBLE" for name in ALL_INPUTS.numeric
    )
    categorical_cases = " ".join(
        f"WHEN '{name}' THEN {name}" for name in ALL_INPUTS.categorical
    )
    return f"""
        term_values AS (
            SELECT {key}, member, w_high, w_low, w_moderate, w_severe,
                list_bool_and([isfinite(x) FOR x IN [threshold, fill, w_high, w_low, w_moderate, w_severe]]) AS is_used,
                coalesce(
                    CASE WHEN category IS NOT NULL THEN (CASE feature {categorical_cases} END = category)::DOUBLE
                         WHEN threshold IS NOT NULL THEN (CASE feature {numeric_cases} END > threshold)::DOUBLE
                         ELSE CASE feature {numeric_cases} END END,
                    fill) AS value
            FROM (
                SELECT *, unnest((SELECT list(model_terms) FROM model_terms), recursive := true)
                FROM {with_features(table)})),
        margins AS (
            SELECT {key}, {format_each("sum(if(is_used, value * w_{0}, 0)) AS m_{0}", LEVEL_NAMES)}
            FROM term_values GROUP BY {key}, member),
        odds AS (
            SELECT {key}, {format_each("exp(m_{0} - greatest(m_high, m_low, m_moderate, m_severe)) AS e_{0}", LEVEL_NAMES)}
            FROM margins),
        scored AS (
            SELECT {key}, {format_each("avg(e_{0} / (e_high + e_low + e_moderate + e_severe)) AS p_{0}", LEVEL_NAMES)},
                {PREDICTED} AS predicted,
                12.5 * p_low + 37.5 * p_moderate + 62.5 * p_high + 87.5 * p_severe AS risk_score
            FROM odds GROUP BY {key})"""


SCORED_REQUESTS = f"{REQUESTS}, {_scoring_ctes('requests', 'request_id')}"

WARNINGS = f"""
    warnings AS (
        SELECT request_id, column_name, value, low, high
        FROM {unpivot("requests", FENCE_COLUMNS)} JOIN fences USING (column_name) WHERE {IS_OUTLIER})"""

_PROFILES = f"""
    profiles AS (
        SELECT label AS level, column_name, median(value) AS median, value_range
        FROM {unpivot("labelled", PROFILE_COLUMNS)} JOIN (
            SELECT column_name, max(value) - min(value) AS value_range
            FROM {unpivot("responses", PROFILE_COLUMNS)} GROUP BY column_name
        ) USING (column_name)
        GROUP BY label, column_name, value_range)"""

_MEDIAN_COMPARISONS = f"""{_PROFILES},
    typical AS (
        SELECT request_id, column_name, predicted, value, median AS level_median
        FROM {unpivot("requests", PROFILE_COLUMNS)} JOIN scored USING (request_id) JOIN profiles USING (column_name)
        WHERE level = predicted AND abs(value - median) < 0.2 * value_range - 1e-9)"""

SCORE_REQUESTS = f"WITH {SCORED_REQUESTS} SELECT * FROM scored"

PROBABILITY_BREAKDOWN = f"""
    WITH {SCORED_REQUESTS}
    SELECT request_id, unnest({list(LEVELS)}) AS level, unnest([1, 2, 3, 4]) AS position,
        unnest([p_low, p_moderate, p_high, p_severe]) AS probability, level = predicted AS is_predicted
    FROM scored"""

LEVEL_MEDIANS = f"WITH {RESPONSES}, {_PROFILES} SELECT * FROM profiles"

KEY_DRIVERS = (
    f"WITH {RESPONSES}, {SCORED_REQUESTS}, {_MEDIAN_COMPARISONS} SELECT * FROM typical"
)

RANGE_WARNINGS = f"WITH {FENCES}, {REQUESTS}, {WARNINGS} SELECT * FROM warnings"

PREDICT_PAGE_BATCH = f"""
    WITH {FENCES}, {SCORED_REQUESTS}, {_MEDIAN_COMPARISONS}, {WARNINGS}
    SELECT request_id, predicted, risk_score, [p_low, p_moderate, p_high, p_severe] AS probabilities,
        coalesce((SELECT list_sort(list(column_name)) FROM typical WHERE request_id = s.request_id), []) AS drivers,
        coalesce((SELECT list_sort(list(column_name)) FROM warnings WHERE request_id = s.request_id), []) AS warnings
    FROM scored AS s"""

WHAT_IF_SLIDERS = f"""
    WITH {REQUESTS},
    moves AS (
        SELECT field, unnest(['min', 'default', 'max']) AS setting,
            unnest([min_value, default_number, max_value]) AS moved_to
        FROM ({FORM_FIELDS}) WHERE field IN {KEY_SLIDERS} AND min_value IS NOT NULL),
    changed AS (
        SELECT * REPLACE ({format_each("if(field = '{0}', moved_to, {0}) AS {0}", KEY_SLIDERS)})
        FROM (SELECT *, unnest((SELECT list(moves) FROM moves), recursive := true) FROM requests)),
    {_scoring_ctes("changed", "request_id, field, setting, moved_to")}
    SELECT request_id, field AS column_name, setting, moved_to AS value, scored.predicted, scored.risk_score,
        base.predicted AS base_predicted, base.risk_score AS base_risk_score
    FROM scored JOIN ({SCORE_REQUESTS}) AS base USING (request_id)"""

EVALUATE_STORED_MODEL = f"""
    WITH {RESPONSES}, {_scoring_ctes("labelled", "employee_id")},
    outcomes AS (SELECT employee_id, label AS actual, predicted FROM labelled JOIN scored USING (employee_id)),
    per_level AS (
        SELECT count(*) FILTER (actual = predicted) / count(*) AS f1
        FROM (SELECT *, unnest([actual, predicted]) AS level FROM outcomes) GROUP BY level)
    SELECT actual, predicted, count(employee_id) AS n,
        (SELECT avg((actual = predicted)::INT) FROM outcomes) AS accuracy, (SELECT avg(f1) FROM per_level) AS macro_f1
    FROM (SELECT *, unnest({list(LEVELS)}) AS predicted FROM (SELECT unnest({list(LEVELS)}) AS actual))
    LEFT JOIN outcomes USING (actual, predicted) GROUP BY actual, predicted"""
