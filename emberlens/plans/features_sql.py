"""The feature and encoding jobs in DuckDB SQL."""

from collections.abc import Sequence

from emberlens.functions.features import DERIVED_FEATURES
from emberlens.operators.feature_selection import ALL_INPUTS
from emberlens.plans.shared_sql import (
    CLEANED,
    LEVEL_NAMES,
    REQUESTS,
    RESPONSES,
    unpivot_or_nulls,
    unpivot,
    format_each,
    with_features,
)
from emberlens.schema import (
    INPUT_NUMERICS,
    MODEL_CATEGORICALS,
    MODEL_LEVELS,
    ONE_HOT_COLUMNS,
    TARGET_ENCODED_COLUMNS,
)


def _scaling_ctes(fit_table: str, transform_table: str, columns: Sequence[str]) -> str:
    return f"""
        medians AS (SELECT column_name, median(value) AS middle FROM {unpivot_or_nulls(fit_table, columns)} GROUP BY ALL),
        scalings AS (
            SELECT column_name, middle, avg(coalesce(value, middle)) AS mean,
                if(min(value) = max(value), 1, stddev_pop(coalesce(value, middle))) AS divisor
            FROM medians LEFT JOIN {unpivot(fit_table, columns)} USING (column_name) GROUP BY ALL),
        scaled AS (
            SELECT request_id, column_name, coalesce(value, middle) AS imputed,
                coalesce((imputed - mean) / divisor, 0) AS z_score
            FROM {unpivot(transform_table, columns)} JOIN scalings USING (column_name))"""


def _category_encoding_ctes(fit_table: str) -> str:
    return f"""
        commonest AS (
            SELECT column_name, value AS fill FROM {unpivot(fit_table, MODEL_CATEGORICALS, "VARCHAR")}
            WHERE value IS NOT NULL GROUP BY column_name, value
            QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1),
        seen AS (
            SELECT *, coalesce(value, fill) AS category
            FROM {unpivot(fit_table, MODEL_CATEGORICALS, "VARCHAR")} JOIN commonest USING (column_name)),
        asked AS (
            SELECT request_id, column_name, coalesce(value, fill) AS category
            FROM {unpivot("requests", MODEL_CATEGORICALS, "VARCHAR")} LEFT JOIN commonest USING (column_name)),
        one_hot AS (
            SELECT request_id, column_name, [if(known = category, 1, 0) FOR known IN coalesce(categories, [])] AS slots
            FROM asked LEFT JOIN (
                SELECT column_name, list(DISTINCT category ORDER BY category) AS categories FROM seen GROUP BY ALL
            ) USING (column_name)
            WHERE column_name IN {ONE_HOT_COLUMNS})"""


def _target_encoding_ctes(fit_table: str) -> str:
    return f"""
        priors AS (
            SELECT level, count(*) AS total, avg((label = level)::INT) AS p
            FROM (SELECT label, unnest({list(MODEL_LEVELS)}) AS level FROM {fit_table}) GROUP BY level),
        encodings AS (
            SELECT column_name, category, level, n, n * p * (1 - p) / nullif(n * p * (1 - p) + m * (1 - m), 0) AS trust,
                coalesce(trust * m + (1 - trust) * p, p) AS encoding
            FROM (
                SELECT column_name, category, level, count(*) AS n, avg((label = level)::INT) AS m
                FROM (SELECT *, unnest({list(MODEL_LEVELS)}) AS level FROM seen)
                WHERE column_name IN {TARGET_ENCODED_COLUMNS} GROUP BY ALL
            ) JOIN priors USING (level))"""


DERIVE_FEATURES = f"""
    WITH {RESPONSES} SELECT employee_id, {", ".join(DERIVED_FEATURES)} FROM {with_features("responses")}"""

SELECT_FEATURE_MATRIX = f"""
    WITH {RESPONSES}
    SELECT employee_id, work_hours_per_week, stress_score, {", ".join(DERIVED_FEATURES)}, country
    FROM {with_features("responses")}"""

IMPUTE_REQUESTS = f"""
    WITH {RESPONSES}, {REQUESTS}, {_scaling_ctes("responses", "requests", INPUT_NUMERICS)}, {_category_encoding_ctes("responses")}
    SELECT * FROM (
        SELECT request_id, {format_each("max(imputed) FILTER (column_name = '{0}') AS {0}", INPUT_NUMERICS)}
        FROM scaled GROUP BY request_id)
    JOIN (
        SELECT request_id, {format_each("max(category) FILTER (column_name = '{0}') AS {0}", MODEL_CATEGORICALS)}
        FROM asked GROUP BY request_id
    ) USING (request_id)"""

STANDARDIZE_REQUESTS = f"""
    WITH {RESPONSES}, {REQUESTS}, {_scaling_ctes("responses", "requests", INPUT_NUMERICS)}
    SELECT request_id, {format_each("max(z_score) FILTER (column_name = '{0}') AS {0}", INPUT_NUMERICS)}
    FROM scaled GROUP BY request_id"""

ONE_HOT_REQUESTS = f"""
    WITH {RESPONSES}, {REQUESTS}, {_category_encoding_ctes("responses")}
    SELECT request_id, {format_each("max(slots) FILTER (column_name = '{0}') AS {0}_slots", ONE_HOT_COLUMNS)}
    FROM one_hot GROUP BY request_id"""

TARGET_ENCODING_TABLE = f"""
    WITH {RESPONSES}, {REQUESTS}, {_category_encoding_ctes("labelled")}, {_target_encoding_ctes("labelled")}
    SELECT column_name, category, n, {format_each("max(encoding) FILTER (lower(level) = '{0}') AS enc_{0}", LEVEL_NAMES)}
    FROM encodings GROUP BY column_name, category, n
    UNION ALL
    SELECT 'prior', 'unseen', coalesce(max(total), 0), {format_each("max(p) FILTER (lower(level) = '{0}')", LEVEL_NAMES)}
    FROM priors"""

MODEL_INPUT_VECTORS = f"""
    WITH {CLEANED}, {REQUESTS}, {_scaling_ctes("training", with_features("requests"), ALL_INPUTS.numeric)},
    {_category_encoding_ctes("training")}, {_target_encoding_ctes("training")},
    parts AS (
        SELECT request_id, column_name, [z_score] AS part FROM scaled
        UNION ALL SELECT request_id, column_name, slots FROM one_hot
        UNION ALL SELECT request_id, column_name, list(coalesce(encoding, p, 0.25) ORDER BY level)
        FROM (SELECT *, unnest({list(MODEL_LEVELS)}) AS level FROM asked WHERE column_name IN {TARGET_ENCODED_COLUMNS})
        LEFT JOIN priors USING (level) LEFT JOIN encodings USING (column_name, category, level)
        GROUP BY request_id, column_name)
    SELECT request_id, flatten(list(part ORDER BY place)) AS features
    FROM (
        SELECT *, list_position({[*ALL_INPUTS.numeric, *ONE_HOT_COLUMNS, *TARGET_ENCODED_COLUMNS]}, column_name)
            AS place
        FROM parts)
    GROUP BY request_id"""
