"""DuckDB SQL reference queries for the explore page jobs."""

from collections.abc import Sequence

from emberlens.operators.views import HEAT_MAP_COLUMNS
from emberlens.plans.shared_sql import (
    RESPONSES,
    unpivot_or_nulls,
    box_stats,
    unpivot,
    format_each,
)
from emberlens.schema import INPUT_CATEGORICALS, LEVELS, NUMERIC_ANSWERS, TABLES

_STRING_COLUMNS = [
    name for name, dtype in TABLES["survey_responses"].items() if dtype == "string"
]
_LABELS = [
    name.replace("_score", "").replace("_", " ").title() for name in HEAT_MAP_COLUMNS
]
_HEAT_MAP_VALUES = format_each("{0}::DOUBLE", HEAT_MAP_COLUMNS)

_MATCHES = f"""{RESPONSES},
    matches AS (
        SELECT view_id, responses.* FROM explore_views JOIN responses
            ON (countries IS NULL OR list_contains(countries, country))
            AND (job_roles IS NULL OR list_contains(job_roles, job_role))
            AND (work_modes IS NULL OR list_contains(work_modes, work_mode))
            AND (age_range.low IS NULL OR age >= age_range.low)
            AND (age_range.high IS NULL OR age <= age_range.high)
            AND (hours_range.low IS NULL OR work_hours_per_week >= hours_range.low)
            AND (hours_range.high IS NULL OR work_hours_per_week <= hours_range.high))"""


def _selected_column_ctes(
    setting: str,
    default: str,
    columns: Sequence[str],
    dtype: str,
    needed: str = "burnout_level",
) -> str:
    return f"""{_MATCHES},
        chosen AS (
            SELECT view_id, burnout_level, value
            FROM {unpivot("matches", columns, dtype)} JOIN explore_views USING (view_id)
            WHERE column_name = coalesce({setting}, '{default}') AND value IS NOT NULL AND {needed} IS NOT NULL)"""


def _histogram_query(by: str, needed: str) -> str:
    return f"""
        WITH {_selected_column_ctes("histogram_column", "stress_score", NUMERIC_ANSWERS, "DOUBLE", needed)}
        SELECT {by}, least(floor(40 * (value - range_min) / (range_max - range_min) + 1e-9), 39)::INT AS bin,
            range_min, range_max, count(*) AS n
        FROM chosen JOIN (
            SELECT view_id, if(min(value) = max(value), 0.5, 0) AS margin,
                min(value) - margin AS range_min, max(value) + margin AS range_max
            FROM chosen GROUP BY view_id
        ) USING (view_id)
        GROUP BY ALL"""


EXPLORE_FILTER_OPTIONS = f"""
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY value) AS position, value AS option,
        NULL::BIGINT AS bound
    FROM {unpivot("survey_responses", ("country", "job_role", "work_mode"), "VARCHAR")}
    WHERE value IS NOT NULL GROUP BY column_name, value
    UNION ALL
    SELECT column_name, unnest([1, 2]), NULL, unnest([min(value), max(value)])
    FROM {unpivot_or_nulls("survey_responses", ("age", "work_hours_per_week"), "BIGINT")} GROUP BY column_name"""

EXPLORE_PAGE_REFRESH = f"""
    WITH {_MATCHES}
    SELECT view_id, level, position, nullif(count(*) FILTER (burnout_level = level), 0) AS n,
        count(employee_id) AS matched
    FROM (SELECT view_id, unnest({list(LEVELS)}) AS level, unnest([1, 2, 3, 4]) AS position FROM explore_views)
    LEFT JOIN matches USING (view_id) GROUP BY view_id, level, position"""

EXPLORE_GROUP_BREAKDOWN = f"""
    WITH {_selected_column_ctes("group_column", "job_role", INPUT_CATEGORICALS, "VARCHAR")}
    SELECT view_id, value AS group_value, burnout_level, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY view_id, value) AS share
    FROM chosen GROUP BY view_id, value, burnout_level"""

EXPLORE_HISTOGRAM = _histogram_query("view_id, burnout_level", needed="burnout_level")

EXPLORE_HISTOGRAM_OVERALL = _histogram_query("view_id", needed="value")

EXPLORE_BOX_STATS = f"""
    WITH {_selected_column_ctes("box_column", "work_hours_per_week", NUMERIC_ANSWERS, "DOUBLE")}
    {box_stats("chosen", "view_id, burnout_level")}"""

EXPLORE_CORRELATION = f"""
    WITH {_MATCHES},
    halves AS (
        SELECT *, unnest({_LABELS}) AS label_a, unnest([{_HEAT_MAP_VALUES}]) AS a
        FROM (SELECT view_id FROM explore_views) LEFT JOIN matches USING (view_id)),
    pairs AS (SELECT view_id, label_a, a, unnest({_LABELS}) AS label_b, unnest([{_HEAT_MAP_VALUES}]) AS b FROM halves)
    SELECT view_id, label_a, label_b, if(isfinite(corr(a, b)), round_even(corr(a, b), 2), NULL) AS r
    FROM pairs GROUP BY view_id, label_a, label_b"""

EXPLORE_PREVIEW = f"""
    WITH {_MATCHES}
    SELECT view_id, (row_number() OVER (PARTITION BY view_id ORDER BY employee_id))::INT AS position,
        * EXCLUDE (view_id)
    FROM matches QUALIFY position <= 200"""

EXPLORE_EXPORT_CSV = f"""
    WITH {_MATCHES}
    SELECT * REPLACE ({format_each("nullif({0}, '') AS {0}", _STRING_COLUMNS)})
    FROM matches SEMI JOIN (FROM explore_views WHERE download) USING (view_id)"""
