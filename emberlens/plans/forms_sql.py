"""The prediction form's metadata and validation jobs in DuckDB SQL."""

from emberlens.operators.feature_selection import ALL_INPUTS
from emberlens.operators.forms import OTHER_SECTION, SECTIONS
from emberlens.plans.shared_sql import (
    CLEANED,
    REQUESTS,
    unpivot_or_nulls,
    unpivot,
    with_features,
)
from emberlens.schema import FORM_SCHEMA, INPUT_CATEGORICALS, INPUT_NUMERICS

_IS_INTEGER = f"column_name IN {tuple(name for name, dtype in FORM_SCHEMA.items() if dtype == 'bigint')}"
_SECTION_CASES = " ".join(
    f"WHEN column_name IN {columns} THEN '{section}'"
    for section, columns in SECTIONS.items()
)

_LIMITS = f"""{CLEANED},
    limits AS (
        SELECT column_name, if(column_name IN {INPUT_NUMERICS}, 'numeric', 'derived') AS kind,
            min(value) AS min_value, max(value) AS max_value, median(value) AS median
        FROM {unpivot_or_nulls(with_features("cleaned"), ALL_INPUTS.numeric)} GROUP BY column_name
        UNION ALL BY NAME
        SELECT column_name, 'categorical' AS kind, list_sort(list_distinct(list(value))) AS options
        FROM {unpivot_or_nulls("cleaned", INPUT_CATEGORICALS, "VARCHAR")} GROUP BY column_name)"""

PUBLISH_FEATURE_META = f"""
    WITH {_LIMITS}
    SELECT column_name AS feature, kind, list_position({list(ALL_INPUTS.order)}, column_name) AS position,
        min_value, max_value, median, if(kind = 'numeric', {_IS_INTEGER}, NULL) AS is_integer, options, q1, q3, low, high
    FROM limits LEFT JOIN fences USING (column_name)"""

FORM_FIELDS = f"""
    WITH {_LIMITS}
    SELECT column_name AS field, CASE {_SECTION_CASES} ELSE '{OTHER_SECTION}' END AS section, min_value, max_value,
        if(kind = 'numeric', if({_IS_INTEGER}, 1, 0.1), NULL)::DOUBLE AS step,
        if({_IS_INTEGER}, trunc(median), median) AS default_number,
        len(options) AS option_count, options[1] AS default_text
    FROM limits WHERE kind != 'derived'"""

VALIDATE_REQUESTS = f"""
    WITH {_LIMITS}, {REQUESTS}
    SELECT * FROM (
        SELECT request_id, column_name AS field,
            CASE WHEN value IS NULL THEN 'missing' WHEN value < min_value THEN 'below'
                 WHEN value > max_value THEN 'above' END AS problem
        FROM {unpivot("requests", INPUT_NUMERICS)} JOIN limits USING (column_name)
        UNION ALL
        SELECT request_id, column_name,
            CASE WHEN value IS NULL THEN 'missing' WHEN NOT list_contains(options, value) THEN 'unknown' END
        FROM {unpivot("requests", INPUT_CATEGORICALS, "VARCHAR")} JOIN limits USING (column_name))
    WHERE problem IS NOT NULL"""
