"""The exploratory data analysis jobs in DuckDB SQL."""

from emberlens.plans.profiling import (
    CORRELATED_COLUMNS,
    COUNTED_COLUMNS,
    DENSITY_FEATURES,
)
from emberlens.plans.shared_sql import (
    CLEANED,
    DEDUPLICATED,
    KURTOSIS,
    LEVEL_LIST,
    RESPONSES,
    SKEW,
    unpivot_or_nulls,
    box_stats,
    unpivot,
)
from emberlens.schema import FENCE_COLUMNS, INPUT_CATEGORICALS, NUMERIC_ANSWERS, TABLES

_TYPES = TABLES["survey_responses"]
_NUMERIC_COLUMNS = [name for name, dtype in _TYPES.items() if dtype != "string"]
_STRING_COLUMNS = [name for name, dtype in _TYPES.items() if dtype == "string"]
_KINDS = [
    {"bigint": "integer", "double": "float", "string": "text"}[dtype]
    for dtype in _TYPES.values()
]

_LINE_ITEM_KEYS = ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber")
_LINE_ITEM_NUMERIC_COLUMNS = (
    *_LINE_ITEM_KEYS,
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
)
_LINE_ITEM_STRING_COLUMNS = ("l_returnflag", "l_linestatus")

PUBLISH_PROFILE_REPORT = f"""
    WITH {DEDUPLICATED},
    figures AS (
        SELECT column_name, [
            count(value), avg(value), stddev_samp(value), min(value), quantile_cont(value, 0.25), median(value),
            quantile_cont(value, 0.75), max(value), {SKEW}, {KURTOSIS}] AS numbers
        FROM {unpivot_or_nulls("deduplicated", _NUMERIC_COLUMNS)} GROUP BY column_name),
    texts AS {unpivot_or_nulls("deduplicated", _STRING_COLUMNS, "VARCHAR")}
    SELECT 'numeric' AS section, column_name,
        unnest(['count', 'mean', 'std', 'min', 'q25', 'median', 'q75', 'max', 'skew', 'kurtosis']) AS item,
        unnest(numbers) AS value
    FROM figures
    UNION ALL SELECT 'cardinality', column_name, 'distinct', count(DISTINCT value) FROM texts GROUP BY column_name
    UNION ALL (
        SELECT 'top_values', column_name, value, count(*) FROM texts WHERE value IS NOT NULL GROUP BY column_name, value
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) <= 10)
    UNION ALL SELECT 'target', 'burnout_level', burnout_level, count(*) FROM deduplicated
    WHERE burnout_level IS NOT NULL GROUP BY burnout_level"""

PROFILE_ANY_TABLE = f"""
    SELECT column_name, 'numeric' AS kind, count(value) AS n, count(l_orderkey) - n AS missing, avg(value) AS mean,
        stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS q25, median(value) AS median,
        quantile_cont(value, 0.75) AS q75, max(value) AS max_value
    FROM (SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM {unpivot_or_nulls("lineitem", _LINE_ITEM_NUMERIC_COLUMNS)})
    GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, 'text' AS kind, sum(filled)::BIGINT AS n, sum(total - filled)::BIGINT AS missing,
        count(value) AS cardinality, first(value ORDER BY filled DESC, value) AS top_value,
        nullif(max(filled), 0) AS top_count
    FROM (
        SELECT column_name, value, count(value) AS filled, count(l_orderkey) AS total
        FROM {unpivot_or_nulls("lineitem", _LINE_ITEM_STRING_COLUMNS, "VARCHAR")} GROUP BY column_name, value)
    GROUP BY column_name"""

NOTEBOOK_EDA_REPORT = f"""
    WITH {RESPONSES}
    SELECT column_name, list_position({list(_TYPES)}, column_name) AS position, {_KINDS}[position] AS kind,
        total_rows, missing, mean, std, min_value, max_value
    FROM (
        SELECT column_name, count(employee_id) AS total_rows, total_rows - count(value) AS missing
        FROM {unpivot_or_nulls("responses", list(_TYPES), "VARCHAR")} GROUP BY column_name)
    LEFT JOIN (
        SELECT column_name, avg(value) AS mean, stddev_samp(value) AS std,
            min(value) AS min_value, max(value) AS max_value
        FROM {unpivot("responses", _NUMERIC_COLUMNS)} GROUP BY column_name
    ) USING (column_name)"""

COLUMN_KIND_SUMMARY = f"""
    SELECT kind, count(*) AS "columns", count(*) FILTER (missing > 0) AS incomplete_columns,
        max(total_rows) AS total_rows, sum(missing)::BIGINT AS missing_cells
    FROM ({NOTEBOOK_EDA_REPORT}) GROUP BY kind"""

LEVEL_BALANCE = f"""
    WITH {DEDUPLICATED}
    SELECT level, position, n, 100 * n / sum(n) OVER () AS percent
    FROM {LEVEL_LIST}
    LEFT JOIN (SELECT burnout_level AS level, count(*) AS n FROM deduplicated GROUP BY ALL) USING (level)"""

CATEGORY_COUNTS = f"""
    WITH {DEDUPLICATED}
    SELECT column_name, value, count(*) AS n,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT AS position
    FROM {unpivot("deduplicated", COUNTED_COLUMNS, "VARCHAR")} WHERE value IS NOT NULL GROUP BY column_name, value"""


def _histogram_ctes(source: str, group_by: str, bins: int, tolerance: float) -> str:
    return f"""
        ranges AS (
            SELECT {group_by}, if(max(value) - min(value) <= {tolerance}, 0.5, 0) AS margin,
                min(value) - margin AS lo, max(value) + margin AS hi, count(*) AS total
            FROM {source} WHERE value IS NOT NULL GROUP BY {group_by}),
        filled AS (
            SELECT {group_by}, least(floor({bins} * (value - lo) / (hi - lo) + 1e-9), {bins - 1})::INT AS bin, count(*) AS n
            FROM {source} JOIN ranges USING ({group_by}) WHERE value IS NOT NULL GROUP BY ALL),
        histogram AS (
            SELECT * REPLACE (coalesce(n, 0) AS n)
            FROM (SELECT *, unnest(range({bins}))::INT AS bin FROM ranges) LEFT JOIN filled USING ({group_by}, bin))"""


NUMERIC_HISTOGRAMS = f"""
    WITH {DEDUPLICATED}, {_histogram_ctes(unpivot("deduplicated", NUMERIC_ANSWERS), "column_name", 40, 0)}
    SELECT column_name, bin, lo AS range_min, hi AS range_max, n FROM histogram"""

DENSITY_BY_LEVEL = f"""
    WITH {CLEANED}, {_histogram_ctes(unpivot("training", DENSITY_FEATURES), "column_name, label", 50, 1e-9)}
    SELECT column_name AS feature, label AS level, bin, lo, (hi - lo) / 50 AS bin_width, n,
        n / (total * bin_width) AS density
    FROM histogram"""

CORRELATION_LOWER_TRIANGLE = f"WITH {DEDUPLICATED}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS r
    FROM deduplicated WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for index, a in enumerate(CORRELATED_COLUMNS)
    for b in CORRELATED_COLUMNS[:index]
)

BOX_STATS_CLEANED = f"WITH {CLEANED} {box_stats(unpivot_or_nulls('cleaned', FENCE_COLUMNS), 'column_name')}"

BOX_STATS_BEFORE_AFTER = f"""
    WITH {CLEANED},
    stages AS (
        SELECT 'before' AS stage, * FROM deduplicated UNION ALL SELECT 'after', * EXCLUDE (flags) FROM cleaned)
    {box_stats(unpivot("stages", FENCE_COLUMNS), "stage, column_name")}"""

LEVEL_SHARES_BY_GROUP = f"""
    SELECT column_name AS group_column, value AS group_value, burnout_level, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, value) AS share
    FROM {unpivot("survey_responses", INPUT_CATEGORICALS, "VARCHAR")}
    WHERE value IS NOT NULL AND burnout_level IS NOT NULL GROUP BY column_name, value, burnout_level"""
