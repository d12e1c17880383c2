"""DuckDB reference queries for the expected output of each streaming job once all rows have arrived."""

from emberlens.plans.evaluation_sql import VOTES
from emberlens.plans.ingest_sql import FIELDS
from emberlens.plans.scoring_sql import SCORED_REQUESTS, WARNINGS
from emberlens.plans.shared_sql import (
    FENCES,
    KURTOSIS,
    PREDICTED,
    REQUESTS,
    RESPONSES,
    SKEW,
    unpivot_or_nulls,
    unpivot,
)
from emberlens.schema import ANSWERS, FENCE_COLUMNS, LEVELS, NUMERIC_ANSWERS

STREAM_INGEST_CSV = f"""
    WITH {FIELDS}
    SELECT * EXCLUDE (line_id), line_id FROM accepted QUALIFY line_id = max(line_id) OVER (PARTITION BY employee_id)"""

STREAM_DEDUP_RESPONSES = f"""
    WITH {RESPONSES}
    SELECT min(employee_id) AS employee_id, burnout_level, count(*) AS copies
    FROM responses GROUP BY {", ".join(ANSWERS)}"""

STREAM_LEVEL_SHARES = f"""
    WITH {RESPONSES}
    SELECT work_mode, burnout_level, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY work_mode) AS share,
        avg(work_hours_per_week) AS avg_hours, avg(sleep_hours_per_night) AS avg_sleep, avg(stress_score) AS avg_stress
    FROM responses WHERE work_mode IS NOT NULL AND burnout_level IS NOT NULL GROUP BY work_mode, burnout_level"""

STREAM_NUMERIC_PROFILE = f"""
    WITH {RESPONSES}
    SELECT column_name, count(value) AS n, count(employee_id) - n AS missing, avg(value) AS mean,
        stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value,
        {SKEW} AS skew, {KURTOSIS} AS kurtosis
    FROM {unpivot_or_nulls("responses", NUMERIC_ANSWERS)} GROUP BY column_name"""

STREAM_SCORE_REQUESTS = f"""
    WITH {FENCES}, {SCORED_REQUESTS}, {WARNINGS}
    SELECT request_id, submitted_at, scored.* EXCLUDE (request_id),
        (SELECT count(*)::INT FROM warnings WHERE request_id = scored.request_id) AS warning_count
    FROM requests JOIN scored USING (request_id)"""

STREAM_DAILY_WARNINGS = f"""
    WITH {FENCES}, {REQUESTS}
    SELECT make_timestamp(epoch_us(submitted_at))::DATE AS day, column_name, count(*) AS requests,
        count(value) AS answered,
        count(*) FILTER (value < low - 1e-9) AS below, count(*) FILTER (value > high + 1e-9) AS above
    FROM {unpivot("requests", FENCE_COLUMNS)} JOIN fences USING (column_name) GROUP BY ALL"""

STREAM_VOTE_CONFUSION = f"""
    WITH {VOTES}
    SELECT run_id, actual, {PREDICTED} AS predicted, count(*) AS n
    FROM soft JOIN validation_cases USING (case_id) WHERE actual IN {LEVELS} GROUP BY ALL"""
