"""The home page jobs in DuckDB SQL."""

from emberlens.plans.reports_sql import REPORTS, json_number
from emberlens.plans.shared_sql import RESPONSES

SEVERE_RATE_BY_ROLE = """
    SELECT *, row_number() OVER (ORDER BY rate DESC, job_role) AS position
    FROM (
        SELECT job_role, count(*) AS n, count(*) FILTER (burnout_level = 'Severe') AS severe, severe / n AS rate
        FROM survey_responses WHERE job_role IS NOT NULL GROUP BY job_role)"""

HOME_PAGE_SUMMARY = f"""
    WITH {RESPONSES}, {REPORTS},
    top AS (FROM ({SEVERE_RATE_BY_ROLE}) WHERE position = 1),
    accuracies AS (SELECT report_id, {json_number("report -> 'accuracy'")} AS accuracy FROM reports)
    SELECT count(*) AS total,
        avg(if(burnout_level = 'Severe', 100, 0)) AS severe_pct,
        avg(if(burnout_level IN ('High', 'Severe'), 100, 0)) AS high_plus_pct,
        avg(work_hours_per_week) AS avg_hours, avg(sleep_hours_per_night) AS avg_sleep,
        (SELECT job_role FROM top) AS top_role, (SELECT 100 * rate FROM top) AS top_role_pct,
        avg(stress_score) FILTER (burnout_level = 'Severe') AS stress_severe,
        avg(stress_score) FILTER (burnout_level = 'Low') AS stress_low,
        avg(sleep_hours_per_night) FILTER (burnout_level = 'Severe') AS sleep_severe,
        avg(sleep_hours_per_night) FILTER (burnout_level = 'Low') AS sleep_low,
        sleep_low - sleep_severe AS sleep_gap,
        avg(if(work_hours_per_week > 50, 100, 0)) FILTER (burnout_level = 'Severe') AS overworked_severe_pct,
        avg(if(work_hours_per_week > 50, 100, 0)) FILTER (burnout_level = 'Low') AS overworked_low_pct,
        (SELECT 100 * accuracy FROM accuracies WHERE accuracy IS NOT NULL ORDER BY report_id DESC LIMIT 1)
            AS model_accuracy_pct
    FROM responses"""
