"""Input table schemas and questionnaire column groups."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in table order."""

RESPONSE_ID = "employee_id"
REQUEST_ID = "request_id"
LEVEL_COLUMN = "burnout_level"

# The burnout levels in display order. Models and probability columns use alphabetical order.
LEVELS = ("Low", "Moderate", "High", "Severe")
MODEL_LEVELS = tuple(sorted(LEVELS))
PROBABILITY_COLUMNS = tuple(f"p_{level.lower()}" for level in MODEL_LEVELS)
WEIGHT_COLUMNS = tuple(f"w_{level.lower()}" for level in MODEL_LEVELS)

# Fields shared by the questionnaire and the prediction form.
FORM_SCHEMA: Columns = {
    "age": "bigint",
    "gender": "string",
    "country": "string",
    "job_role": "string",
    "seniority_level": "string",
    "years_experience": "bigint",
    "years_at_company": "double",
    "company_size": "string",
    "industry": "string",
    "work_mode": "string",
    "salary_usd": "bigint",
    "work_hours_per_week": "bigint",
    "meetings_per_day": "double",
    "team_size": "bigint",
    "sleep_hours_per_night": "double",
    "exercise_days_per_week": "bigint",
    "vacation_days_taken": "bigint",
    "therapy_access": "bigint",
    "uses_therapy": "bigint",
    "ai_tools_daily": "bigint",
    "manager_support_score": "double",
    "work_life_balance_score": "double",
    "job_satisfaction_score": "double",
    "social_support_score": "double",
    "deadline_pressure_score": "double",
    "autonomy_score": "double",
    "stress_score": "double",
}

# Outcomes and clinical scores. They would cause target leakage, so they must not be used as model features.
LEAKAGE_SCHEMA: Columns = {
    "burnout_score": "double",
    "phq9_score": "bigint",
    "phq9_category": "string",
    "gad7_score": "bigint",
    "gad7_category": "string",
    "seeks_mental_health_support": "bigint",
    "job_change_intention": "bigint",
}

RESPONSE_SCHEMA: Columns = {
    RESPONSE_ID: "bigint",
    **FORM_SCHEMA,
    **LEAKAGE_SCHEMA,
    LEVEL_COLUMN: "string",
}

TABLES: Mapping[str, Columns] = {
    "survey_responses": RESPONSE_SCHEMA,
    "survey_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
    "risk_requests": {REQUEST_ID: "bigint", "submitted_at": "timestamp", **FORM_SCHEMA},
    "validation_cases": {
        "case_id": "bigint",
        "run_id": "bigint",
        "fold": "int",
        "actual": "string",
    },
    "member_scores": {
        "case_id": "bigint",
        "member": "string",
        **dict.fromkeys(PROBABILITY_COLUMNS, "double"),
    },
    "run_reports": {"report_id": "bigint", "body": "string"},
    "explore_views": {
        "view_id": "bigint",
        "countries": "array<string>",
        "job_roles": "array<string>",
        "work_modes": "array<string>",
        "age_range": "struct<low:bigint,high:bigint>",
        "hours_range": "struct<low:bigint,high:bigint>",
        "group_column": "string",
        "histogram_column": "string",
        "box_column": "string",
        "download": "boolean",
    },
    "model_terms": {
        "term_id": "bigint",
        "member": "string",
        "feature": "string",
        "category": "string",
        "threshold": "double",
        "fill": "double",
        **dict.fromkeys(WEIGHT_COLUMNS, "double"),
    },
}

INPUT_NUMERICS = tuple(name for name, dtype in FORM_SCHEMA.items() if dtype != "string")
INPUT_CATEGORICALS = tuple(
    name for name, dtype in FORM_SCHEMA.items() if dtype == "string"
)
ANSWERS = tuple(name for name in RESPONSE_SCHEMA if name != RESPONSE_ID)
NUMERIC_ANSWERS = tuple(name for name in ANSWERS if RESPONSE_SCHEMA[name] != "string")

# Categorical model features. Low-cardinality columns are one-hot encoded; the rest are target-encoded.
MODEL_CATEGORICALS = ("gender", "country", "job_role", "industry", "work_mode")
ONE_HOT_COLUMNS = ("gender", "work_mode")
TARGET_ENCODED_COLUMNS = ("country", "job_role", "industry")

# Columns checked against outlier fences. They have no fixed scale, so data entry errors can be extreme.
FENCE_COLUMNS = (
    "salary_usd",
    "work_hours_per_week",
    "meetings_per_day",
    "team_size",
    "sleep_hours_per_night",
    "vacation_days_taken",
    "years_experience",
    "years_at_company",
)


def to_ddl(schema: Columns) -> str:
    """Format ``schema`` as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
