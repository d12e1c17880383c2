"""KPIs for the dashboard's home page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.features import FEATURE_FORMULAS
from emberlens.functions.sql import to_aliased_columns, flag, literal
from emberlens.operators.ordering import with_position

_SEVERE = "burnout_level = 'Severe'"
_LOW = "burnout_level = 'Low'"
_OVERWORKED_PCT = f"100 * {FEATURE_FORMULAS['overworked']}"

# Each of these KPIs is the mean of a per-response expression, ignoring nulls.
_OVERALL_MEANS = {
    "severe_pct": f"100 * {flag(_SEVERE)}",
    "high_plus_pct": "100 * " + flag("burnout_level IN ('High', 'Severe')"),
    "avg_hours": "work_hours_per_week",
    "avg_sleep": "sleep_hours_per_night",
}
_CONTRASTS = {
    "stress_severe": f"if({_SEVERE}, stress_score, NULL)",
    "stress_low": f"if({_LOW}, stress_score, NULL)",
    "sleep_severe": f"if({_SEVERE}, sleep_hours_per_night, NULL)",
    "sleep_low": f"if({_LOW}, sleep_hours_per_night, NULL)",
}
_OVERWORK = {
    "overworked_severe_pct": f"if({_SEVERE}, {_OVERWORKED_PCT}, NULL)",
    "overworked_low_pct": f"if({_LOW}, {_OVERWORKED_PCT}, NULL)",
}

# Card definitions: (KPI name, format string, progress bar maximum).
_CARDS = (
    ("total", "%,.0f", None),
    ("severe_pct", "%.1f%%", 100),
    ("high_plus_pct", "%.1f%%", 100),
    ("avg_hours", "%.1fh", None),
    ("model_accuracy_pct", "%.1f%%", 100),
    ("top_role_pct", "%.0f%%", 100),
    ("stress_severe", "%.1f/10", 10),
    ("stress_low", "%.1f/10", 10),
    ("overworked_severe_pct", "%.0f%%", 100),
    ("overworked_low_pct", "%.0f%%", 100),
    ("sleep_low", "%.1fh", None),
    ("sleep_gap", "%.1fh", None),
)


def compute_kpis(responses_df: DataFrame) -> DataFrame:
    """Return one row of KPIs. Pre-aggregating by job role yields both the top role and the totals in one scan."""
    value_exprs = {**_OVERALL_MEANS, **_CONTRASTS, **_OVERWORK}
    role_agg_exprs = {
        "n": "count(*)",
        **{f"{name}_sum": f"sum(double({expr}))" for name, expr in value_exprs.items()},
        **{f"{name}_n": f"count({expr})" for name, expr in value_exprs.items()},
    }

    def build_mean_exprs(metrics: dict[str, str]) -> dict[str, str]:
        return {name: f"try_divide(sum({name}_sum), sum({name}_n))" for name in metrics}

    top_role_expr = (
        "min(if(job_role IS NULL, NULL, struct(-severe_pct_sum / n AS rank, job_role)))"
    )
    kpi_exprs = {
        "total": "coalesce(sum(n), 0)",
        **build_mean_exprs(_OVERALL_MEANS),
        "top_role": f"{top_role_expr}.job_role",
        "top_role_pct": f"abs({top_role_expr}.rank)",
        **build_mean_exprs(_CONTRASTS),
        "sleep_gap": "{sleep_low} - {sleep_severe}".format(
            **build_mean_exprs(_CONTRASTS)
        ),
        **build_mean_exprs(_OVERWORK),
    }
    return (
        responses_df.groupBy("job_role")
        .agg(*to_aliased_columns(role_agg_exprs))
        .agg(*to_aliased_columns(kpi_exprs))
    )


def build_kpi_cards(summary_df: DataFrame) -> DataFrame:
    """Unpivot the one-row summary into cards, each with a value, display text and progress bar percentage."""
    card_structs = ", ".join(
        f"struct({position}, '{name}', double({name}), {literal(value_format)}, double({literal(bar_max)}))"
        for position, (name, value_format, bar_max) in enumerate(_CARDS, 1)
    )
    return summary_df.selectExpr(
        f"inline(array({card_structs})) AS (position, card, value, layout, full_at)"
    ).selectExpr(
        "position",
        "card",
        "value",
        "if(value IS NULL, NULL, format_string(layout, value)) AS text",
        "if(value > full_at, 100D, 100 * value / full_at) AS fill_pct",
    )


def rank_roles_by_severe_rate(responses_df: DataFrame) -> DataFrame:
    """Rank job roles by their rate of severe burnout, highest first."""
    agg_exprs = {
        "n": "count(*)",
        "severe": f"count_if({_SEVERE})",
        "rate": f"count_if({_SEVERE}) / count(*)",
    }
    rates_df = (
        responses_df.filter("job_role IS NOT NULL")
        .groupBy("job_role")
        .agg(*to_aliased_columns(agg_exprs))
    )
    return with_position(rates_df, [], [F.desc("rate"), "job_role"])
