"""Jobs that compute the data for the dashboard's home page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.operators.crosstab import label_shares, level_counts
from emberlens.operators.home_page import (
    build_kpi_cards,
    compute_kpis,
    rank_roles_by_severe_rate,
)
from emberlens.operators.model_page import newest_accuracy
from emberlens.sources.run_reports import read_reports
from emberlens.sources.tables import publish_all, read_responses
from emberlens.workspace import resolve_output_folder


def _build_summary(responses: DataFrame, reports: DataFrame) -> DataFrame:
    accuracy = newest_accuracy(reports).scalar()
    return compute_kpis(responses).withColumn("model_accuracy_pct", 100 * accuracy)


def home_page_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the home page KPIs and the comparisons between severe and low burnout.

    Writes ``summary`` and the chart tables ``level_counts`` and ``work_mode_shares``. Returns ``summary``.
    """
    responses = read_responses(spark, data_dir)
    reports = read_reports(spark, data_dir)
    table_builders = {
        "summary": lambda: _build_summary(responses, reports),
        "level_counts": lambda: level_counts(responses).drop("total"),
        "work_mode_shares": lambda: label_shares(responses, ["work_mode"]),
    }
    return publish_all(
        spark,
        resolve_output_folder(spark, "home_page_summary", output_dir),
        table_builders,
    )["summary"]


def home_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the home page KPI cards, with their display text and progress bar values."""
    return build_kpi_cards(
        _build_summary(read_responses(spark, data_dir), read_reports(spark, data_dir))
    )


def severe_rate_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all job roles by their rate of severe burnout."""
    return rank_roles_by_severe_rate(read_responses(spark, data_dir))
