"""Jobs that build the dashboard's model performance page from the stored metrics of every training run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberlens.operators import model_page
from emberlens.sources.run_reports import read_reports
from emberlens.sources.tables import publish_all
from emberlens.workspace import cached, resolve_output_folder


def model_page_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the performance page tables for all runs and return the scorecard."""
    transforms = {
        "scorecard": model_page.scorecard,
        "leaderboard": model_page.leaderboard,
        "confusion_percent": model_page.confusion_percent,
        "top_importances": model_page.top_importances,
        "best_settings": model_page.best_settings,
    }
    folder = resolve_output_folder(spark, "model_page_scorecard", output_dir)
    with cached(read_reports(spark, data_dir)) as reports:
        table_builders = {
            name: partial(transform, reports) for name, transform in transforms.items()
        }
        return publish_all(spark, folder, table_builders)["scorecard"]


def report_leaderboard_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each stored leaderboard into ranked long format for the comparison chart."""
    return model_page.leaderboard(read_reports(spark, data_dir))


def report_confusion_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored confusion matrix into labelled cells with row percentages."""
    return model_page.confusion_percent(read_reports(spark, data_dir))


def report_top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 15 features by importance, with display labels, marked as engineered or original."""
    return model_page.top_importances(read_reports(spark, data_dir))


def report_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored search scores into one row per trial, with the selected hyperparameters on the best trial."""
    return model_page.search_results(read_reports(spark, data_dir))


def report_best_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters from each run's searches; non-numeric or non-finite values become null."""
    return model_page.best_settings(read_reports(spark, data_dir))


def report_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for each run: fold scores, their comparison with the mean, and the axis range."""
    return model_page.fold_scores(read_reports(spark, data_dir))


def report_level_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's precision, recall, F1, support and score band per burnout level."""
    return model_page.level_scores(read_reports(spark, data_dir))
