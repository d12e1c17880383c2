"""Ensemble voting and evaluation jobs over the stored predictions of earlier training runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberlens.functions.sql import to_aliased_columns, literal
from emberlens.operators import metrics
from emberlens.operators.splits import HOLDOUT_FOLD
from emberlens.operators.voting import (
    ENSEMBLE,
    MEMBERS,
    MODELS,
    VOTE_WEIGHTS,
    Weights,
    predict_cases,
    vote,
)
from emberlens.schema import LEVELS
from emberlens.sources.tables import read_table

_IN_HOLDOUT = f"fold = {HOLDOUT_FOLD}"


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three candidate models by averaging their class probabilities."""
    return vote(read_table(spark, data_dir, "member_scores"))


def weighted_vote(
    spark: SparkSession, data_dir: str, weights: Weights = VOTE_WEIGHTS
) -> DataFrame:
    """Combine the candidate models using fixed weights, by default 30, 30 and 40 percent."""
    return vote(read_table(spark, data_dir, "member_scores"), weights)


def _compute_confusion_cells(
    spark: SparkSession,
    data_dir: str,
    folds: str,
    models: Sequence[str],
    by: Sequence[str],
    weights: Weights | None = None,
) -> DataFrame:
    cases = read_table(spark, data_dir, "validation_cases").filter(folds)
    scores = read_table(spark, data_dir, "member_scores")
    return metrics.confusion_counts(predict_cases(cases, scores, models, weights), by)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout confusion matrix of each run's ensemble, with counts and row percentages."""
    cells = _compute_confusion_cells(
        spark, data_dir, _IN_HOLDOUT, [ENSEMBLE], ["run_id"]
    )
    return metrics.build_confusion_matrix(cells, LEVELS, ["run_id"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holdout precision, recall and F1 of each run's ensemble, per level and on average."""
    return metrics.build_classification_report(
        _compute_confusion_cells(spark, data_dir, _IN_HOLDOUT, [ENSEMBLE], ["run_id"]),
        ["run_id"],
    )


def holdout_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's candidate models and their ensemble on the holdout, and flag the best by macro F1."""
    by = ["run_id", "model"]
    scores = metrics.compute_overall_metrics(
        _compute_confusion_cells(spark, data_dir, _IN_HOLDOUT, MODELS, by), by
    )
    return metrics.with_winner(scores, ["run_id"], "macro_f1", MODELS)


def holdout_scores_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each run's holdout leaderboard to one row per metric and one column per model."""
    scores = holdout_leaderboard(spark, data_dir).unpivot(
        ["run_id", "model"], ["accuracy", "macro_f1", "weighted_f1"], "metric", "score"
    )
    return scores.groupBy("run_id", "metric").pivot("model", list(MODELS)).max("score")


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's candidate models and their weighted ensemble by mean cross-validation macro F1."""
    by = ["run_id", "model", "fold"]
    cells = _compute_confusion_cells(
        spark, data_dir, f"NOT {_IN_HOLDOUT}", MODELS, by, VOTE_WEIGHTS
    )
    averages = metrics.compute_fold_averages(
        metrics.compute_overall_metrics(cells, by), ["run_id", "model"]
    )
    return metrics.with_winner(averages, ["run_id"], "mean_f1", MODELS)


def best_member_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-fold macro F1, with its mean and standard deviation, for each run's best member on the holdout."""
    by = ["run_id", "model", "fold"]
    scores = metrics.compute_overall_metrics(
        _compute_confusion_cells(spark, data_dir, "true", MEMBERS, by), by
    )
    agg_exprs = {
        "holdout_f1": f"max(if({_IN_HOLDOUT}, macro_f1, NULL))",
        "folds": f"collect_list(struct(fold, macro_f1)) FILTER (WHERE NOT {_IN_HOLDOUT})",
    }
    member_metrics = scores.groupBy("run_id", "model").agg(
        *to_aliased_columns(agg_exprs)
    )
    best_members = metrics.with_winner(
        member_metrics, ["run_id"], "holdout_f1", MEMBERS
    ).filter("is_winner")
    fold_scores = metrics.with_fold_averages(
        best_members.selectExpr("run_id", "model", "inline(folds)"), ["run_id"]
    )
    return fold_scores.selectExpr(
        *("run_id", "fold", "model AS member", "macro_f1", "mean_f1", "std_f1"),
        f"macro_f1 >= mean_f1 - {literal(metrics.SCORE_TOLERANCE)} AS at_or_above_mean",
    )
