"""Classification metrics, all derived from a single aggregation of predictions into confusion counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.display import f1_band
from emberlens.functions.sql import Scalar, to_aliased_columns, literal_list, literal

# Scores are floating-point sums, so equal scores can differ by rounding error.
SCORE_TOLERANCE = 1e-12

_CLASS_METRIC_EXPRS = {
    "precision": "coalesce(try_divide(correct, predictions), 0)",
    "recall": "coalesce(try_divide(correct, support), 0)",
    "f1": "2 * correct / (support + predictions)",
}


def confusion_counts(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` of each observed (``by``, actual, predicted) combination."""
    return predictions_df.groupBy(*by, "actual", "predicted").agg(
        F.expr("count(*) AS n")
    )


def build_confusion_matrix(
    confusion_df: DataFrame, classes: Sequence[Scalar], by: Sequence[str] = ()
) -> DataFrame:
    """Return every cell of each group's confusion matrix, including zero counts, with its ``row_percent``."""
    class_pairs = ", ".join(
        f"struct({literal_list([actual, predicted])})"
        for actual in classes
        for predicted in classes
    )
    row_total = "aggregate(filter(map_entries(counts), c -> c.key.actual = actual), 0L, (s, c) -> s + c.value)"
    return (
        confusion_df.groupBy(*by)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(struct(actual, predicted), n))) AS counts"
            )
        )
        .selectExpr("*", f"inline(array({class_pairs})) AS (actual, predicted)")
        .withColumn(
            "n",
            F.expr("coalesce(try_element_at(counts, struct(actual, predicted)), 0)"),
        )
        .selectExpr(
            *by,
            "actual",
            "predicted",
            "n",
            f"try_divide(100D * n, {row_total}) AS row_percent",
        )
    )


def compute_class_metrics(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for each ``label`` that occurs as actual or predicted."""
    count_exprs = {
        "correct": "sum(if(side = 0 AND actual = predicted, n, 0))",
        "support": "sum(if(side = 0, n, 0))",
        "predictions": "sum(if(side = 1, n, 0))",
    }
    return (
        confusion_df.filter("n > 0")
        .selectExpr("*", "posexplode(array(actual, predicted)) AS (side, label)")
        .groupBy(*by, "label")
        .agg(*to_aliased_columns(count_exprs))
        .select(
            *by, "label", "correct", "support", *to_aliased_columns(_CLASS_METRIC_EXPRS)
        )
    )


def compute_overall_metrics(
    confusion_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute cases, accuracy, macro_f1 and weighted_f1 for each group."""
    agg_exprs = {
        "cases": "sum(support)",
        "accuracy": "sum(correct) / sum(support)",
        "macro_f1": _ordered_mean("f1"),
        "weighted_f1": "sum(f1 * support) / sum(support)",
    }
    return (
        compute_class_metrics(confusion_df, by)
        .groupBy(*by)
        .agg(*to_aliased_columns(agg_exprs))
    )


def _ordered_mean(score_column: str) -> str:
    """Return SQL for the mean of a small set of scores, summed in sorted order for a deterministic result."""
    return f"aggregate(array_sort(collect_list({score_column})), 0D, (sum, next) -> sum + next) / nullif(count(*), 0)"


def build_classification_report(
    confusion_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return per-class metrics with F1 bands, 'macro avg' and 'weighted avg' rows, and overall accuracy."""

    def build_average_struct(name: str, weight: str) -> str:
        mean_exprs = ", ".join(
            f"sum({metric} * {weight}) / sum({weight}) AS {metric}"
            for metric in _CLASS_METRIC_EXPRS
        )
        return f"struct('{name}' AS label, {mean_exprs}, sum(support) AS support, string(NULL) AS band)"

    class_struct = f"struct(string(label) AS label, precision, recall, f1, support, {f1_band('f1')} AS band)"
    average_structs = f"array({build_average_struct('macro avg', '1')}, {build_average_struct('weighted avg', 'support')})"
    agg_exprs = {
        "lines": f"concat(array_sort(collect_list({class_struct})), {average_structs})",
        "accuracy": "sum(correct) / sum(support)",
    }
    report_df = (
        compute_class_metrics(confusion_df, by)
        .groupBy(*by)
        .agg(*to_aliased_columns(agg_exprs))
    )
    return report_df.selectExpr(*by, "inline_outer(lines)", "accuracy")


def compute_fold_averages(
    fold_scores_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate one ``compute_overall_metrics`` row per fold into means and the population std of macro F1."""
    agg_exprs = {
        "folds": "int(count(*))",
        "mean_accuracy": "avg(accuracy)",
        "mean_f1": _ordered_mean("macro_f1"),
        "std_f1": "stddev_pop(macro_f1)",
    }
    return fold_scores_df.groupBy(*by).agg(*to_aliased_columns(agg_exprs))


def with_fold_averages(fold_scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the group's mean (``mean_f1``) and population std (``std_f1``) of ``macro_f1`` to each fold's row."""
    window = Window.partitionBy(*by)
    return fold_scores_df.withColumns(
        {
            "mean_f1": F.avg("macro_f1").over(window),
            "std_f1": F.stddev_pop("macro_f1").over(window),
        }
    )


def with_winner(
    scores_df: DataFrame, by: Sequence[str], score_column: str, models: Sequence[str]
) -> DataFrame:
    """Flag the best ``model`` in each group with ``is_winner``. Ties go to the model listed first in ``models``."""
    window = Window.partitionBy(*by)
    model_position = f"array_position(array({literal_list(models)}), model)"
    candidate_position = F.expr(
        f"if({score_column} >= _best - {literal(SCORE_TOLERANCE)}, {model_position}, NULL)"
    )
    return (
        scores_df.withColumn("_best", F.max(score_column).over(window))
        .withColumn(
            "is_winner",
            F.expr(model_position) == F.min(candidate_position).over(window),
        )
        .drop("_best")
    )
