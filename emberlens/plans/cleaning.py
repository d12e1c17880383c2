"""Data cleaning jobs for the responses: missing values, duplicates and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.sql import to_aliased_columns, to_column_map, map_lookup
from emberlens.operators.cleaning import CleanedResponses
from emberlens.operators.distribution import Distribution
from emberlens.operators.duplicates import keep_first
from emberlens.operators.feature_selection import select_model_inputs
from emberlens.operators.outliers import OUTLIER_FLAGS, Fences
from emberlens.operators.profile import incomplete_columns
from emberlens.operators.sketches import estimate_quartiles
from emberlens.schema import FENCE_COLUMNS, LEVEL_COLUMN, RESPONSE_ID
from emberlens.sources.documents import publish_document
from emberlens.sources.tables import publish, publish_all, read_responses
from emberlens.workspace import resolve_output_folder, releasing_stages, stage


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing value count of each column that has missing values."""
    return incomplete_columns(read_responses(spark, data_dir))


def dedup_responses(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate responses on all columns except the id, keeping the first occurrence.

    Pass the ``columns`` needed downstream to reduce the shuffle size; all answers are still compared.
    """
    return keep_first(read_responses(spark, data_dir), RESPONSE_ID, columns)


@releasing_stages
def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, IQR fences and outlier count of each column in ``FENCE_COLUMNS``."""
    box_stats = Distribution.of_columns(
        dedup_responses(spark, data_dir, FENCE_COLUMNS), FENCE_COLUMNS
    ).box_stats()
    share_expr = "try_divide(outliers, n + missing) AS outlier_share"
    return box_stats.selectExpr(
        "column_name", "q1", "q3", "low", "high", "outliers", share_expr
    )


@releasing_stages
def remove_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate responses, then drop those outside the IQR fences in two or more columns.

    Writes ``fences``, which can serve as a baseline for downstream range warnings.
    """
    cleaned = CleanedResponses.of(read_responses(spark, data_dir))
    cleaned.fences.save(
        spark, resolve_output_folder(spark, "remove_outliers", output_dir)
    )
    return cleaned.without_outliers


@releasing_stages
def approx_outlier_removal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop outliers using fences from approximate quartiles, and report the fences and outlier counts.

    Writes ``kept_responses``.
    """
    deduplicated = stage(dedup_responses(spark, data_dir))
    # Approximate quartiles may differ between evaluations, so the report and the filter share one staged copy.
    quartiles = stage(estimate_quartiles(deduplicated, FENCE_COLUMNS))
    fences = Fences.from_quartiles(quartiles)
    is_outlier = f"{fences.flag_count()} >= {OUTLIER_FLAGS}"
    folder = resolve_output_folder(spark, "approx_outlier_removal", output_dir)
    publish(deduplicated.filter(f"NOT {is_outlier}"), folder, "kept_responses")

    agg_exprs = {
        column: f"count_if({fences.is_outside(column)})" for column in FENCE_COLUMNS
    }
    counts = (
        deduplicated.agg(
            *to_aliased_columns({**agg_exprs, "dropped": f"count_if({is_outlier})"})
        )
        .first()
        .asDict()
    )
    report_exprs = {
        "outliers": f"bigint({map_lookup('column_name', counts)})",
        "rows_dropped": f"{counts['dropped']}L",
    }
    applied_fences = quartiles.select("column_name", "n").join(
        F.broadcast(fences.to_frame(spark)), "column_name"
    )
    return applied_fences.withColumns(to_column_map(report_exprs))


@releasing_stages
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses dropped at each cleaning step between the input and the training table."""
    return CleanedResponses.of(
        read_responses(spark, data_dir), needed=[LEVEL_COLUMN]
    ).funnel()


@releasing_stages
def prepare_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table: drop duplicates and outliers, add derived features and remove leakage columns.

    Writes ``training_table``, its ``feature_order``, and the ``missing_values`` and ``cleaning_funnel``
    reports. Returns the training table.
    """
    responses = read_responses(spark, data_dir)
    folder = resolve_output_folder(spark, "prepare_training_table", output_dir)
    cleaned = CleanedResponses.for_training(responses, count_missing=True)
    inputs = select_model_inputs(responses)
    publish_document(spark, {"feature_order": inputs.order}, folder, "feature_order")
    tables = {
        "training_table": lambda: cleaned.training_table(inputs),
        "missing_values": lambda: cleaned.missing_values,
        "cleaning_funnel": cleaned.funnel,
    }
    return publish_all(spark, folder, tables)["training_table"]
