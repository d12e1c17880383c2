"""Exploratory data analysis (EDA) jobs: column profiles and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.functions.features import DERIVED_FEATURES, with_derived_features
from emberlens.functions.fences import TOLERANCE
from emberlens.functions.sql import to_aliased_columns
from emberlens.operators.cleaning import CleanedResponses
from emberlens.operators.correlation import compute_correlations, lower_triangle_pairs
from emberlens.operators.crosstab import label_shares, level_counts
from emberlens.operators.distribution import HISTOGRAM_BINS, Distribution
from emberlens.operators.ordering import with_position
from emberlens.operators.outliers import OUTLIER_FLAGS
from emberlens.operators.profile import (
    column_overview,
    missing_counts,
    profile_document,
    profile_report,
    table_profile,
)
from emberlens.operators.reshape import melt_columns, resolve_column_names, value_counts
from emberlens.operators.sketches import estimate_cardinalities, estimate_quartiles
from emberlens.plans.cleaning import dedup_responses
from emberlens.schema import (
    ANSWERS,
    FENCE_COLUMNS,
    FORM_SCHEMA,
    INPUT_CATEGORICALS,
    LEVEL_COLUMN,
    NUMERIC_ANSWERS,
    RESPONSE_ID,
)
from emberlens.sources.documents import publish_row
from emberlens.sources.tables import (
    nullify_non_finite,
    publish,
    publish_all,
    read_responses,
    table_path,
)
from emberlens.workspace import resolve_output_folder, releasing_stages, stage

DENSITY_BINS = 50
FIRST_RESPONSES = 5

COUNTED_COLUMNS = ("gender", "work_mode", "seniority_level", "company_size")
DENSITY_FEATURES = ("work_recovery_ratio", "pressure_vs_support")
CORRELATED_COLUMNS = (
    "age",
    "years_experience",
    "work_hours_per_week",
    "sleep_hours_per_night",
    "exercise_days_per_week",
    "vacation_days_taken",
    "manager_support_score",
    "work_life_balance_score",
    "job_satisfaction_score",
    "deadline_pressure_score",
    "autonomy_score",
    "stress_score",
)


def write_profile(deduplicated: DataFrame, target: str, folder: str) -> DataFrame:
    """Publish the univariate report as a table and a JSON document, both named ``univariate``."""
    report = publish(profile_report(deduplicated, target), folder, "univariate")
    publish_row(profile_document(report, deduplicated.columns), folder, "univariate")
    return report


@releasing_stages
def publish_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the deduplicated responses and publish the report as ``univariate``."""
    folder = resolve_output_folder(spark, "publish_profile_report", output_dir)
    return write_profile(stage(dedup_responses(spark, data_dir)), LEVEL_COLUMN, folder)


@releasing_stages
def profile_any_table(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Profile the numeric and string columns of a table with any schema."""
    return table_profile(
        nullify_non_finite(spark.read.parquet(table_path(data_dir, table)))
    )


def column_kind_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the column, row and missing value counts of the responses by column type."""
    aggregations = {
        "columns": "count(*)",
        "incomplete_columns": "count_if(missing > 0)",
        "total_rows": "max(total_rows)",
        "missing_cells": "sum(missing)",
    }
    return (
        missing_counts(read_responses(spark, data_dir))
        .groupBy("kind")
        .agg(*to_aliased_columns(aggregations))
    )


def _compute_level_balance(deduplicated: DataFrame) -> DataFrame:
    return level_counts(deduplicated).drop("total")


def level_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the deduplicated responses across the four burnout levels."""
    return _compute_level_balance(dedup_responses(spark, data_dir, [LEVEL_COLUMN]))


def _count_categories(deduplicated: DataFrame) -> DataFrame:
    counts = value_counts(deduplicated, COUNTED_COLUMNS, "string").filter(
        "value IS NOT NULL"
    )
    ranked = with_position(counts, ["column_name"], [F.desc("n"), "value"])
    return ranked.withColumn("position", F.expr("int(position)"))


@releasing_stages
def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank every value of gender, work mode, seniority and company size."""
    return _count_categories(dedup_responses(spark, data_dir, COUNTED_COLUMNS))


def _compute_histograms(deduplicated: DataFrame) -> DataFrame:
    return Distribution.of_columns(deduplicated, NUMERIC_ANSWERS).histogram(
        HISTOGRAM_BINS
    )


@releasing_stages
def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram for each numeric answer column of the deduplicated responses."""
    return _compute_histograms(dedup_responses(spark, data_dir))


def _compute_correlations(deduplicated: DataFrame) -> DataFrame:
    return compute_correlations(deduplicated, lower_triangle_pairs(CORRELATED_COLUMNS))


def correlation_lower_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower triangle of the correlation matrix for twelve columns of the deduplicated responses."""
    return _compute_correlations(dedup_responses(spark, data_dir, CORRELATED_COLUMNS))


def _compute_box_stats(rows: DataFrame, *by: str) -> DataFrame:
    return (
        Distribution.of_columns(rows, FENCE_COLUMNS, by)
        .box_stats()
        .drop("missing", "low", "high")
    )


@releasing_stages
def box_stats_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for ``FENCE_COLUMNS`` after outlier removal."""
    return _compute_box_stats(
        CleanedResponses.of(read_responses(spark, data_dir), needed=[]).without_outliers
    )


@releasing_stages
def box_stats_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for ``FENCE_COLUMNS`` before and after outlier removal."""
    flagged = CleanedResponses.of(read_responses(spark, data_dir), needed=[]).flagged
    stages_expr = (
        f"if(flags < {OUTLIER_FLAGS}, array('before', 'after'), array('before'))"
    )
    return _compute_box_stats(
        flagged.selectExpr("*", f"explode({stages_expr}) AS stage"), "stage"
    )


def _compute_densities(training_table: DataFrame) -> DataFrame:
    distribution = Distribution.of_columns(
        training_table, DENSITY_FEATURES, by=["label"]
    )
    return (
        distribution.histogram(DENSITY_BINS, narrowest_range=TOLERANCE)
        .withColumn("total", F.sum("n").over(Window.partitionBy(distribution.by)))
        .withColumn("bin_width", F.expr(f"(range_max - range_min) / {DENSITY_BINS}"))
        .selectExpr(
            *(
                "column_name AS feature",
                "label AS level",
                "bin",
                "range_min AS lo",
                "bin_width",
                "n",
            ),
            "try_divide(n, total * bin_width) AS density",
        )
    )


@releasing_stages
def density_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of two derived features for each burnout level in the training table."""
    cleaned = CleanedResponses.of(
        read_responses(spark, data_dir), needed=[*FORM_SCHEMA, LEVEL_COLUMN]
    )
    return _compute_densities(cleaned.training_table())


def level_shares_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate burnout level against all seven grouping columns in one scan, as counts and proportions."""
    unpivoted = melt_columns(
        read_responses(spark, data_dir),
        INPUT_CATEGORICALS,
        "string",
        keep=[LEVEL_COLUMN],
    )
    shares = resolve_column_names(
        label_shares(unpivoted, ["place", "value"]), INPUT_CATEGORICALS
    )
    return shares.withColumnsRenamed(
        {"column_name": "group_column", "value": "group_value"}
    )


def _get_first_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with the lowest IDs.

    Collecting the IDs first lets the full-row scan skip nearly every row group through predicate pushdown.
    """
    id_rows = responses.select(RESPONSE_ID).orderBy(RESPONSE_ID).take(FIRST_RESPONSES)
    return responses.filter(F.col(RESPONSE_ID).isin([row[0] for row in id_rows]))


@releasing_stages
def notebook_eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full EDA report, one table per chart, and return its column overview."""
    responses = read_responses(spark, data_dir)
    cleaned = CleanedResponses.of(responses)
    deduplicated = cleaned.deduplicated
    table_builders = {
        "densities": lambda: _compute_densities(cleaned.training_table()),
        "box_stats": lambda: _compute_box_stats(cleaned.without_outliers),
        "histograms": lambda: _compute_histograms(deduplicated),
        "correlations": lambda: _compute_correlations(deduplicated),
        "category_counts": lambda: _count_categories(deduplicated),
        "overview": lambda: column_overview(responses),
        "first_responses": lambda: _get_first_responses(responses),
        "level_balance": lambda: _compute_level_balance(deduplicated),
        "cleaning_funnel": cleaned.funnel,
    }
    return publish_all(
        spark,
        resolve_output_folder(spark, "notebook_eda_report", output_dir),
        table_builders,
    )["overview"]


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric answer and derived feature in one scan."""
    features = with_derived_features(read_responses(spark, data_dir))
    quartiles = estimate_quartiles(features, NUMERIC_ANSWERS + DERIVED_FEATURES)
    unpivoted = quartiles.selectExpr(
        "*", "stack(3, 25, q1, 50, median, 75, q3) AS (percent, estimate)"
    )
    return unpivoted.select("column_name", "percent", "n", "estimate")


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column and the number of distinct responses in one scan."""
    return estimate_cardinalities(
        read_responses(spark, data_dir), {"all_answers": ANSWERS}
    )
