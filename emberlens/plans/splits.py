"""Jobs that prepare labelled responses for training: class weights, holdout sets and cross-validation folds."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from emberlens.operators.cleaning import select_labelled_rows
from emberlens.operators.splits import (
    FOLDS,
    HOLDOUT_FOLD,
    HOLDOUT_SHARE,
    SEED,
    StratifiedSplit,
    balanced_weight,
    class_index,
    class_sizes,
    is_sampled,
)
from emberlens.schema import RESPONSE_ID
from emberlens.sources.documents import publish_document
from emberlens.sources.tables import read_responses
from emberlens.workspace import resolve_output_folder


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_labelled_rows(read_responses(spark, data_dir)).select(
        RESPONSE_ID, "label"
    )


def level_index_and_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a class index and a balanced class weight to each labelled response.

    Writes ``level_order``, which maps an index back to its level.
    """
    labels_df = _read_labels(spark, data_dir)
    class_counts = class_sizes(labels_df)
    folder = resolve_output_folder(spark, "level_index_and_weights", output_dir)
    publish_document(spark, {"levels": list(class_counts)}, folder, "level_order")
    index_expr = class_index(list(class_counts))
    weight_expr = balanced_weight(class_counts)
    return labels_df.selectExpr(
        "*", f"{index_expr} AS label_index", f"{weight_expr} AS weight"
    )


def stratified_holdout(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Hold out 20% of each level using exact stratified random sampling."""
    labels_df = _read_labels(spark, data_dir)
    assigned_df = StratifiedSplit.fit(labels_df, folds=1, seed=seed).assign(labels_df)
    return assigned_df.selectExpr(
        *labels_df.columns, f"fold = {HOLDOUT_FOLD} AS is_holdout"
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign labelled responses to stratified folds whose sizes differ by at most one row per level."""
    labels_df = _read_labels(spark, data_dir)
    return StratifiedSplit.fit(
        labels_df, holdout_share=Fraction(0), folds=folds, seed=seed
    ).assign(labels_df)


def approx_stable_holdout(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Hold out about 20% of the labelled responses, keeping assignments stable as new rows arrive."""
    is_holdout = is_sampled(RESPONSE_ID, HOLDOUT_SHARE, seed)
    return _read_labels(spark, data_dir).selectExpr("*", f"{is_holdout} AS is_holdout")
