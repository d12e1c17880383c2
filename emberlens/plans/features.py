"""Feature engineering jobs: fit preprocessing on the responses and apply it to prediction requests."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from emberlens.functions.features import DERIVED_FEATURES, with_derived_features
from emberlens.functions.sql import to_aliased_columns
from emberlens.learning.preprocessing import Preprocessor
from emberlens.operators.cleaning import CleanedResponses, select_labelled_rows
from emberlens.operators.feature_selection import (
    ALL_INPUTS,
    ModelInputs,
    select_model_inputs,
)
from emberlens.operators.splits import SEED, StratifiedSplit
from emberlens.operators.target_encoding import ENCODING_FOLDS, NO_HELD_OUT_FOLD
from emberlens.schema import (
    FORM_SCHEMA,
    INPUT_NUMERICS,
    LEVEL_COLUMN,
    MODEL_CATEGORICALS,
    MODEL_LEVELS,
    ONE_HOT_COLUMNS,
    REQUEST_ID,
    RESPONSE_ID,
    TARGET_ENCODED_COLUMNS,
)
from emberlens.sources.documents import publish_document
from emberlens.sources.tables import read_requests, read_responses
from emberlens.workspace import resolve_output_folder, releasing_stages, create_small_df

EXAMPLE_CHOICE = (
    "work_hours_per_week",
    "phq9_score",
    "country",
    "seniority_level",
    "stress_score",
)


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19 row-wise features used in both training and prediction."""
    return with_derived_features(read_responses(spark, data_dir)).select(
        RESPONSE_ID, *DERIVED_FEATURES
    )


def select_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_columns: Sequence[str] | None = EXAMPLE_CHOICE,
) -> DataFrame:
    """Build the feature matrix from the selected columns (None for all), excluding target leakage columns.

    Writes the resulting ``feature_order``.
    """
    responses = read_responses(spark, data_dir)
    feature_order = select_model_inputs(responses, feature_columns).order
    folder = resolve_output_folder(spark, "select_feature_matrix", output_dir)
    publish_document(spark, {"feature_order": feature_order}, folder, "feature_order")
    return with_derived_features(responses).select(RESPONSE_ID, *feature_order)


@releasing_stages
def impute_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in prediction requests with the medians and modes of the responses."""
    preprocessor = Preprocessor.fit(
        read_responses(spark, data_dir), ModelInputs(INPUT_NUMERICS, MODEL_CATEGORICALS)
    )
    numerics = {
        name: preprocessor.scalings[name].imputed(name) for name in INPUT_NUMERICS
    }
    categoricals = {
        name: preprocessor.categories.imputed(name) for name in MODEL_CATEGORICALS
    }
    return read_requests(spark, data_dir, numerics | categoricals).select(
        REQUEST_ID, *to_aliased_columns(numerics | categoricals)
    )


@releasing_stages
def standardize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the numeric columns of prediction requests to z-scores, using statistics fitted on the responses."""
    preprocessor = Preprocessor.fit(
        read_responses(spark, data_dir), ModelInputs(numeric=INPUT_NUMERICS)
    )
    z_scores = {
        name: preprocessor.scalings[name].z_score(name) for name in INPUT_NUMERICS
    }
    return read_requests(spark, data_dir, INPUT_NUMERICS).select(
        REQUEST_ID, *to_aliased_columns(z_scores)
    )


@releasing_stages
def one_hot_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode gender and work mode in prediction requests, using the categories seen in the responses.

    Writes each column's ``category_order``.
    """
    inputs = ModelInputs(categorical=ONE_HOT_COLUMNS)
    encoder = Preprocessor.fit(read_responses(spark, data_dir), inputs).categories
    folder = resolve_output_folder(spark, "one_hot_requests", output_dir)
    publish_document(spark, dict(encoder.slots), folder, "category_order")
    one_hot_exprs = {f"{name}_slots": encoder.one_hot(name) for name in ONE_HOT_COLUMNS}
    return read_requests(spark, data_dir, ONE_HOT_COLUMNS).select(
        REQUEST_ID, *to_aliased_columns(one_hot_exprs)
    )


@releasing_stages
def target_encoding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit smoothed target encodings for country, job role and industry, plus the prior for unseen categories."""
    labelled = select_labelled_rows(read_responses(spark, data_dir))
    encoder = Preprocessor.fit(
        labelled, ModelInputs(categorical=TARGET_ENCODED_COLUMNS), MODEL_LEVELS
    ).categories
    encodings = encoder.encodings.frame.filter(
        f"encoding_fold = {NO_HELD_OUT_FOLD}"
    ).drop("encoding_fold")
    row_count = sum(encoder.class_sizes)
    prior = create_small_df(
        spark,
        [
            (
                "prior",
                "unseen",
                row_count,
                encoder.priors[NO_HELD_OUT_FOLD] if row_count else None,
            )
        ],
        "column_name string, value string, n bigint, encoding array<double>",
    )
    level_exprs = (
        f"encoding[{index}] AS enc_{level.lower()}"
        for index, level in enumerate(MODEL_LEVELS)
    )
    return encodings.unionByName(prior).selectExpr(
        "column_name", "value AS category", "n", *level_exprs
    )


@releasing_stages
def target_encode_out_of_fold(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Target-encode the labelled responses out of fold, so a row's label does not leak into its encoding."""
    labelled = select_labelled_rows(read_responses(spark, data_dir))
    split = StratifiedSplit.fit(
        labelled, holdout_share=Fraction(0), folds=ENCODING_FOLDS, seed=seed
    )
    labelled = split.assign(labelled).withColumnRenamed("fold", "encoding_fold")
    encoder = Preprocessor.fit(
        labelled, ModelInputs(categorical=TARGET_ENCODED_COLUMNS), MODEL_LEVELS
    ).categories
    return encoder.with_encodings(
        labelled, TARGET_ENCODED_COLUMNS, RESPONSE_ID, without_fold="encoding_fold"
    ).selectExpr(
        RESPONSE_ID,
        "label",
        "encoding_fold AS fold",
        *(f"{name}_enc" for name in TARGET_ENCODED_COLUMNS),
    )


@releasing_stages
def model_input_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the full preprocessor on the training table and transform prediction requests into feature vectors.

    Saves the preprocessor so it can be restored with ``Preprocessor.load`` and applied without the responses.
    """
    requests = with_derived_features(read_requests(spark, data_dir))
    cleaned = CleanedResponses.of(
        read_responses(spark, data_dir), needed=[*FORM_SCHEMA, LEVEL_COLUMN]
    )
    preprocessor = Preprocessor.fit(cleaned.training_table(), ALL_INPUTS, MODEL_LEVELS)
    preprocessor.save(
        spark, resolve_output_folder(spark, "model_input_vectors", output_dir)
    )
    return preprocessor.with_features(requests, REQUEST_ID).select(
        REQUEST_ID, "features"
    )
