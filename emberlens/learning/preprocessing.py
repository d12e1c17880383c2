"""Feature preprocessing for answers: imputation, standardisation, one-hot encoding and target encoding.

All fitted statistics are derived from counts. Cross-validation therefore aggregates each fold once and sums
the fold counts for each fit, instead of rescanning the data per fit. A fit is identified by its held-out
fold; ``ALL_ROWS`` holds out none.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.sql import Scalar, to_aliased_columns, literal_list, literal
from emberlens.operators.distribution import MEDIAN, Distribution
from emberlens.operators.feature_selection import ModelInputs
from emberlens.operators.joins import lookup_join
from emberlens.operators.reshape import value_counts
from emberlens.operators.splits import HOLDOUT_FOLD
from emberlens.operators.target_encoding import (
    ENCODING_FOLDS,
    NO_HELD_OUT_FOLD,
    class_counts,
    compute_class_priors,
    class_count_columns,
    compute_out_of_fold_counts,
    smoothed_target_encoding,
)
from emberlens.sources.documents import publish_document, read_document
from emberlens.sources.tables import publish, read_published
from emberlens.workspace import (
    SizedTable,
    collect_bounded,
    break_codegen_stage,
    run_concurrently,
    create_small_df,
    stage,
)

ALL_ROWS = HOLDOUT_FOLD

# Each category adds a slot to every feature vector; higher-cardinality columns should be target-encoded.
_MAX_ONE_HOT_SLOTS = 20_000
# Spark compiles per-category comparisons but interprets lambdas. Above this limit, the generated code is too large.
_MAX_CODEGEN_SLOTS = 64


@dataclass(frozen=True)
class ScalingStats:
    """Fitted statistics of a numeric input: its median, and the mean and scaling divisor after imputation."""

    median: float | None = None
    mean: float = 0.0
    divisor: float = 1.0

    @classmethod
    def from_figures(cls, summary: Row) -> ScalingStats:
        """Derive the scaling from a column's summary statistics.

        Imputation adds ``missing`` copies of the median, so its effect on the moments has a closed form.
        """
        if summary.n == 0:
            return cls()
        null_fraction = summary.missing / (summary.n + summary.missing)
        median_offset = summary.median - summary.mean
        stddev = math.sqrt(1 - null_fraction) * math.hypot(
            summary.deviation, median_offset * math.sqrt(null_fraction)
        )
        return cls(
            summary.median, summary.mean + median_offset * null_fraction, stddev or 1.0
        )

    def imputed(self, column: str) -> str:
        return f"coalesce(double({column}), {literal(self.median)})"

    def z_score(self, column: str) -> str:
        if self.median is None:
            return "0D"
        return f"({self.imputed(column)} - {literal(self.mean)}) * {literal(1 / self.divisor)}"


@dataclass(frozen=True)
class CategoricalStats:
    """Fitted statistics of the categorical inputs.

    ``encodings`` has the columns (column_name, value, encoding_fold, n, encoding). It grows with cardinality,
    so it is not collected to the driver. ``priors`` holds the encoding of unseen categories per encoding fold.
    """

    commonest: Mapping[str, str]
    slots: Mapping[str, Sequence[str]]
    class_sizes: Sequence[int] = ()
    priors: Sequence[Sequence[float]] = ()
    encodings: SizedTable | None = None

    def imputed(self, column: str) -> str:
        return f"coalesce({column}, {literal(self.commonest.get(column))})"

    def one_hot(self, column: str, dtype: str = "int") -> str:
        """Return a SQL expression that one-hot encodes the imputed value. Unseen categories encode as all zeros."""
        categories = self.slots.get(column, ())
        value_expr = self.imputed(column)
        if 0 < len(categories) <= _MAX_CODEGEN_SLOTS:
            return (
                "array("
                + ", ".join(
                    f"{dtype}({literal(category)} <=> {value_expr})"
                    for category in categories
                )
                + ")"
            )
        return f"transform(cast(array({literal_list(categories)}) AS array<string>), category -> {dtype}(category <=> {value_expr}))"

    def with_encodings(
        self,
        df: DataFrame,
        columns: Sequence[str],
        id_column: str,
        without_fold: str = str(NO_HELD_OUT_FOLD),
    ) -> DataFrame:
        """Add ``COLUMN_enc`` for each column. For training rows, ``without_fold`` is the encoding fold to exclude."""
        encoded_df = df.withColumn("_fold", F.expr(without_fold))
        priors_sql = ", ".join(f"array({literal_list(prior)})" for prior in self.priors)
        for column in columns:
            encodings_df = self.encodings.frame.filter(
                f"column_name = {literal(column)}"
            )
            lookup_df = encodings_df.selectExpr(
                "value AS _category", "encoding_fold AS _fold", "encoding AS _encoding"
            )
            keyed_df = encoded_df.withColumn("_category", F.expr(self.imputed(column)))
            encoded_df = (
                lookup_join(
                    keyed_df,
                    self.encodings.summary(lookup_df),
                    ["_category", "_fold"],
                    spread_by=id_column,
                )
                .withColumn(
                    f"{column}_enc",
                    F.expr(f"coalesce(_encoding, array({priors_sql})[_fold])"),
                )
                .drop("_category", "_encoding")
            )
        return encoded_df.drop("_fold")


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing for a set of model inputs."""

    inputs: ModelInputs
    classes: Sequence[Scalar]
    scalings: Mapping[str, ScalingStats]
    categories: CategoricalStats

    @classmethod
    def fit(
        cls, df: DataFrame, inputs: ModelInputs, classes: Sequence[Scalar] = ()
    ) -> Preprocessor:
        """Fit on all rows of ``df``. Target encodings are fitted only if the ``classes`` of ``label`` are given."""
        return cls.fit_per_fold(df, inputs, classes, [ALL_ROWS])[ALL_ROWS]

    @classmethod
    def fit_per_fold(
        cls,
        df: DataFrame,
        inputs: ModelInputs,
        classes: Sequence[Scalar],
        held_out_folds: Sequence[int],
    ) -> dict[int, Preprocessor]:
        """Fit one preprocessor per fold in ``held_out_folds``, using the rows with a different ``fold``."""
        scaling_stats, categorical_stats = run_concurrently(
            df.sparkSession,
            [
                lambda: _fit_scaling_stats(df, inputs.numeric, held_out_folds),
                lambda: _fit_categorical_stats(df, inputs, classes, held_out_folds),
            ],
        )
        return {
            fit: cls(inputs, list(classes), scaling_stats[fit], categorical_stats[fit])
            for fit in held_out_folds
        }

    def with_features(
        self, df: DataFrame, id_column: str, without_fold: str = str(NO_HELD_OUT_FOLD)
    ) -> DataFrame:
        """Add the ``features`` array: z-scores, one-hot slots and target encodings, in that order."""
        z_scores_sql = ", ".join(
            self.scalings[column].z_score(column) for column in self.inputs.numeric
        )
        scaled_df = break_codegen_stage(
            break_codegen_stage(df).selectExpr(
                "*", f"array({z_scores_sql}) AS _z_scores"
            )
        )
        feature_exprs = [
            "_z_scores",
            *(
                self.categories.one_hot(column, "double")
                for column in self.inputs.one_hot
            ),
            *(f"{column}_enc" for column in self.inputs.target_encoded),
        ]
        encoded_df = self.categories.with_encodings(
            scaled_df, self.inputs.target_encoded, id_column, without_fold
        )
        return encoded_df.selectExpr(
            *df.columns, f"concat({', '.join(feature_exprs)}) AS features"
        )

    def slots_by_input(self) -> dict[str, list[int]]:
        """Map each input column to its indices in ``features``, in feature order."""
        source_columns = [
            *self.inputs.numeric,
            *(
                name
                for name in self.inputs.one_hot
                for _ in self.categories.slots.get(name, ())
            ),
            *(name for name in self.inputs.target_encoded for _ in self.classes),
        ]
        return {
            name: [i for i, column in enumerate(source_columns) if column == name]
            for name in self.inputs.order
        }

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the state needed for scoring. Out-of-fold encodings are only used in training and are omitted."""
        categorical_stats = self.categories
        metadata = {
            "inputs": asdict(self.inputs),
            "classes": self.classes,
            "scalings": {
                name: asdict(scaling) for name, scaling in self.scalings.items()
            },
            "categories": {
                "commonest": categorical_stats.commonest,
                "slots": categorical_stats.slots,
                "class_sizes": categorical_stats.class_sizes,
                "priors": categorical_stats.priors[: NO_HELD_OUT_FOLD + 1],
            },
        }
        if categorical_stats.encodings:
            publish(
                categorical_stats.encodings.frame.filter(
                    f"encoding_fold = {NO_HELD_OUT_FOLD}"
                ),
                model_dir,
                "target_encodings",
            )
        publish_document(spark, metadata, model_dir, "preprocessing")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Preprocessor:
        metadata = read_document(spark, model_dir, "preprocessing")
        has_encodings = bool(metadata["categories"]["priors"])
        encodings = (
            SizedTable.staged(read_published(spark, model_dir, "target_encodings"))
            if has_encodings
            else None
        )
        return cls(
            ModelInputs(
                **{kind: tuple(names) for kind, names in metadata["inputs"].items()}
            ),
            metadata["classes"],
            {
                name: ScalingStats(**scaling)
                for name, scaling in metadata["scalings"].items()
            },
            CategoricalStats(**metadata["categories"], encodings=encodings),
        )


def _fold_key_columns(held_out_folds: Sequence[int]) -> list[str]:
    return [] if list(held_out_folds) == [ALL_ROWS] else ["fold"]


def _sum_counts_per_fit(
    counts_df: DataFrame, held_out_folds: Sequence[int], count_columns: Sequence[str]
) -> DataFrame:
    """Sum ``count_columns`` over the training folds of each ``fit``."""
    if "fold" not in counts_df.columns:
        return counts_df.withColumn("fit", F.lit(ALL_ROWS))
    group_keys = [
        name for name in counts_df.columns if name not in ("fold", *count_columns)
    ]
    exploded_df = counts_df.selectExpr(
        "*", f"explode(array({literal_list(held_out_folds)})) AS fit"
    ).filter("fit != fold")
    return _sum_counts(exploded_df, ["fit", *group_keys], count_columns)


def _sum_counts(
    counts_df: DataFrame, group_keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    return counts_df.groupBy(*group_keys).agg(
        *to_aliased_columns({name: f"sum({name})" for name in count_columns})
    )


def _fit_scaling_stats(
    df: DataFrame, columns: Sequence[str], held_out_folds: Sequence[int]
) -> dict[int, dict[str, ScalingStats]]:
    scaling_stats = {
        fit: dict.fromkeys(columns, ScalingStats()) for fit in held_out_folds
    }
    if columns:
        counts_df = _sum_counts_per_fit(
            value_counts(df, columns, "double", _fold_key_columns(held_out_folds)),
            held_out_folds,
            ["n"],
        )
        distribution = Distribution(counts_df, ["fit", "column_name"])
        for summary in distribution.describe(MEDIAN).collect():
            scaling_stats[summary.fit][summary.column_name] = ScalingStats.from_figures(
                summary
            )
    return scaling_stats


def _fit_categorical_stats(
    df: DataFrame,
    inputs: ModelInputs,
    classes: Sequence[Scalar],
    held_out_folds: Sequence[int],
) -> dict[int, CategoricalStats]:
    if not inputs.categorical:
        return dict.fromkeys(held_out_folds, CategoricalStats({}, {}))
    if "encoding_fold" not in df.columns:
        df = df.withColumn("encoding_fold", F.lit(1))
    count_columns = ["n", *class_count_columns(classes)]
    fold_counts_df = class_counts(
        df,
        inputs.categorical,
        classes,
        [*_fold_key_columns(held_out_folds), "encoding_fold"],
    )
    counts_df = stage(
        _sum_counts_per_fit(fold_counts_df, held_out_folds, count_columns)
    )
    modes, slots, class_sizes = run_concurrently(
        df.sparkSession,
        [
            lambda: _compute_modes(counts_df, held_out_folds),
            lambda: _fit_one_hot_slots(counts_df, inputs.one_hot, held_out_folds),
            lambda: _compute_class_sizes(
                counts_df, inputs.categorical[0], classes, held_out_folds
            ),
        ],
    )
    if not (classes and inputs.target_encoded):
        return {fit: CategoricalStats(modes[fit], slots[fit]) for fit in held_out_folds}

    priors = {
        fit: [compute_class_priors(sizes) for sizes in class_sizes[fit]]
        for fit in held_out_folds
    }
    encoding_counts_df = counts_df.filter(
        f"column_name IN ({literal_list(inputs.target_encoded)})"
    )
    encodings = SizedTable.staged(
        _build_encoding_table(encoding_counts_df, classes, modes, priors)
    )
    return {
        fit: CategoricalStats(
            modes[fit],
            slots[fit],
            class_sizes[fit][NO_HELD_OUT_FOLD],
            priors[fit],
            SizedTable(
                encodings.frame.filter(f"fit = {fit}").drop("fit"), encodings.is_small
            ),
        )
        for fit in held_out_folds
    }


def _compute_modes(
    counts_df: DataFrame, held_out_folds: Sequence[int]
) -> dict[int, dict[str, str]]:
    value_counts_df = _sum_counts(
        counts_df.filter("value IS NOT NULL"), ["fit", "column_name", "value"], ["n"]
    )
    modes_df = value_counts_df.groupBy("fit", "column_name").agg(
        F.expr("min(struct(-n, value)).value")
    )
    modes = {fit: {} for fit in held_out_folds}
    for fit, column, value in sorted(modes_df.collect()):
        modes[fit][column] = value
    return modes


def _fit_one_hot_slots(
    counts_df: DataFrame, columns: Sequence[str], held_out_folds: Sequence[int]
) -> dict[int, dict[str, list[str]]]:
    categories_df = (
        counts_df.filter(F.col("column_name").isin(*columns))
        .select("fit", "column_name", "value")
        .dropna()
    )
    limit = _MAX_ONE_HOT_SLOTS * len(held_out_folds)
    slots = {fit: {column: [] for column in columns} for fit in held_out_folds}
    for fit, column, value in sorted(
        collect_bounded(categories_df.distinct(), limit, "categories to one-hot encode")
    ):
        slots[fit][column].append(value)
    return slots


def _compute_class_sizes(
    counts_df: DataFrame,
    reference_column: str,
    classes: Sequence[Scalar],
    held_out_folds: Sequence[int],
) -> dict[int, list[list[int]]]:
    """Count the rows of each class, per fit and held-out encoding fold.

    Each column's counts cover all rows, so any one can be the ``reference_column``.
    """
    in_fold_sizes = {
        fit: [[0] * len(classes) for _ in range(ENCODING_FOLDS + 1)]
        for fit in held_out_folds
    }
    if classes:
        column_counts_df = counts_df.filter(
            f"column_name = {literal(reference_column)}"
        )
        for fit, fold, *sizes in _sum_counts(
            column_counts_df, ["fit", "encoding_fold"], class_count_columns(classes)
        ).collect():
            in_fold_sizes[fit][fold] = sizes
    return {
        fit: [
            [sum(fold_sizes[i] for fold_sizes in folds) - n for i, n in enumerate(fold)]
            for fold in folds
        ]
        for fit, folds in in_fold_sizes.items()
    }


def _build_encoding_table(
    counts_df: DataFrame,
    classes: Sequence[Scalar],
    modes: Mapping[int, Mapping[str, str]],
    priors: Mapping[int, Sequence[Sequence[float]]],
) -> DataFrame:
    spark = counts_df.sparkSession
    count_columns = ["n", *class_count_columns(classes)]
    category_keys = ["fit", "column_name", "value"]
    modes_df = create_small_df(
        spark,
        [
            (fit, *column_mode)
            for fit, fit_modes in modes.items()
            for column_mode in fit_modes.items()
        ],
        "fit int, column_name string, fill string",
    )
    priors_df = create_small_df(
        spark,
        [
            (fit, *fold_prior)
            for fit, fit_priors in priors.items()
            for fold_prior in enumerate(fit_priors)
        ],
        "fit int, encoding_fold int, prior array<double>",
    )
    imputed_df = counts_df.join(
        F.broadcast(modes_df), ["fit", "column_name"]
    ).withColumn("value", F.coalesce("value", "fill"))
    return (
        compute_out_of_fold_counts(
            _sum_counts(imputed_df, [*category_keys, "encoding_fold"], count_columns),
            category_keys,
            count_columns,
        )
        .join(F.broadcast(priors_df), ["fit", "encoding_fold"])
        .selectExpr(
            *category_keys,
            "encoding_fold",
            "n",
            f"{smoothed_target_encoding(count_columns[1:], 'prior')} AS encoding",
        )
    )
