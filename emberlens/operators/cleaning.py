"""Clean raw responses and prepare them as training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.features import with_derived_features
from emberlens.functions.sql import (
    to_aliased_columns,
    to_column_map,
    literal_list,
    literal,
    null_bits,
    quoted,
)
from emberlens.operators.duplicates import deduplicate_with_counts, keep_first
from emberlens.operators.feature_selection import (
    ALL_INPUTS,
    ModelInputs,
    extra_numeric_columns,
)
from emberlens.operators.outliers import OUTLIER_FLAGS, Fences
from emberlens.schema import (
    FENCE_COLUMNS,
    FORM_SCHEMA,
    LEVEL_COLUMN,
    LEVELS,
    RESPONSE_ID,
)
from emberlens.workspace import stage


def has_label(target: str = LEVEL_COLUMN) -> str:
    """Return a SQL predicate for a valid label. Burnout levels must match exactly; other targets must be non-null."""
    return (
        f"{target} IN ({literal_list(LEVELS)})"
        if target == LEVEL_COLUMN
        else f"{quoted(target)} IS NOT NULL"
    )


def select_labelled_rows(responses: DataFrame, target: str = LEVEL_COLUMN) -> DataFrame:
    """Filter to rows with a valid target and add it as the ``label`` column."""
    return responses.filter(has_label(target)).withColumn(
        "label", F.expr(quoted(target))
    )


def compute_outlier_fences(responses: DataFrame) -> Fences:
    """Fit outlier fences on the deduplicated responses, for jobs that do not need the cleaned rows themselves."""
    return Fences.fit(keep_first(responses, RESPONSE_ID, FENCE_COLUMNS), FENCE_COLUMNS)


@dataclass(frozen=True)
class CleanedResponses:
    """The output of each cleaning step. The responses are shuffled once; every step is a filter on that result."""

    flagged: DataFrame
    fences: Fences
    missing_values: DataFrame | None = None

    @classmethod
    def of(
        cls,
        responses: DataFrame,
        needed: Sequence[str] | None = None,
        count_missing: bool = False,
    ) -> CleanedResponses:
        """Deduplicate on all answer columns and fit the outlier fences.

        If ``needed`` is given, the answer columns are pruned to those and the fence columns. With ``count_missing``,
        each row carries a null bitmask so that ``missing_values`` needs no additional scan.
        """
        column_batches = list(batched(responses.columns, 63)) if count_missing else []
        null_masks = {
            f"_gaps{i}": null_bits(list(map(quoted, batch)))
            for i, batch in enumerate(column_batches)
        }
        keep_cols = None if needed is None else {*FENCE_COLUMNS, *needed, *null_masks}
        deduped = stage(
            deduplicate_with_counts(
                responses.withColumns(to_column_map(null_masks)), RESPONSE_ID, keep_cols
            )
        )
        fences = Fences.fit(deduped, FENCE_COLUMNS)
        flagged = deduped.drop(*null_masks).withColumn(
            "flags", F.expr(fences.flag_count())
        )
        return cls(
            flagged,
            fences,
            (
                _count_missing_values(
                    deduped, dict(zip(null_masks, column_batches, strict=True))
                )
                if null_masks
                else None
            ),
        )

    @classmethod
    def for_training(
        cls,
        responses: DataFrame,
        target: str = LEVEL_COLUMN,
        count_missing: bool = False,
    ) -> CleanedResponses:
        """Clean the responses, keeping only the columns usable for training."""
        return cls.of(
            responses,
            [*FORM_SCHEMA, *extra_numeric_columns(responses), target],
            count_missing,
        )

    @property
    def deduplicated(self) -> DataFrame:
        return self.flagged.drop("copies", "flags")

    @property
    def without_outliers(self) -> DataFrame:
        return self.flagged.filter(f"flags < {OUTLIER_FLAGS}").drop("copies")

    def training_table(
        self, inputs: ModelInputs = ALL_INPUTS, target: str = LEVEL_COLUMN
    ) -> DataFrame:
        """Return the id, ``label`` and model inputs of the cleaned, labelled rows."""
        features_df = with_derived_features(
            select_labelled_rows(self.without_outliers, target)
        )
        return features_df.selectExpr(RESPONSE_ID, "label", *inputs.order)

    def funnel(self, target: str = LEVEL_COLUMN) -> DataFrame:
        """Return a one-row summary of the rows kept and dropped at each step from source to training table."""
        counts = {
            "rows_in": "coalesce(sum(copies), 0)",
            "rows_deduped": "count(*)",
            "rows_cleaned": f"count_if(flags < {OUTLIER_FLAGS})",
            "rows_for_training": f"count_if(flags < {OUTLIER_FLAGS} AND {has_label(target)})",
        }
        return self.flagged.agg(*to_aliased_columns(counts)).selectExpr(
            "rows_in",
            "rows_in - rows_deduped AS duplicates",
            "rows_deduped",
            "rows_deduped - rows_cleaned AS outliers",
            "try_divide(rows_deduped - rows_cleaned, rows_deduped) AS outlier_share",
            "rows_cleaned",
            "rows_cleaned - rows_for_training AS unlabelled",
            "rows_for_training",
        )


def _count_missing_values(
    deduped: DataFrame, columns_by_mask: Mapping[str, Sequence[str]]
) -> DataFrame:
    counts_sql = ", ".join(
        f"struct({literal(name)} AS column_name, sum(copies * bit_get({mask_col}, {bit_index})) AS missing)"
        for mask_col, names in columns_by_mask.items()
        for bit_index, name in enumerate(names)
    )
    return (
        deduped.selectExpr(f"array({counts_sql}) AS counts")
        .selectExpr("inline(counts)")
        .filter("missing > 0")
    )
