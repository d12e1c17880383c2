"""Selection of model input columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from emberlens.functions.features import DERIVED_FEATURES, get_dependent_features
from emberlens.operators.reshape import numeric_columns
from emberlens.schema import (
    INPUT_NUMERICS,
    LEVEL_COLUMN,
    MODEL_CATEGORICALS,
    ONE_HOT_COLUMNS,
    RESPONSE_SCHEMA,
)
from emberlens.sources.tables import require_columns


@dataclass(frozen=True)
class ModelInputs:
    """A model's numeric and categorical input columns, each in feature order."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def one_hot(self) -> tuple[str, ...]:
        return tuple(name for name in self.categorical if name in ONE_HOT_COLUMNS)

    @property
    def target_encoded(self) -> tuple[str, ...]:
        return tuple(name for name in self.categorical if name not in ONE_HOT_COLUMNS)


ALL_INPUTS = ModelInputs(INPUT_NUMERICS + DERIVED_FEATURES, MODEL_CATEGORICALS)


def extra_numeric_columns(responses_df: DataFrame) -> list[str]:
    """Return the numeric columns not declared in the response schema, in source order."""
    return [
        name for name in numeric_columns(responses_df) if name not in RESPONSE_SCHEMA
    ]


def select_model_inputs(
    responses_df: DataFrame,
    selected_columns: Sequence[str] | None = None,
    target: str = LEVEL_COLUMN,
) -> ModelInputs:
    """Return the model inputs for the user's selected columns, defaulting to all columns.

    Selected numeric columns come first, including undeclared ones, then derived features, then the selected
    categorical columns (all of them if none was selected). The id, leakage columns, the target and features derived
    from the target are silently excluded.
    """
    require_columns(
        responses_df.columns, [*(selected_columns or ()), target], "The source"
    )
    candidates = [
        name
        for name in dict.fromkeys(
            responses_df.columns if selected_columns is None else selected_columns
        )
        if name != target
    ]
    numeric = [
        name
        for name in candidates
        if name in (*INPUT_NUMERICS, *extra_numeric_columns(responses_df))
    ]
    derived = [
        name for name in DERIVED_FEATURES if name not in get_dependent_features(target)
    ]
    categorical = [name for name in MODEL_CATEGORICALS if name != target]
    return ModelInputs(
        (*numeric, *derived),
        tuple([name for name in categorical if name in candidates] or categorical),
    )
