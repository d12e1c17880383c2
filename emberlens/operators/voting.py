"""Soft voting over stored class probabilities, one row per case and ensemble member."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from emberlens.functions.probabilities import argmax_class
from emberlens.functions.sql import to_aliased_columns, literal_list, literal, quoted
from emberlens.schema import LEVELS, PROBABILITY_COLUMNS

# The candidate models, in tie-breaking order, and their voting weights.
MEMBERS = ("logistic", "boosted_trees", "sampled_trees")
VOTE_WEIGHTS = {"logistic": 0.3, "boosted_trees": 0.3, "sampled_trees": 0.4}
ENSEMBLE = "ensemble"
MODELS = (*MEMBERS, ENSEMBLE)

Weights = Mapping[str, float]


def _member_probability_columns(member: str) -> list[str]:
    return [f"{member}_{probability}" for probability in PROBABILITY_COLUMNS]


def pivot_member_scores(
    scores: DataFrame, members: Sequence[str] = MEMBERS, having: str = "true"
) -> DataFrame:
    """Pivot member probabilities to one row per case, keeping only cases scored by every member.

    Duplicate rows are exact copies, so the pivot aggregation also deduplicates them. ``having`` is an
    additional predicate on aggregates of a case's rows.
    """
    pivot_exprs = {
        name: f"max(if(member = {literal(member)}, {probability}, NULL))"
        for member in members
        for name, probability in zip(
            _member_probability_columns(member), PROBABILITY_COLUMNS, strict=True
        )
    }
    is_fully_scored = " AND ".join(
        f"{quoted(_member_probability_columns(member)[0])} IS NOT NULL"
        for member in members
    )
    valid_scores = scores.filter(f"member IN ({literal_list(members)})").dropna(
        subset=PROBABILITY_COLUMNS
    )
    cases = valid_scores.groupBy("case_id").agg(
        *to_aliased_columns({**pivot_exprs, "_is_wanted": having})
    )
    return cases.filter(f"{is_fully_scored} AND _is_wanted").drop("_is_wanted")


def _combine_probabilities(
    probabilities: Mapping[str, Sequence[str]], weights: Weights | None
) -> list[str]:
    """Build per-class SQL for the weighted sum of member probabilities, or their mean if ``weights`` is None."""
    per_class = zip(*probabilities.values(), strict=True)
    if weights is None:
        return [
            f"({' + '.join(columns)}) / {len(probabilities)}" for columns in per_class
        ]
    weight_literals = [literal(float(weights[member])) for member in probabilities]
    return [
        f"({' + '.join(map('{} * {}'.format, weight_literals, columns))})"
        for columns in per_class
    ]


def _combine_member_columns(weights: Weights | None) -> list[str]:
    return _combine_probabilities(
        {
            member: list(map(quoted, _member_probability_columns(member)))
            for member in weights or MEMBERS
        },
        weights,
    )


def combine_probability_arrays(
    members: Sequence[str], class_count: int, weights: Weights | None = None
) -> str:
    """Build SQL for the ensemble probability array from one probability array column per member."""
    probabilities = {
        member: [f"{quoted(member)}[{index}]" for index in range(class_count)]
        for member in members
    }
    return f"array({', '.join(_combine_probabilities(probabilities, weights))})"


def vote(
    scores: DataFrame, weights: Weights | None = None, having: str = "true"
) -> DataFrame:
    """Return the ensemble probabilities and ``predicted`` level for each fully scored case."""
    ensemble_exprs = dict(
        zip(PROBABILITY_COLUMNS, _combine_member_columns(weights), strict=True)
    )
    ensemble_scores = pivot_member_scores(
        scores, list(weights or MEMBERS), having
    ).select("case_id", *to_aliased_columns(ensemble_exprs))
    return ensemble_scores.selectExpr("*", f"{argmax_class()} AS predicted")


def filter_labelled_cases(cases: DataFrame) -> DataFrame:
    return cases.filter(f"actual IN ({literal_list(LEVELS)})")


def predict_cases(
    cases: DataFrame,
    scores: DataFrame,
    models: Sequence[str],
    weights: Weights | None = None,
) -> DataFrame:
    """Return one row per labelled, fully scored case and ``model``, with that model's ``predicted`` level.

    The join key is the case id, by which the pivoted scores are already partitioned, so a large run causes no skew.
    """
    probabilities = {
        member: list(map(quoted, _member_probability_columns(member)))
        for member in MEMBERS
    }
    probabilities[ENSEMBLE] = _combine_member_columns(weights)
    prediction_exprs = ", ".join(argmax_class(probabilities[model]) for model in models)
    return (
        filter_labelled_cases(cases)
        .join(pivot_member_scores(scores), "case_id")
        .selectExpr(
            *cases.columns,
            f"posexplode(array({prediction_exprs})) AS (place, predicted)",
        )
        .selectExpr(
            *cases.columns,
            f"array({literal_list(models)})[place] AS model",
            "predicted",
        )
    )
