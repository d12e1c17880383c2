"""Sample a corpus to target weights by iterative proportional fitting (raking), using only DataFrame operations.

Tokens are summed per cell, a combination of source, language, topic or any other dimensions. Each cell has a
weight, which is raked to each dimension's targets in turn until it converges. The weight, capped at 1, is the
sampling probability for the cell's documents. The documents are scanned twice, and shuffled only if the cell table
is too large to broadcast.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.sql import (
    to_aliased_columns,
    to_column_map,
    literal,
    map_lookup,
    quoted,
)
from emberlens.llm.frames import unwrap_struct, wrap_in_struct
from emberlens.operators.joins import lookup_join
from emberlens.operators.ordering import with_running_total
from emberlens.workspace import SizedTable, releasing_stages, stage

log = logging.getLogger(__name__)

# Keywords used by ``keyword_topic`` to classify texts that have no topic label.
TOPIC_KEYWORDS = {
    "legal": ("License", "licensed", "Copyright"),
    "software": ("://", "_", "="),
    "correspondence": ("@", "Dear "),
    "tables": (" | ", "\t"),
}

_ITERATIONS_PER_CHECK = 4
# Bound the weights, since conflicting targets drive some of them towards zero or infinity.
_WEIGHT_LIMIT = 1e12


@dataclass(frozen=True)
class MixConfig:
    """Target size and distribution of the sample.

    ``token_share`` is the fraction of tokens to sample. ``targets`` gives the relative weight of each value per
    dimension; null and unlisted values are excluded. A dimension without targets uses temperature sampling: each
    value is weighted by its token count raised to ``exponent``. Sampling is without replacement, so a value with too
    few tokens for its weight is included in full, and the remaining budget is redistributed among the other values.
    """

    dimensions: Sequence[str] = ("source", "lang", "topic")
    targets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    exponent: float = 0.5
    token_share: float = 0.5
    tolerance: float = 1e-4
    max_sweeps: int = 60
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.dimensions or not set(self.targets) <= set(self.dimensions):
            raise ValueError(
                "A mix needs dimensions, and can have targets only for those."
            )
        if not 0 < self.token_share <= 1 or any(
            w < 0 for weights in self.targets.values() for w in weights.values()
        ):
            raise ValueError(
                "token_share must lie in (0, 1], and no target weight may be negative."
            )


def keyword_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword anywhere in the text, or ``general`` if none matches."""
    matches = [
        F.when(text.contains(keyword), topic)
        for topic, terms in keywords.items()
        for keyword in terms
    ]
    return F.coalesce(*matches, F.lit("general"))


@releasing_stages
def draw_mix(docs: DataFrame, mix: MixConfig, tokens: str = "n_tokens") -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``sampled`` flag to each row.

    In a dimension without targets, null is treated as a regular value. Null or negative ``tokens`` count as 0,
    and a cell without tokens has probability 0. Sampling hashes the seed, the ``doc_id`` (which may be null) and the
    token count, so it is deterministic and duplicate rows get the same result. If the targets conflict, the last
    dimension is matched most closely. Empty input produces empty output.
    """
    cell = F.array(*(F.col(quoted(name)).cast("string") for name in mix.dimensions))
    rows = wrap_in_struct(
        docs, cell=cell, tokens=F.greatest(F.col(quoted(tokens)).cast("long"), F.lit(0))
    )
    cells = SizedTable.staged(
        rows.groupBy("cell")
        .agg(F.sum("tokens").cast("double").alias("tokens"))
        .filter("tokens > 0")
    )
    probabilities = SizedTable(
        _rake_weights(_with_targets(cells, mix), mix), cells.is_small
    )

    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(mix.seed), "row.doc_id", "tokens"), 11
    ) / float(1 << 53)
    joined_df = lookup_join(
        rows.withColumn("draw", uniform_draw), probabilities, ["cell"], spread_by="draw"
    )
    probability = F.coalesce("probability", F.lit(0.0))
    return unwrap_struct(
        joined_df, probability=probability, sampled=F.col("draw") < probability
    )


def _null_safe_key(dimension: int) -> Column:
    """Return a cell's value in one dimension as a single-element array, for use as a null-safe join key."""
    return F.slice("cell", dimension + 1, 1)


def _with_targets(cells: SizedTable, mix: MixConfig) -> SizedTable:
    """Filter to eligible cells and add ``target_i``, the target token count for the cell's value in dimension i."""
    weight_exprs = {}
    eligible_df = cells.frame
    for dim_index, name in enumerate(mix.dimensions):
        weight_exprs[dim_index] = f"pow(available, {literal(float(mix.exponent))})"
        if name in mix.targets:
            weights = {
                str(value): float(weight) for value, weight in mix.targets[name].items()
            }
            weight_exprs[dim_index] = map_lookup("value[0]", weights)
            eligible_df = eligible_df.filter(
                f"{map_lookup(f'cell[{dim_index}]', weights, 0.0)} > 0"
            )
    budget = mix.token_share * (cells.frame.agg(F.sum("tokens")).first()[0] or 0.0)

    values_df = eligible_df.select(
        "tokens",
        F.posexplode(F.array(*map(_null_safe_key, weight_exprs))).alias(
            "dimension", "value"
        ),
    )
    weight_sql = (
        "CASE dimension "
        + " ".join(
            f"WHEN {dim_index} THEN {sql}" for dim_index, sql in weight_exprs.items()
        )
        + " END"
    )
    marginals_df = values_df.groupBy("dimension", "value").agg(
        F.sum("tokens").alias("available")
    )
    targets_df = stage(
        _allocate_budget(
            cells.summary(marginals_df.withColumn("wish", F.expr(weight_sql))), budget
        )
    )
    for dim_index in weight_exprs:
        dim_targets_df = targets_df.filter(f"dimension = {dim_index}").selectExpr(
            "value", f"target AS target_{dim_index}"
        )
        eligible_df = lookup_join(
            eligible_df.withColumn("value", _null_safe_key(dim_index)),
            cells.summary(dim_targets_df),
            ["value"],
            "cell",
        ).drop("value")
    return SizedTable(eligible_df, cells.is_small)


def _allocate_budget(marginals: SizedTable, budget: float) -> DataFrame:
    """Allocate ``budget`` within each dimension in proportion to the ``wish`` weights, capped at ``available``.

    Uses water-filling: values reach their caps in order of available / wish. Each value gives a candidate rate that
    meets the budget assuming only the preceding values are capped. The highest candidate is the actual rate.
    """
    sort_keys = [F.expr("available / wish"), "value"]
    cumulative_df = with_running_total(
        marginals, ["dimension"], sort_keys, "available"
    ).withColumnRenamed("before", "taken")
    ranked_df = with_running_total(
        marginals.summary(cumulative_df.drop("total")), ["dimension"], sort_keys, "wish"
    )
    rate_sql = f"max(({literal(budget)} - taken) / greatest(total - before, wish))"
    rate_per_dimension = F.broadcast(
        ranked_df.groupBy("dimension").agg(F.expr(rate_sql).alias("rate"))
    )
    joined_df = marginals.frame.join(rate_per_dimension, "dimension")
    return joined_df.selectExpr(
        "dimension", "value", "least(available, rate * wish) AS target"
    )


def _rake_weights(cells: SizedTable, mix: MixConfig) -> DataFrame:
    """Rake the weights until every cell's ``probability`` converges within tolerance or ``max_sweeps`` is reached."""
    weighted_df = cells.frame.withColumn("weight", F.lit(float(mix.token_share)))
    for iteration in range(0, mix.max_sweeps, _ITERATIONS_PER_CHECK):
        weighted_df = _run_raking_iterations(
            SizedTable(weighted_df, cells.is_small),
            mix,
            min(_ITERATIONS_PER_CHECK, mix.max_sweeps - iteration),
        )
        if weighted_df.filter(
            f"abs(least(weight, 1) - previous) > {literal(mix.tolerance * mix.token_share)}"
        ).isEmpty():
            break
    else:
        log.warning(
            "The mix has not settled after %d sweeps; its targets may be out of reach.",
            mix.max_sweeps,
        )
    return weighted_df.selectExpr("cell", "least(weight, 1) AS probability")


@releasing_stages
def _run_raking_iterations(cells: SizedTable, mix: MixConfig, sweeps: int) -> DataFrame:
    """Scale the weights to each dimension's targets in turn. Cells with a weight below 1 make up any shortfall."""
    sum_exprs = {
        "drawn": "tokens * least(weight, 1)",
        "adjustable": "if(weight < 1, tokens * weight, 0)",
    }
    weighted_df = cells.frame.coalesce(1) if cells.is_small else cells.frame
    for _ in range(sweeps):
        weighted_df = weighted_df.withColumn("previous", F.expr("least(weight, 1)"))
        for dim_index in range(len(mix.dimensions)):
            keyed_df = weighted_df.withColumn("value", _null_safe_key(dim_index))
            if cells.is_small:
                window = Window.partitionBy("value")
                summed_df = keyed_df.withColumns(
                    {
                        name: F.sum(col).over(window)
                        for name, col in to_column_map(sum_exprs).items()
                    }
                )
            else:
                keyed_df = stage(keyed_df)
                marginals_df = keyed_df.groupBy("value").agg(
                    *to_aliased_columns(
                        {name: f"sum({sql})" for name, sql in sum_exprs.items()}
                    )
                )
                summed_df = lookup_join(
                    keyed_df,
                    SizedTable.staged(marginals_df),
                    ["value"],
                    spread_by="cell",
                )
            growth_sql = (
                f"1 + coalesce(try_divide(target_{dim_index} - drawn, adjustable), 0)"
            )
            weight_sql = f"weight * if(drawn > target_{dim_index}, target_{dim_index} / drawn, {growth_sql})"
            clamped_sql = f"least(greatest({weight_sql}, {literal(1 / _WEIGHT_LIMIT)}), {literal(_WEIGHT_LIMIT)})"
            weighted_df = summed_df.withColumn("weight", F.expr(clamped_sql)).drop(
                "value", *sum_exprs
            )
    return stage(weighted_df)
