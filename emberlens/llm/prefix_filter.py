"""Exact prefix filter for set similarity across components (based on Xiao, Wang, Lin and Yu, 2008).

Shingles are sorted by ascending frequency. If the first shingle two sets share is at position i in a set of size n,
their overlap is at most n - i. This bounds the size of a set that can still match: the ``reach`` of that position.
Shingles unique to one component sort first and reduce a set's reach. Documents that only share a template or a
passage are therefore pruned, without ever enumerating document pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.sql import to_aliased_columns
from emberlens.llm.components import connected_components, with_component
from emberlens.llm.frames import materialize
from emberlens.operators.joins import salted_join
from emberlens.workspace import releasing_stages


@releasing_stages
def contenders(members: DataFrame, percent: int) -> DataFrame:
    """Return the ``members`` (doc_id, component, shingles) that may be ``percent`` similar to one in another component.

    Any two such similar documents share a ``neighbourhood``. Each row has the ``size`` of its full set and only the
    ``shingles`` that also occur in another component.
    """
    shingle_sets = _shared_shingles(members, percent)
    max_match_size_expr = (
        f"({100 + percent}L * (shared - place) - {percent}L * size) div {percent}"
    )
    exploded = shingle_sets.selectExpr(
        "doc_id",
        "size",
        "size(shingles) AS shared",
        "posexplode(shingles) AS (place, shingle)",
    )
    prefixes = exploded.selectExpr("*", f"{max_match_size_expr} AS reach").filter(
        f"100 * reach >= {percent} * size"
    )

    # The smaller set of a similar pair always has reach >= its own size.
    agg_exprs = {"hub": "min(doc_id)", "least": "min(size)", "furthest": "max(reach)"}
    smaller_set_stats = (
        prefixes.filter("reach >= size")
        .groupBy("shingle")
        .agg(*to_aliased_columns(agg_exprs))
    )
    joined = salted_join(prefixes, smaller_set_stats, ["shingle"], spread_by="doc_id")
    candidates = joined.filter("least <= reach AND size <= furthest")
    neighbourhoods = connected_components(candidates.select("doc_id", "hub").distinct())
    return with_component(shingle_sets, neighbourhoods, "doc_id", "neighbourhood")


@releasing_stages
def _shared_shingles(members: DataFrame, percent: int) -> DataFrame:
    """Return each document's cross-component shingles, rarest first, dropping documents with too few to match."""
    exploded = members.selectExpr(
        "doc_id",
        "component",
        "size(shingles) + 0L AS size",
        "explode(shingles) AS shingle",
    )
    agg_exprs = {"count": "count(*)", "is_shared": "min(component) < max(component)"}
    shared_counts = materialize(
        exploded.groupBy("shingle")
        .agg(*to_aliased_columns(agg_exprs))
        .filter("is_shared")
        .drop("is_shared")
    )
    shared_shingles = salted_join(
        exploded, shared_counts, ["shingle"], spread_by="doc_id", counts=shared_counts
    )
    sorted_shingles = F.expr(
        "sort_array(collect_list(struct(count, shingle))).shingle AS shingles"
    )
    shingle_sets = shared_shingles.groupBy("doc_id", "component", "size").agg(
        sorted_shingles
    )
    return materialize(
        shingle_sets.filter(f"100L * size(shingles) >= {percent} * size")
    )
