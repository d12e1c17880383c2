"""Exact similarity edges between the components of a neighbourhood, computed by block matrix multiplication.

Each task multiplies the incidence matrices of two blocks of sets and emits one edge per component it can merge, so
document pairs are never materialized as rows. Documents in a neighbourhood's largest component are not compared with
each other. The others (``is_straggler``) are first compared with one random block, which links most of those that
belong to that component. Only the remainder are compared with every block; this is the only step that is superlinear
in the neighbourhood size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.sql import to_aliased_columns
from emberlens.llm.components import STAR_EDGE_SCHEMA, connected_components, stars
from emberlens.llm.frames import materialize
from emberlens.llm.ragged import list_offsets, parent_indices
from emberlens.operators.joins import salted_join
from emberlens.workspace import releasing_stages

BLOCK_SETS = 1024
_BLOCK_SHINGLES = 500_000
_SHINGLES_PER_PRODUCT = 2048


@releasing_stages
def links_between_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return component pairs that connect all similar ``sets``. The input has the schema of ``contenders`` output."""
    sized_df = _with_block_counts(sets)
    block_id_expr = "pmod(xxhash64(doc_id), blocks)"
    blocked_df = sized_df.selectExpr(
        "*", f"{block_id_expr} AS row", f"{block_id_expr} AS column"
    )
    edges_df = _find_similarity_edges(
        blocked_df.filter("is_straggler"), blocked_df, percent
    )
    multi_block_df = sized_df.filter("blocks > 1").select(sets.columns)
    if multi_block_df.isEmpty():
        return edges_df

    merges_df = connected_components(edges_df).toDF("component", "merged")
    joined_df = salted_join(
        multi_block_df, merges_df, ["component"], spread_by="doc_id", how="left"
    )
    remaining_df = _with_block_counts(
        joined_df.withColumn("component", F.coalesce("merged", "component")).drop(
            "merged"
        )
    )
    probe_df = remaining_df.filter("is_straggler").selectExpr(
        "*",
        "pmod(xxhash64(doc_id), straggler_blocks) AS row",
        "explode(sequence(0, blocks - 1)) AS column",
    )
    candidates_df = remaining_df.selectExpr(
        "*",
        "explode(sequence(0, straggler_blocks - 1)) AS row",
        f"{block_id_expr} AS column",
    )
    return edges_df.union(_find_similarity_edges(probe_df, candidates_df, percent))


def _with_block_counts(sets: DataFrame) -> DataFrame:
    """Filter to neighbourhoods with multiple components and add their block counts.

    ``blocks`` covers the whole neighbourhood; ``straggler_blocks`` covers the sets outside its largest component.
    """
    load_expr = f"sum(greatest({_BLOCK_SHINGLES // BLOCK_SETS}, size(shingles)))"
    loads_df = sets.groupBy("neighbourhood", "component").agg(
        *to_aliased_columns({"load": load_expr, "count": "count(*)"})
    )
    agg_exprs = {
        "count": "sum(count)",
        "largest": "max(struct(load, component)).component",
        "blocks": f"ceil(sum(load) / {_BLOCK_SHINGLES})",
        "straggler_blocks": f"ceil((sum(load) - max(load)) / {_BLOCK_SHINGLES})",
    }
    multi_component_df = materialize(
        loads_df.groupBy("neighbourhood")
        .agg(*to_aliased_columns(agg_exprs))
        .filter("straggler_blocks > 0")
    )
    sized_df = salted_join(
        sets,
        multi_component_df,
        ["neighbourhood"],
        spread_by="doc_id",
        counts=multi_component_df,
    )
    return materialize(
        sized_df.selectExpr(
            "* EXCEPT (count, largest)", "component != largest AS is_straggler"
        )
    )


def _find_similarity_edges(
    probe_df: DataFrame, candidates_df: DataFrame, percent: int
) -> DataFrame:
    tile_keys = ["neighbourhood", "row", "column"]
    columns = [*tile_keys, "component", "size", "shingles"]
    left_grouped, right_grouped = (
        df.select(columns).toDF(*columns).groupBy(tile_keys)
        for df in (probe_df, candidates_df)
    )

    def compare_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        size_sums = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
        left_indices, right_indices = np.nonzero(
            (100 + percent) * _intersection_sizes(left["shingles"], right["shingles"])
            >= percent * size_sums
        )
        return stars(
            pa.table(
                {
                    "node": left["component"].take(left_indices),
                    "component": right["component"].take(right_indices),
                }
            )
        )

    return materialize(
        left_grouped.cogroup(right_grouped).applyInArrow(
            compare_blocks, STAR_EDGE_SCHEMA
        )
    )


def _intersection_sizes(*blocks: pa.ChunkedArray) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets of two blocks."""
    values = [block.combine_chunks().flatten().to_numpy() for block in blocks]
    common_values = np.intersect1d(*values)
    left_matrices, right_matrices = (
        _iter_incidence_matrices(block_values, list_offsets(block), common_values)
        for block_values, block in zip(values, blocks, strict=True)
    )
    overlaps = np.zeros([len(block) for block in blocks])
    for left, right in zip(left_matrices, right_matrices, strict=True):
        overlaps += left @ right.T
    return overlaps


def _iter_incidence_matrices(
    values: np.ndarray, offsets: np.ndarray, common_values: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of sets by ``common_values`` (sorted ascending) in chunks of columns."""
    match_indices = np.flatnonzero(np.isin(values, common_values))
    match_indices = match_indices[np.argsort(values[match_indices])]
    set_indices = parent_indices(offsets)[match_indices]
    column_indices = np.searchsorted(common_values, values[match_indices])
    for start in range(0, len(common_values), _SHINGLES_PER_PRODUCT):
        chunk = slice(
            *np.searchsorted(column_indices, [start, start + _SHINGLES_PER_PRODUCT])
        )
        matrix = np.zeros(
            (len(offsets) - 1, min(_SHINGLES_PER_PRODUCT, len(common_values) - start)),
            np.float32,
        )
        matrix[set_indices[chunk], column_indices[chunk] - start] = 1
        yield matrix
