"""Exact top-k search by integer inner product.

Queries and data are hash-partitioned by id into blocks of bounded size, so heavily duplicated vectors do not cause
skew. For each pair of blocks, a task builds a cover tree on each side and runs a dual-tree search. The per-block
top-k results are then merged for each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from emberlens.llm.frames import arrow_schema
from emberlens.llm.ragged import list_offsets, run_offsets
from emberlens.operators.ordering import top_rows

_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, clamped to 64 bits. Null and non-finite components become null."""
    return F.transform(
        embedding.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(scale * x)),
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    query_block_rows: int = 4096,
    data_block_rows: int = 16384,
    leaf_size: int = 128,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows of ``data`` per query, as query_id, rank (one-based), vec_id and score.

    Both inputs have an integer ``vec_id`` and an integer array ``vector``. A query never matches its own id, and ties
    go to the smaller id. Rows with a null id, vector or component are ignored. Rows with the same id are deduplicated
    deterministically. Shorter vectors are zero-padded. Scores saturate at the 64-bit limit. If either input is empty,
    the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    block_counts = {
        "query_block": max(math.ceil(queries.count() / query_block_rows), 1),
        "data_block": max(math.ceil(data.count() / data_block_rows), 1),
    }
    schema = arrow_schema(_MATCH_SCHEMA)

    def assign_blocks(df: DataFrame, partition_col: str, replica_col: str) -> DataFrame:
        valid_df = df.selectExpr(
            "cast(vec_id AS long) AS id", "cast(vector AS array<long>) AS vector"
        ).filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        return valid_df.selectExpr(
            *(
                "*",
                "xxhash64(vector) AS variant",
                f"int(pmod(xxhash64(id), {block_counts[partition_col]})) AS {partition_col}",
            ),
            f"explode(sequence(0, {block_counts[replica_col] - 1})) AS {replica_col}",
        )

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        if not (len(query_block) and len(data_block)):
            return schema.empty_table()
        query_tree, data_tree = _build_cover_trees([query_block, data_block], leaf_size)
        result = DualTreeSearch(query_tree, data_tree, k)
        rows, cols = np.nonzero(result.scores != NO_SCORE)
        return pa.table(
            [query_tree.ids[rows], result.ids[rows, cols], result.scores[rows, cols]],
            schema=schema,
        )

    query_groups = assign_blocks(queries, "query_block", "data_block").groupBy(
        *block_counts
    )
    data_groups = assign_blocks(data, "data_block", "query_block").groupBy(
        *block_counts
    )
    matches = query_groups.cogroup(data_groups).applyInArrow(
        search_block_pair, _MATCH_SCHEMA
    )
    top_matches = top_rows(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _build_cover_trees(blocks: list[pa.Table], leaf_size: int) -> list[CoverTree]:
    """Build a cover tree for each block, deduplicating by id and zero-padding all vectors to the same dimension."""
    dim = max(np.diff(list_offsets(block["vector"])).max(initial=1) for block in blocks)
    trees = []
    for block in blocks:
        ordered = block.sort_by([("id", "ascending"), ("variant", "ascending")])
        distinct = ordered.take(run_offsets(ordered["id"].to_numpy())[:-1])
        list_array = distinct["vector"].combine_chunks()
        vectors = np.zeros((len(list_array), dim), np.int64)
        vectors[np.arange(dim) < np.diff(list_offsets(list_array))[:, None]] = (
            list_array.flatten().to_numpy()
        )
        trees.append(CoverTree(distinct["id"].to_numpy(), vectors, leaf_size))
    return trees
