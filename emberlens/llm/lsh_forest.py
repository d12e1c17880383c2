"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), implemented with sorting instead of tries.

Each tree labels a document with ``depth`` of its MinHash values and sorts by that label, so the documents with the
longest common prefix are adjacent. Entries are range-partitioned rather than grouped by prefix, so a bucket of
documents sharing a prefix can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.sql import to_aliased_columns
from emberlens.llm.frames import arrow_schema, materialize
from emberlens.llm.ragged import from_binary, parent_indices, run_offsets
from emberlens.workspace import releasing_stages

_HASH_BYTES = 2
_CANDIDATE_SCHEMA = (
    "doc_id long, other long, depth long, is_crowded boolean, seam binary"
)


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters. Documents collide if their first ``min_depth`` MinHash values match in any tree.

    With the defaults, the false negative rate is 5 in a million at similarity 0.75, and 1 in 20 million at 0.8.
    Buckets with more than ``region_size`` documents are split using longer prefixes.
    """

    trees: int = 32
    depth: int = 8
    min_depth: int = 4
    region_size: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.trees < 1 << 16 and 1 <= self.min_depth <= self.depth):
            raise ValueError(
                "A forest has 1 to 65,535 trees, and a min_depth from 1 to its depth."
            )


@releasing_stages
def neighbours(signatures: DataFrame, forest: LSHForest) -> DataFrame:
    """Generate a few candidate pairs per document and tree from ``doc_id``, ``size`` and ``signature`` columns.

    ``votes`` sums the common prefix lengths of ``doc_id`` and ``other`` across trees. Any two colliding documents
    either form a candidate pair or are transitively connected by pairs flagged ``is_crowded``.
    """
    width = _HASH_BYTES * forest.depth
    schema = arrow_schema(_CANDIDATE_SCHEMA)
    entries_df = signatures.selectExpr(
        "*", f"explode(sequence(0, {forest.trees - 1})) AS tree"
    ).selectExpr(
        f"concat(unhex(lpad(hex(tree), 4, '0')), substring(signature, tree * {width} + 1, {width})) AS label",
        *("size", "doc_id"),
    )

    def generate_partition_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _generate_candidates(batch, forest, schema)

    sorted_df = entries_df.repartitionByRange(*entries_df.columns).sortWithinPartitions(
        *entries_df.columns
    )
    candidates_df = materialize(
        sorted_df.mapInArrow(generate_partition_candidates, _CANDIDATE_SCHEMA)
    )
    boundaries_df = candidates_df.filter("seam IS NOT NULL").drop("other")
    boundary_pairs_df = boundaries_df.join(
        boundaries_df.groupBy("seam").agg(F.min("doc_id").alias("other")), "seam"
    )
    pairs_df = candidates_df.unionByName(boundary_pairs_df).filter("doc_id != other")
    aggregations = to_aliased_columns(
        {"votes": "sum(depth)", "is_crowded": "bool_or(is_crowded)"}
    )
    return materialize(pairs_df.groupBy("doc_id", "other").agg(*aggregations))


def _generate_candidates(
    entries: pa.RecordBatch, forest: LSHForest, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pair each entry in a sorted batch with its predecessor, if they collide, and the smallest set in its bucket.

    A bucket may span batches, so the first and last entries are also emitted with their prefix as join key ``seam``.
    """
    ids = entries["doc_id"].to_numpy()
    labels = from_binary(entries["label"], np.uint16).reshape(len(ids), -1)
    # Each label starts with the tree index, which does not count towards the depth.
    prefix_lengths = np.append(
        -1, np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
    )

    def get_bucket_offsets(depth: int | np.ndarray) -> np.ndarray:
        return run_offsets(np.cumsum(prefix_lengths < depth))

    def get_bucket_sizes(depth: int) -> np.ndarray:
        sizes = np.diff(get_bucket_offsets(depth))
        return np.repeat(sizes, sizes)

    depths = np.full(len(ids), forest.min_depth)
    for depth in range(forest.min_depth, forest.depth):
        depths += get_bucket_sizes(depth) > forest.region_size
    offsets = get_bucket_offsets(depths)
    smallest_idx = np.repeat(
        np.lexsort((entries["size"].to_numpy(), parent_indices(offsets)))[offsets[:-1]],
        np.diff(offsets),
    )
    is_crowded = get_bucket_sizes(forest.min_depth) > 2

    def build_pairs(
        rows: np.ndarray, other_rows: np.ndarray, depth: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            ids[rows],
            ids[other_rows],
            depth[rows],
            is_crowded[rows],
            pa.nulls(len(rows), pa.binary()),
        ]
        return pa.record_batch(columns, schema=schema)

    colliding_idx = np.flatnonzero(prefix_lengths >= forest.min_depth)
    yield build_pairs(colliding_idx, colliding_idx - 1, prefix_lengths)
    non_smallest_idx = np.flatnonzero(smallest_idx != np.arange(len(ids)))
    yield build_pairs(non_smallest_idx, smallest_idx[non_smallest_idx], depths)
    boundary_keys = [
        label[: 1 + forest.min_depth].tobytes() for label in labels[[0, -1]]
    ]
    yield pa.record_batch(
        [ids[[0, -1]], [None] * 2, [forest.min_depth] * 2, [True] * 2, boundary_keys],
        schema=schema,
    )
