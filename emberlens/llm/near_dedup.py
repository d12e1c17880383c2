"""Near-duplicate clustering with a MinHash LSH forest, verifying candidate pairs against the full shingle sets.

1. Deduplicate documents with identical shingle sets, so exact duplicates never enter the forest.
2. Compare each document with its top LSH neighbours and build connected components from the verified pairs.
3. Where the LSH results cannot rule out an edge between two components, select the documents that could connect
   them with an exact prefix filter and compare those in blocks.

Step 2 clusters n near duplicates with 2n comparisons. Step 3 ensures that this pruning loses no edge between
documents that collided in the forest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.llm.block_overlaps import links_between_components
from emberlens.llm.components import connected_components, with_component
from emberlens.llm.frames import (
    ColumnBatch,
    map_slices,
    materialize,
    unwrap_struct,
    wrap_in_struct,
)
from emberlens.llm.lsh_forest import LSHForest, neighbours
from emberlens.llm.prefix_filter import contenders
from emberlens.llm.ragged import to_binary
from emberlens.llm.shingles import ShingleSets
from emberlens.operators.joins import salted_join
from emberlens.workspace import releasing_stages

_TOP_PAIRS_LIMIT = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have at least ``percent``% Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must lie in (0, 100]."
            )


@releasing_stages
def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` for each ``doc_id``.

    A text shorter than the shingle size forms a single shingle. A null or blank text has no shingles and matches
    nothing. Rows with a null id are dropped. Rows with the same id count as one document; if their texts differ, the
    text with the smallest hash is used. Empty input returns no rows.
    """
    texts = docs.dropna(subset="doc_id").selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS variant", "text"
    )
    sketch_fn = partial(_compute_sketches, similarity=similarity, forest=forest)
    sketches = map_slices(
        texts,
        sketch_fn,
        "doc_id long, variant long, size long, digest binary, signature binary",
    )
    doc_sketches = materialize(_min_row_per_key(sketches, "doc_id").drop("count"))
    unique_sketches = materialize(_min_row_per_key(doc_sketches, "digest"))

    candidates = neighbours(unique_sketches.filter("size > 0"), forest)
    sets = _build_shingle_sets(
        texts,
        unique_sketches.join(
            _distinct_pair_ids(candidates, "doc_id", "other"), "doc_id", "semi"
        ),
        similarity,
    )
    clusters = with_component(
        unique_sketches,
        _cluster_candidates(candidates, sets, similarity),
        "doc_id",
        "component",
    )
    clustered_docs = salted_join(
        doc_sketches,
        clusters.select("digest", "component"),
        ["digest"],
        "doc_id",
        counts=unique_sketches,
    )
    assignments = clustered_docs.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size > 0, component, doc_id) AS component_id",
    )
    return materialize(assignments.selectExpr("*", "doc_id = component_id AS kept"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Keep one row per ``near_duplicate_classes`` cluster, the one with the smallest id, with its columns unchanged."""
    kept_ids = (
        near_duplicate_classes(docs, similarity, forest).filter("kept").select("doc_id")
    )
    wrapped = wrap_in_struct(docs, doc_id=F.col("doc_id").cast("long"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    return unwrap_struct(
        wrapped.withColumn("place", row_number)
        .filter("place = 1")
        .join(kept_ids, "doc_id", "semi")
    )


def _min_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum row per key, comparing the other columns in order, along with the key's row ``count``."""
    value_struct = F.struct(*df.drop(key).columns)
    min_rows = df.groupBy(key).agg(
        F.min(value_struct).alias("least"), F.count("*").alias("count")
    )
    return min_rows.select(key, "least.*", "count")


def _distinct_pair_ids(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return pairs.select(
        F.explode(F.array(left_col, right_col)).alias(left_col)
    ).distinct()


def _build_shingle_sets(
    texts: DataFrame, selected_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle_batch(docs: pa.RecordBatch) -> ColumnBatch:
        return {
            "doc_id": docs["doc_id"],
            "shingles": ShingleSets.of(
                docs["text"], similarity.shingle_words
            ).as_lists(),
        }

    join_keys = ["doc_id", "variant"]
    selected_texts = texts.join(selected_docs, join_keys, "semi").dropDuplicates(
        join_keys
    )
    return materialize(
        map_slices(selected_texts, shingle_batch, "doc_id long, shingles array<long>")
    )


@releasing_stages
def _cluster_candidates(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    top_pairs = materialize(_select_top_pairs(candidates).distinct())
    components = connected_components(_verify_pairs(top_pairs, sets, similarity))
    checked_pairs = top_pairs.withColumn("is_tried", F.lit(True))
    unresolved_pairs = (
        _canonicalize_pairs(candidates)
        .join(checked_pairs, ["doc_id", "other"], "left")
        .filter("is_crowded OR is_tried IS NULL")
    )
    pairs_with_component = with_component(
        unresolved_pairs, components, "doc_id", "component"
    )
    cross_component_pairs = with_component(
        pairs_with_component, components, "other", "other_component"
    ).filter("component != other_component")
    candidate_components = materialize(
        _distinct_pair_ids(cross_component_pairs, "component", "other_component")
    )
    if candidate_components.isEmpty():
        return components
    members = materialize(
        sets.join(_get_component_members(candidate_components, components), "doc_id")
    )
    edges = links_between_components(
        contenders(members, similarity.percent), similarity.percent
    )
    return connected_components(components.union(edges))


def _select_top_pairs(pairs: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("votes"), "other")
    )
    return _canonicalize_pairs(
        pairs.withColumn("place", rank)
        .filter(f"place <= {_TOP_PAIRS_LIMIT}")
        .select("doc_id", "other")
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {"doc_id": F.greatest("doc_id", "other"), "other": F.least("doc_id", "other")}
    )


def _get_component_members(
    selected_components: DataFrame, components: DataFrame
) -> DataFrame:
    """Return every ``doc_id`` in ``selected_components`` with its ``component``."""
    non_root_members = salted_join(
        components.toDF("doc_id", "component"),
        selected_components,
        ["component"],
        spread_by="doc_id",
    )
    return non_root_members.unionByName(
        selected_components.selectExpr("component AS doc_id", "component")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    pairs_with_sets = pairs
    for join_key, salt_col in (("other", "doc_id"), ("doc_id", "other")):
        pairs_with_sets = salted_join(
            pairs_with_sets,
            sets.toDF(join_key, f"{join_key}_set"),
            [join_key],
            salt_col,
            counts=pairs.groupBy(join_key).count(),
        )
    intersection_size = "size(array_intersect(doc_id_set, other_set))"
    total_size = "(size(doc_id_set) + size(other_set))"
    is_similar = f"{100 + similarity.percent}L * {intersection_size} >= {similarity.percent}L * {total_size}"
    return pairs_with_sets.filter(is_similar).select("doc_id", "other")


def _compute_sketches(
    docs: pa.RecordBatch, similarity: SimilarityConfig, forest: LSHForest
) -> ColumnBatch:
    sets = ShingleSets.of(docs["text"], similarity.shingle_words)
    signatures = sets.min_hashes(forest.trees * forest.depth, forest.seed)
    return {
        "doc_id": docs["doc_id"],
        "variant": docs["variant"],
        "size": sets.sizes,
        "digest": sets.digests(),
        "signature": to_binary(
            signatures.ravel(), np.arange(len(docs) + 1) * signatures.shape[1]
        ),
    }
