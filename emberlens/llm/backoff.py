"""Stupid Backoff scoring (Brants et al., 2007), implemented as a join of document n-grams with corpus counts.

For each order, documents are exploded into 64-bit n-gram hashes and range-partitioned by hash. Each partition
aggregates its part of the count table and joins it to the requested n-grams. The counts are shuffled back to their
documents, where the word scores are summed. No n-gram is pruned, and no table is broadcast or collected.

Documents are batched into bundles of a few megabytes. N-gram counts are pre-aggregated per bundle, so even the most
frequent n-gram costs one entry per bundle. A bundle's n-grams for one partition are packed into one row, and the
lookup result is a row of counts in the same order: about 10 bytes per n-gram for the round trip. When there are too
many bundles for one task, they are hashed into pools, and each pool is merged and looked up as a single bundle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.frames import ColumnBatch, arrow_schema, map_slices, materialize
from emberlens.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    from_varints,
    parent_indices,
    run_offsets,
    to_binary,
    to_varints,
)
from emberlens.llm.words import Words, window_hashes, window_starts
from emberlens.workspace import releasing_stages

_BUNDLE_SCHEMA = (
    "doc_ids array<long>, n_words long, lengths binary, vocabulary binary, codes binary"
)
_NGRAM_SCHEMA = (
    "part long, bundle long, is_scored boolean, ngrams binary, counts binary"
)
_LOOKUP_RESULT_SCHEMA = "part long, bundle long, counts binary"
_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unknown long, log10_score double"
)


@dataclass(frozen=True)
class BackoffConfig:
    """The maximum n-gram order and the penalty factor applied at each backoff step.

    ``ngrams_per_part`` sets the partition size; a task needs about 80 bytes of memory per n-gram.
    ``bundles_per_pool`` limits skew: a task receives even the most frequent n-gram only about that many times.
    Neither setting affects the scores.
    """

    order: int = 3
    penalty: float = 0.4
    ngrams_per_part: int = 1_500_000
    bundles_per_pool: int = 50_000

    def __post_init__(self) -> None:
        if self.order < 1 or self.ngrams_per_part < 1 or not 0 < self.penalty <= 1:
            raise ValueError(
                "order and ngrams_per_part must be positive, and penalty must lie in (0, 1]."
            )
        if self.bundles_per_pool < 2:
            raise ValueError("A pool must hold at least two bundles.")


@releasing_stages
def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    model: BackoffConfig = BackoffConfig(),
) -> DataFrame:
    """Score each whole document using counts from ``corpus``, or leave-one-out counts from ``docs`` if it is omitted.

    A word scores count(context and word) / count(context) for the longest context seen with it, times the penalty
    for each longer context available at its position. An out-of-vocabulary word scores as if seen once, with one
    extra penalty. Words are matched exactly.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_backoffs`` (the number of penalties applied),
    ``n_unknown``, the summed ``log10_score`` and the per-word ``perplexity``. Null or blank text scores 0 with a
    null perplexity. IDs are passed through, including nulls and duplicates, so duplicate rows contribute to each
    other's counts.
    """
    bundles = _build_bundles(docs, is_scored=True, is_counted=corpus is None)
    if corpus is not None:
        bundles = bundles.union(
            _build_bundles(
                corpus.withColumn("doc_id", F.lit(None)),
                is_scored=False,
                is_counted=True,
            )
        )
    # Materialize the generated bundle IDs so they stay stable across later task retries.
    bundles = materialize(bundles.withColumn("bundle", F.monotonically_increasing_id()))
    stats_df = bundles.selectExpr(
        "count(*)", "sum(n_words)", "sum(if(is_counted, n_words, 0))"
    )
    num_bundles, num_words, num_corpus_words = stats_df.first()
    num_partitions = max(math.ceil((num_words or 0) / model.ngrams_per_part), 1)

    counts_by_order = []
    for n in range(model.order, 0, -1):
        ngrams = map_slices(
            bundles.drop("doc_ids"),
            partial(_partition_ngrams, n=n, parts=num_partitions),
            _NGRAM_SCHEMA,
        )
        counts_by_order.append(
            _lookup_corpus_counts(
                ngrams, num_bundles, model.bundles_per_pool
            ).withColumn("n", F.lit(n))
        )
    counts_by_bundle = reduce(DataFrame.union, counts_by_order).groupBy("bundle")
    output_schema = arrow_schema(_SCORE_SCHEMA)

    def score_group(bundle: pa.Table, counts: pa.Table) -> pa.Table:
        return pa.table(
            _score_bundle(bundle, counts, num_corpus_words, model), schema=output_schema
        )

    scores_df = (
        bundles.filter("is_scored")
        .groupBy("bundle")
        .cogroup(counts_by_bundle)
        .applyInArrow(score_group, _SCORE_SCHEMA)
    )
    return scores_df.withColumn(
        "perplexity", F.expr("pow(10, try_divide(-log10_score, n_words))")
    )


def _build_bundles(docs: DataFrame, **flags: bool) -> DataFrame:
    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    return map_slices(texts_df, _encode_bundle, _BUNDLE_SCHEMA).withColumns(
        {name: F.lit(value) for name, value in flags.items()}
    )


@releasing_stages
def _lookup_corpus_counts(ngrams: DataFrame, senders: int, pool_size: int) -> DataFrame:
    """Return the corpus counts of the distinct n-grams per scored bundle and partition, in ascending hash order."""
    if senders <= pool_size:
        return materialize(
            ngrams.groupBy("part").applyInArrow(_count_and_join, _LOOKUP_RESULT_SCHEMA)
        )
    num_pools = math.ceil(senders / pool_size)
    ngrams_by_pool = ngrams.withColumn(
        "pool", F.pmod(F.xxhash64("bundle"), F.lit(num_pools))
    ).groupBy("part", "pool")
    totals = _lookup_corpus_counts(
        ngrams_by_pool.applyInArrow(_merge_pool_bundles, _NGRAM_SCHEMA),
        num_pools,
        pool_size,
    )
    return materialize(
        ngrams_by_pool.cogroup(totals.groupBy("part", "bundle")).applyInArrow(
            _join_pool_totals, _LOOKUP_RESULT_SCHEMA
        )
    )


def _encode_bundle(docs: pa.RecordBatch) -> ColumnBatch:
    words = Words.of(docs["text"])
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "n_words": [len(words.codes)],
        "lengths": to_varints(np.diff(words.bounds), np.array([0, len(docs)])),
        "vocabulary": [words.vocabulary_hashes().tobytes()],
        "codes": to_varints(words.codes, words.bounds[[0, -1]]),
    }


def _decode_bundle(bundle: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a bundle's word hashes and document offsets."""
    hashes = from_binary(bundle["vocabulary"], np.uint64)[from_varints(bundle["codes"])]
    return hashes, lengths_to_offsets(from_varints(bundle["lengths"]))


def _partition_ngrams(bundles: pa.RecordBatch, n: int, parts: int) -> ColumnBatch:
    """Return each bundle's distinct n-grams and their contribution to the corpus counts, one row per hash range."""
    batches = []
    for i in range(len(bundles)):
        bundle = bundles[i : i + 1]
        hashes, doc_offsets = _decode_bundle(bundle)
        ngrams = np.sort(window_hashes(hashes, n)[window_starts(doc_offsets, n)])
        ngram_offsets = run_offsets(ngrams)
        distinct_ngrams = ngrams[ngram_offsets[:-1]]
        partition_ids = (distinct_ngrams >> np.uint64(32)) * np.uint64(
            parts
        ) >> np.uint64(32)
        partition_offsets = run_offsets(partition_ids)
        columns = {
            "part": partition_ids[partition_offsets[:-1]],
            **{
                name: pa.repeat(bundle[name][0], len(partition_offsets) - 1)
                for name in ("bundle", "is_scored")
            },
            "ngrams": to_binary(distinct_ngrams, partition_offsets),
            "counts": to_varints(
                np.diff(ngram_offsets) * bundle["is_counted"][0].as_py(),
                partition_offsets,
            ),
        }
        batches.append(pa.record_batch(columns))
    return dict(
        zip(batches[0].schema.names, pa.concat_batches(batches).columns, strict=True)
    )


def _count(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, their summed counts, and each input entry's index into them."""
    distinct_ngrams, inverse_indices = np.unique(
        from_binary(rows["ngrams"], np.uint64), return_inverse=True
    )
    return (
        distinct_ngrams,
        np.bincount(inverse_indices, from_varints(rows["counts"])).astype(np.int64),
        inverse_indices,
    )


def _count_and_join(rows: pa.Table) -> pa.Table:
    """Build one partition of the count table and look up each input n-gram in it."""
    _, counts, inverse_indices = _count(rows)
    return _build_lookup_results(rows, counts, inverse_indices)


def _merge_pool_bundles(rows: pa.Table) -> pa.Table:
    """Merge a pool's n-gram counts for one partition into a single row, using the pool ID as its bundle ID."""
    distinct_ngrams, counts, _ = _count(rows)
    offsets = np.array([0, len(distinct_ngrams)])
    pool_columns = {
        "part": rows["part"][:1],
        "bundle": rows["pool"][:1],
        "is_scored": [True],
    }
    return pa.table(
        {
            **pool_columns,
            "ngrams": to_binary(distinct_ngrams, offsets),
            "counts": to_varints(counts, offsets),
        }
    )


def _join_pool_totals(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """Join a pool's corpus counts for one partition back to its bundles."""
    _, _, inverse_indices = _count(rows)
    return _build_lookup_results(rows, from_varints(totals["counts"]), inverse_indices)


def _build_lookup_results(
    rows: pa.Table, counts: np.ndarray, inverse_indices: np.ndarray
) -> pa.Table:
    encoded_counts = to_varints(
        counts[inverse_indices],
        lengths_to_offsets(pc.binary_length(rows["ngrams"]).to_numpy() // 8),
    )
    return pa.table(
        {"part": rows["part"], "bundle": rows["bundle"], "counts": encoded_counts}
    ).filter(rows["is_scored"])


def _score_bundle(
    bundle: pa.Table,
    lookup_results: pa.Table,
    num_corpus_words: int,
    model: BackoffConfig,
) -> ColumnBatch:
    hashes, doc_offsets = _decode_bundle(bundle)
    doc_indices = parent_indices(doc_offsets)
    lengths = np.diff(doc_offsets)
    is_counted = bundle["is_counted"][0].as_py()
    sorted_results = lookup_results.sort_by("part")

    # Count of the (n-1)-gram starting at each word; the empty n-gram occurs once per corpus word.
    context_counts = (num_corpus_words - is_counted * lengths)[doc_indices]
    ratios = 1 / np.maximum(context_counts, 1)
    matched_order = np.zeros(len(hashes), np.int64)
    for n in range(1, model.order + 1):
        starts = window_starts(doc_offsets, n)
        totals = from_varints(sorted_results.filter(pc.field("n") == n)["counts"])
        counts = np.zeros(len(hashes), np.int64)
        counts[starts] = _leave_one_out_counts(
            window_hashes(hashes, n)[starts], doc_indices[starts], totals, is_counted
        )
        seen = np.flatnonzero(counts)
        ratios[seen + n - 1], matched_order[seen + n - 1] = (
            counts[seen] / np.maximum(context_counts[seen], counts[seen]),
            n,
        )
        context_counts = counts

    backoffs = (
        np.minimum(np.arange(len(hashes)) - doc_offsets[doc_indices] + 1, model.order)
        - matched_order
    )
    word_metrics = {
        "n_backoffs": backoffs,
        "n_unknown": matched_order == 0,
        "log10_score": np.log10(ratios) + backoffs * math.log10(model.penalty),
    }
    doc_metrics = {
        name: np.bincount(doc_indices, values, len(lengths))
        for name, values in word_metrics.items()
    }
    return {"doc_id": bundle["doc_ids"][0].values, "n_words": lengths, **doc_metrics}


def _leave_one_out_counts(
    ngrams: np.ndarray, doc_indices: np.ndarray, totals: np.ndarray, is_counted: bool
) -> np.ndarray:
    """Look up each n-gram in ``totals`` (sorted by hash), subtracting its own document's count if ``is_counted``."""
    sort_indices = np.argsort(ngrams)
    ranks = parent_indices(run_offsets(ngrams[sort_indices]))
    sorted_counts = totals[ranks]
    if is_counted:
        sort_indices = np.sort(ranks << 32 | sort_indices) & 0xFFFFFFFF
        in_doc_counts = np.diff(run_offsets(ranks, doc_indices[sort_indices]))
        sorted_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.empty_like(sorted_counts)
    counts[sort_indices] = sorted_counts
    return counts
