"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference. It is split into overlapping blocks so that every ``min_words``-word window
is fully contained in one block. An index maps each document to the earlier blocks it may share a window with. The
document is then greedily factorised against all of those blocks, and its long factors are the duplicate passages.

The index holds about one entry per 18 words. A window's anchor (its minimizer) is the minimum hash of its
``anchor_words``-word n-grams, so equal windows have equal anchors. Consecutive windows with the same anchor form a
span. The candidate matches for a span are:

- the first span with the same content hash, or if the span is itself the first,
- the first span with the same anchor, and
- if further spans share that anchor, the first occurrence of each of its windows among those spans.

This finds an earlier occurrence of every repeated window without a pairwise join of the documents sharing a passage.
Hashes only select candidate blocks: a word is removed only after an exact comparison of the words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.functions.sql import to_aliased_columns
from emberlens.llm.frames import (
    ColumnBatch,
    let,
    map_slices,
    materialize,
    make_text_udf,
    unwrap_struct,
    wrap_in_struct,
)
from emberlens.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from emberlens.llm.relative_lz import PARSE_COLUMNS, parse_documents
from emberlens.llm.words import (
    Words,
    reduce_windows,
    window_hashes,
    window_starts,
    split_words,
)
from emberlens.operators.joins import salted_join
from emberlens.workspace import releasing_stages

_LOCATION_EXPR = "struct(doc_id, start, windows)"
_BLOCK_KEY = ["source_id", "block"]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Deduplication settings. ``min_words`` is the minimum match length; the other two only affect performance."""

    min_words: int = 50
    anchor_words: int = 16
    block_windows: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words or self.block_windows < 1:
            raise ValueError(
                "Sizes must be positive, and anchor_words at most min_words."
            )


@releasing_stages
def remove_repeated_passages(
    docs: DataFrame, passages: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from ``text`` every ``min_words``-word window that also occurs in a document with a smaller id.

    Windows are matched against the original input, and repeats within a document are kept. Removing a word also
    removes its trailing whitespace; the rest of the text is unchanged. Adds ``n_removed`` and ``factors``, where each
    factor has a ``start`` and ``length`` in words and a source location.

    All rows are returned, even if their text becomes empty. Null, empty and short texts are unchanged. Rows with a
    null id are neither modified nor used as a source, and rows with the same id are not matched against each other.
    """
    wrapped = wrap_in_struct(docs, doc_id=F.col("doc_id").cast("long"))
    blocks = _get_reference_blocks(
        wrapped.select("doc_id", "row.text").dropna(), passages
    )
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("source_id", "first_word", "text"))
    )
    joined = wrapped.join(
        blocks.groupBy("doc_id").agg(sorted_blocks.alias("blocks")), "doc_id", "left"
    )

    parser = partial(parse_documents, min_words=passages.min_words)
    text_to_parse = F.when(F.col("blocks").isNotNull(), F.col("row.text"))
    parsed = joined.select(
        "row",
        make_text_udf(
            lambda: parser, PARSE_COLUMNS, text_to_parse, F.col("blocks")
        ).alias("parse"),
    )
    return unwrap_struct(
        parsed.withColumn(
            "row", F.col("row").withField("text", F.coalesce("parse.text", "row.text"))
        ),
        n_removed=F.coalesce("parse.n_removed", F.lit(0)),
        factors=F.coalesce("parse.factors", F.array()),
    )


@releasing_stages
def _get_reference_blocks(
    texts: DataFrame, passages: SubstringDedupConfig
) -> DataFrame:
    """Return the earlier blocks (``source_id``, ``first_word``, ``text``) to parse each ``doc_id`` against."""
    size = passages.block_windows
    required_blocks = _find_required_blocks(_find_shared_spans(texts, passages), size)
    blocks = materialize(_extract_blocks(texts, required_blocks, passages))

    hash_windows = partial(_hash_ambiguous_windows, min_words=passages.min_words)
    windows = map_slices(
        blocks.filter("low IS NOT NULL"),
        hash_windows,
        "content long, doc_id long, block int",
    )
    windows = materialize(windows)
    first_seen = _find_first_occurrences(windows, ["content"], "struct(doc_id, block)")
    window_matches = salted_join(
        windows, first_seen, ["content"], "doc_id", counts=first_seen
    ).filter("first.doc_id < doc_id")

    anchor_matches = required_blocks.filter("doc_id IS NOT NULL").select(
        "doc_id", *_BLOCK_KEY
    )
    candidates = materialize(
        anchor_matches.union(window_matches.select("doc_id", "first.*")).distinct()
    )
    return salted_join(
        candidates, blocks.drop("low", "high"), _BLOCK_KEY, spread_by="doc_id"
    )


def _find_first_occurrences(
    entries: DataFrame, key_cols: Sequence[str], location_expr: str
) -> DataFrame:
    """Return the keys that occur in multiple documents, with their entry ``count`` and ``first`` location."""
    aggs = {
        "count": "count(*)",
        "first": f"min({location_expr})",
        "last_id": "max(doc_id)",
    }
    return materialize(
        entries.groupBy(*key_cols)
        .agg(*to_aliased_columns(aggs))
        .filter("first.doc_id < last_id")
        .drop("last_id")
    )


@releasing_stages
def _find_shared_spans(texts: DataFrame, passages: SubstringDedupConfig) -> DataFrame:
    """Return the spans whose anchor occurs in multiple documents, each with that anchor's ``first`` span."""
    schema = "anchor long, content long, doc_id long, start int, windows int"
    spans = materialize(
        map_slices(texts, partial(_compute_anchor_spans, passages=passages), schema)
    )
    first_seen = _find_first_occurrences(spans, ["anchor"], _LOCATION_EXPR)
    return materialize(
        salted_join(
            spans, first_seen.drop("count"), ["anchor"], "doc_id", counts=first_seen
        )
    )


@releasing_stages
def _find_required_blocks(shared: DataFrame, size: int) -> DataFrame:
    """Return the candidate blocks for each ``doc_id``.

    Rows with a null ``doc_id`` mark blocks whose windows ``low`` to ``high`` are ambiguous and must be hashed singly.
    """
    key_cols = ["anchor", "content"]
    aggs = {
        "count": "count(*)",
        "original": f"min({_LOCATION_EXPR})",
        "first": "min(first)",
    }
    distinct_spans = materialize(
        shared.groupBy(*key_cols).agg(*to_aliased_columns(aggs))
    )
    duplicate_keys = distinct_spans.filter("count > 1").select(*key_cols, "original")
    duplicates = salted_join(
        shared.select(*key_cols, "doc_id"),
        duplicate_keys,
        key_cols,
        "doc_id",
        counts=distinct_spans,
    )
    variants = distinct_spans.filter("original != first")
    ambiguous_anchors = materialize(
        variants.groupBy("anchor").count().filter("count > 1")
    )
    ambiguous_spans = salted_join(
        variants,
        ambiguous_anchors.select("anchor"),
        ["anchor"],
        "content",
        counts=ambiguous_anchors,
    )

    candidates = duplicates.selectExpr("doc_id", "original AS source").union(
        variants.select("original.doc_id", "first")
    )
    locations = candidates.filter("source.doc_id < doc_id").union(
        ambiguous_spans.selectExpr("NULL", "original")
    )
    spans = locations.selectExpr(
        "doc_id",
        "source.doc_id AS source_id",
        "source.start AS low",
        "source.start + source.windows - 1 AS high",
    )
    span_blocks = spans.selectExpr(
        "*", f"explode(sequence(int(low div {size}), int(high div {size}))) AS block"
    )
    ambiguous_range = {
        "low": f"min(if(doc_id IS NULL, greatest(low - block * {size}, 0), NULL))",
        "high": f"max(if(doc_id IS NULL, least(high - block * {size}, {size - 1}), NULL))",
    }
    return materialize(
        span_blocks.groupBy("doc_id", *_BLOCK_KEY).agg(
            *to_aliased_columns(ambiguous_range)
        )
    )


def _extract_blocks(
    texts: DataFrame, required_blocks: DataFrame, passages: SubstringDedupConfig
) -> DataFrame:
    """Extract the ``text`` of each required block once, regardless of how many documents reference it."""
    size = passages.block_windows
    distinct = required_blocks.groupBy(*_BLOCK_KEY).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    block_specs = distinct.groupBy("source_id").agg(
        F.collect_list(F.struct("block", "low", "high")).alias("orders")
    )

    def slice_block(words: Column, spec: Column) -> Column:
        text = F.array_join(
            F.slice(words, spec["block"] * size + 1, size + passages.min_words - 1), " "
        )
        return spec.withField("first_word", spec["block"] * size).withField(
            "text", text
        )

    blocks = let(
        split_words(F.col("text")),
        lambda words: F.transform("orders", lambda spec: slice_block(words, spec)),
    )
    sources = texts.withColumnRenamed("doc_id", "source_id").join(
        block_specs, "source_id"
    )
    return sources.select("source_id", F.inline(blocks)).distinct()


def _compute_anchor_spans(
    docs: pa.RecordBatch, passages: SubstringDedupConfig
) -> ColumnBatch:
    """Group consecutive windows with the same anchor into spans. ``content`` is the sum of a span's window hashes."""
    words = Words.of(docs["text"])
    hashes = words.hashes()
    starts = window_starts(words.bounds, passages.min_words)
    ngrams_per_window = passages.min_words - passages.anchor_words + 1
    anchors = reduce_windows(
        window_hashes(hashes, passages.anchor_words), ngrams_per_window, np.minimum
    )[starts]
    row_indices = parent_indices(words.bounds)[starts]
    span_offsets = run_offsets(anchors, row_indices)
    span_starts = span_offsets[:-1]
    return {
        "anchor": anchors[span_starts].view(np.int64),
        "content": np.add.reduceat(
            window_hashes(hashes, passages.min_words)[starts], span_starts
        ).view(np.int64),
        "doc_id": docs["doc_id"].take(row_indices[span_starts]),
        "start": starts[span_starts] - words.bounds[row_indices[span_starts]],
        "windows": np.diff(span_offsets),
    }


def _hash_ambiguous_windows(blocks: pa.RecordBatch, min_words: int) -> ColumnBatch:
    words = Words.of(blocks["text"])
    low = blocks["low"].to_numpy()
    counts = np.maximum(
        np.minimum(blocks["high"].to_numpy(), np.diff(words.bounds) - min_words)
        - low
        + 1,
        0,
    )
    hashes = window_hashes(words.hashes(), min_words)[
        concat_ranges(words.bounds[:-1] + low, counts)
    ]
    row_indices = parent_indices(lengths_to_offsets(counts))
    return {
        "content": hashes.view(np.int64),
        "doc_id": blocks["source_id"].take(row_indices),
        "block": blocks["block"].take(row_indices),
    }
