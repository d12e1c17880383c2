"""Word-level relative Lempel-Ziv parsing of each document against its reference blocks."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from emberlens.llm.ragged import list_offsets
from emberlens.llm.words import Words, window_hashes, window_starts

PARSE_COLUMNS = "text string, n_removed long, factors array<struct<start: long, length: long, source_id: long, source_start: long>>"

_FACTOR_TYPE = pa.struct(
    dict.fromkeys(("start", "length", "source_id", "source_start"), pa.int64())
)
_PARSE_TYPE = pa.struct(
    {"text": pa.string(), "n_removed": pa.int64(), "factors": pa.list_(_FACTOR_TYPE)}
)


class Factor(NamedTuple):
    """A span of ``length`` words at ``start`` that matches the span at ``source_start`` in document ``source_id``."""

    start: int
    length: int
    source_id: int
    source_start: int

    @property
    def stop(self) -> int:
        return self.start + self.length

    def leads_into(self, other: Factor) -> bool:
        is_aligned = other.source_start - self.source_start == other.start - self.start
        return (
            is_aligned
            and other.source_id == self.source_id
            and other.start <= self.stop
        )


class _ReferenceIndex:
    """Suffix index over one document's reference blocks, bucketed by the hash of the first ``min_words`` words.

    This is a lazily built suffix array: each bucket is sorted on its first lookup.
    """

    def __init__(
        self, codes: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, min_words: int
    ):
        self._codes, self._bounds = codes, offsets
        starts = window_starts(offsets, min_words)
        self._starts = starts[np.argsort(hashes[starts], kind="stable")]
        self._hashes = hashes[self._starts]
        self._buckets: dict[int, list[tuple[bytes, int, int]]] = {}

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._hashes, hashes) < np.searchsorted(
            self._hashes, hashes, side="right"
        )

    def longest_match(
        self, window_hash: np.uint64, words: np.ndarray
    ) -> tuple[int, int, int]:
        """Return (length, block, offset) of the longest matching prefix of ``words``, comparing words, not hashes."""
        suffixes = self._bucket(window_hash)
        insertion_point = bisect_left(suffixes, (words.tobytes(),))
        neighbours = suffixes[max(insertion_point - 1, 0) : insertion_point + 1]
        matches = [
            (
                _common_prefix_length(np.frombuffer(suffix, words.dtype), words),
                block,
                offset,
            )
            for suffix, block, offset in neighbours
        ]
        return max(matches, key=lambda match: (match[0], -match[1]))

    def _bucket(self, window_hash: np.uint64) -> list[tuple[bytes, int, int]]:
        if window_hash not in self._buckets:
            bucket_start, bucket_stop = (
                self._hashes.searchsorted(window_hash, side)
                for side in ("left", "right")
            )
            starts = self._starts[bucket_start:bucket_stop]
            blocks = self._bounds.searchsorted(starts, "right") - 1
            self._buckets[window_hash] = sorted(
                (
                    self._codes[start : self._bounds[block + 1]].tobytes(),
                    block,
                    int(start - self._bounds[block]),
                )
                for start, block in zip(starts.tolist(), blocks.tolist(), strict=True)
            )
        return self._buckets[window_hash]


def parse_documents(texts: pa.Array, references: pa.Array, min_words: int) -> pa.Array:
    """Return each text's factors of at least ``min_words`` words and the text with them removed, or null if none.

    ``references`` holds a list of (source_id, first_word, text) blocks for each text.
    """
    blocks = references.flatten()
    source_ids, source_starts = (
        blocks.field(name).to_numpy().tolist() for name in ("source_id", "first_word")
    )
    block_texts = blocks.field("text")
    words = Words.of(pa.concat_arrays([block_texts, texts]))
    hashes = window_hashes(words.hashes(), min_words)
    block_offsets = list_offsets(references).tolist()
    max_block_length = np.diff(words.bounds[: len(block_texts) + 1]).max(initial=0)

    def parse_document(row_index: int) -> tuple[bytes, int, list[Factor]] | None:
        block_start, block_stop = block_offsets[row_index : row_index + 2]
        start, stop = words.bounds[len(block_texts) + row_index :][:2]
        if stop - start < min_words:
            return None
        reference_index = _ReferenceIndex(
            words.codes, hashes, words.bounds[block_start : block_stop + 1], min_words
        )
        factors = []
        codes_and_hashes = words.codes[start:stop], hashes[start : stop - min_words + 1]
        for position, length, block, offset in _greedy_factors(
            *codes_and_hashes, reference_index, min_words, max_block_length
        ):
            factor = Factor(
                position,
                length,
                source_ids[block_start + block],
                source_starts[block_start + block] + offset,
            )
            if factors and factors[-1].leads_into(factor):
                factors[-1] = factors[-1]._replace(
                    length=factor.stop - factors[-1].start
                )
            else:
                factors.append(factor)
        return (
            (
                *_remove_factors(texts[row_index].as_buffer().to_pybytes(), factors),
                factors,
            )
            if factors
            else None
        )

    return pa.array(
        [parse_document(row_index) for row_index in range(len(texts))], _PARSE_TYPE
    )


def _greedy_factors(
    words: np.ndarray,
    hashes: np.ndarray,
    reference_index: _ReferenceIndex,
    min_words: int,
    max_block_length: int,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield factors of at least ``min_words`` words from left to right, as (start, length, block, offset).

    A plain greedy parse would resume where a factor ends, truncating any repeat that spans that boundary.
    Instead, the next factor starts at the last candidate window that begins at or before the boundary and extends
    past it, falling back to the first one after it. Positions that cannot start a long enough factor are skipped.
    """
    candidate_starts = np.flatnonzero(reference_index.may_hold(hashes))
    boundary = 0
    while len(candidate_starts) and candidate_starts[-1] + min_words > boundary:
        candidate_index = candidate_starts.searchsorted(boundary, "right")
        if (
            candidate_index
            and candidate_starts[candidate_index - 1] + min_words > boundary
        ):
            candidate_index -= 1
        start = int(candidate_starts[candidate_index])
        length, block, offset = reference_index.longest_match(
            hashes[start], words[start : start + max_block_length]
        )
        if length < min_words:
            candidate_starts = np.delete(candidate_starts, candidate_index)
        else:
            yield start, length, block, offset
            boundary = start + length


def _common_prefix_length(codes: np.ndarray, other: np.ndarray) -> int:
    min_length = min(len(codes), len(other))
    mismatches = np.flatnonzero(codes[:min_length] != other[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


def _remove_factors(text: bytes, factors: list[Factor]) -> tuple[bytes, int]:
    """Return the text without the factors' words and their trailing whitespace, and the number of words removed."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    kept_spans = []
    num_removed = 0
    next_word = 0
    next_byte = 0
    for factor in factors:
        kept_spans.append(text[next_byte : word_starts[factor.start]])
        num_removed += factor.stop - max(factor.start, next_word)
        next_word = factor.stop
        next_byte = word_starts[factor.stop]
    return b"".join([*kept_spans, text[next_byte:]]), num_removed
