"""Word splitting and sliding-window hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlens.llm.ragged import list_offsets, concat_ranges

_CACHED_WORDS = 1_000_000
# The two multipliers of the SplitMix64 generator.
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: flat ``codes`` into ``vocabulary``, with offsets in ``bounds``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), list_offsets(word_lists)
        )

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]


class WordCache:
    """Caches the results of an expensive per-word function for the lifetime of a task.

    There is no eviction: once the cache is full, new words are recomputed on every call. Frequent words should
    already be cached by then.
    """

    def __init__(self, function: Callable[[pa.Array], pa.Array]):
        self._function = function
        self._words = pa.array([], pa.string())
        self._values = function(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        is_new = indices < 0
        new_words = distinct_words.filter(is_new)
        indices[is_new] = len(self._words) + np.arange(len(new_words))
        values = pa.concat_arrays([self._values, self._function(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])[:_CACHED_WORDS]
        self._values = values[:_CACHED_WORDS]
        return values.take(indices)


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return the start index of every ``size``-word window that fits within a single text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - size + 1, 0))


def reduce_windows(
    values: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``size`` values by repeated doubling. The combined sub-windows may overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``size`` words. Only those at ``window_starts`` are valid."""
    return reduce_windows(hashes, size, _hash_pair)


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(_MIXERS[0])
    mixed += second
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(_MIXERS[1])
    return mixed
