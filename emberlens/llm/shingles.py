"""Word shingle sets, represented as sorted 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from emberlens.llm.ragged import lengths_to_offsets, parent_indices, run_offsets
from emberlens.llm.words import Words, window_hashes, window_starts


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts, stored as a flat ``hashes`` array with offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> ShingleSets:
        """Build each text's set of distinct ``size``-word shingles after ASCII lowercasing.

        A text with fewer than ``size`` words yields one shingle, and a text with no words yields an empty set.
        """
        words = Words.of(pc.ascii_lower(texts))
        lengths = np.diff(words.bounds)
        padding = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        hashes = window_hashes(padded, size)[
            window_starts(lengths_to_offsets(lengths + padding), size)
        ]
        offsets = lengths_to_offsets(np.maximum(lengths + padding - size + 1, 0))
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        unique_indices = run_offsets(hashes, parent_indices(offsets))[:-1]
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds, self.hashes.view(np.int64))

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop])
            for start, stop in pairwise(self.bounds.tolist())
        ]

    def min_hashes(self, num_perm: int, seed: int) -> np.ndarray:
        """Return each set's MinHash signature, one 16-bit value per random permutation. Empty sets get zeros."""
        values = (self.hashes >> np.uint64(32)).astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        minima = np.zeros((len(self.sizes), num_perm), np.uint32)
        permuted = np.empty_like(values)
        for i, factor in enumerate(
            np.random.default_rng(seed).integers(
                1 << 32, size=num_perm, dtype=np.uint32
            )
            | 1
        ):
            minima[non_empty, i] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), self.bounds[non_empty]
            )
        return (minima ^ (minima >> 16)).astype(np.uint16)
