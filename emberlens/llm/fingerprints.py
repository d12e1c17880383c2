"""Document fingerprints based on polynomial prefix hashes.

The code points of a text are the coefficients of a polynomial, evaluated at three bases modulo a prime. Precomputed
prefix sums give the hash of any span in constant time, so the longest common extension of two positions is a binary
search over span equality. For non-adversarial input, different spans of equal length collide with a probability of
about 2^-93.

All functions are row-wise and need no shuffle, so duplicate rows, extra columns and empty DataFrames need no special
handling. Null text is treated as empty. Positions are zero-based, and positions and lengths are in code points.
Texts are hashed in full regardless of length, using 12 bytes of memory per code point.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlens.llm.frames import make_text_udf
from emberlens.llm.ragged import lengths_to_offsets, list_offsets, parent_indices

_PRIME = (1 << 31) - 1
# Primitive roots of the prime, from the table of Fishman and Moore (1986).
_BASES = (742938285, 950706376, 1226874159)
_BLOCK_SIZE = 1 << 13


def fingerprint(text: Column) -> Column:
    """Return the text's length and three hashes as 32 hex digits. Equal texts have equal fingerprints."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return PrefixHashes(texts).text_fingerprints()

    return make_text_udf(lambda: hash_texts, "string", F.make_valid_utf8(text))


def span_fingerprints(text: Column, spans: Column) -> Column:
    """Return the ``fingerprint`` of each substring given by an array of (start, length) structs.

    The fingerprints can be compared to test span equality within a document or across the corpus. Spans are clipped
    to the text. A null start or length is treated as 0, and a null array as empty.
    """

    def hash_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        hashes = PrefixHashes(texts)
        offsets = list_offsets(span_lists)
        start, length = map(_to_int64_array, span_lists.flatten().flatten())
        abs_start, abs_stop = (
            hashes.places(parent_indices(offsets), pos)
            for pos in (start, start + np.maximum(length, 0))
        )
        return pa.ListArray.from_arrays(
            offsets, hashes.fingerprints(abs_start, abs_stop)
        )

    return make_text_udf(
        lambda: hash_spans, "array<string>", F.make_valid_utf8(text), spans
    )


def longest_common_extension(
    text: Column, start: Column, other: Column, other_start: Column
) -> Column:
    """Return the number of consecutive code points that match in two texts from the given start positions.

    Positions are clipped to the text, and a null position is treated as 0.
    """

    def compute_lce(
        texts: pa.Array, starts: pa.Array, other_texts: pa.Array, other_starts: pa.Array
    ) -> pa.Array:
        left = PrefixHashes(texts)
        right = PrefixHashes(other_texts)
        rows = np.arange(len(texts))
        left_pos = left.places(rows, _to_int64_array(starts))
        right_pos = right.places(rows, _to_int64_array(other_starts))
        max_lengths = np.minimum(
            left.bounds[1:] - left_pos, right.bounds[1:] - right_pos
        )
        return pa.array(
            _find_longest_match(
                max_lengths,
                lambda n: left.spans(left_pos, left_pos + n)
                == right.spans(right_pos, right_pos + n),
            )
        )

    texts = F.make_valid_utf8(text), F.make_valid_utf8(other)
    return make_text_udf(
        lambda: compute_lce,
        "bigint",
        texts[0],
        start.cast("long"),
        texts[1],
        other_start.cast("long"),
    )


def compare_texts(text: Column, other: Column) -> Column:
    """Fingerprint two texts and locate the region where they differ, returning a struct.

    ``common_prefix`` and ``common_suffix`` are the matching lengths at each end and never overlap. ``likeness`` is
    their sum divided by the length of the longer text. It is 1 only for equal texts, including two empty ones.
    """

    def compare_batch(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        left = PrefixHashes(texts)
        right = PrefixHashes(other_texts)
        min_lengths, max_lengths = np.sort(
            [np.diff(left.bounds), np.diff(right.bounds)], axis=0
        )
        prefix_len = _find_longest_match(
            min_lengths, lambda n: left.heads(n) == right.heads(n)
        )
        suffix_len = _find_longest_match(
            min_lengths - prefix_len, lambda n: left.tails(n) == right.tails(n)
        )
        fields = {
            "fingerprint": left.text_fingerprints(),
            "other_fingerprint": right.text_fingerprints(),
            "common_prefix": prefix_len,
            "common_suffix": suffix_len,
            "likeness": np.divide(
                prefix_len + suffix_len,
                max_lengths,
                out=np.ones(len(texts)),
                where=max_lengths > 0,
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "fingerprint string, other_fingerprint string, common_prefix long, common_suffix long, likeness double"
    return make_text_udf(
        lambda: compare_batch, schema, F.make_valid_utf8(text), F.make_valid_utf8(other)
    )


class PrefixHashes:
    """Prefix hash arrays, one per base, over concatenated texts whose offsets are stored in ``bounds``.

    The prefix sums restart at each block so that the working set fits in the CPU cache.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("")
        self.bounds = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        joined = "".join(texts.to_numpy(zero_copy_only=False))
        num_blocks = len(joined) // _BLOCK_SIZE + 1
        powers, self._block_powers = _build_power_tables(_BASES, num_blocks)
        self._inverses, self._block_inverses = _build_power_tables(
            [pow(base, -1, _PRIME) for base in _BASES], num_blocks
        )

        self._within_block = np.zeros(
            (len(_BASES), num_blocks, _BLOCK_SIZE + 1), np.uint32
        )
        for block in range(num_blocks):
            code_points = np.frombuffer(
                joined[block * _BLOCK_SIZE : (block + 1) * _BLOCK_SIZE].encode(
                    "utf-32-le"
                ),
                "<u4",
            )
            terms = _mersenne_reduce(
                powers[:, : len(code_points)] * code_points.astype(np.int64)
            )
            self._within_block[:, block, 1 : len(code_points) + 1] = _mersenne_reduce(
                np.cumsum(terms, axis=1, out=terms)
            )
        block_totals = self._within_block[:, :, -1] * self._block_powers % _PRIME
        self._before_block = np.cumsum(block_totals, axis=1) - block_totals

    def places(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.bounds[rows] + np.clip(offsets, 0, np.diff(self.bounds)[rows])

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return position-independent span hashes with shape (bases, spans)."""
        block, offset = np.divmod(starts, _BLOCK_SIZE)
        sums = (self._prefixes(stops) - self._prefixes(starts)) % _PRIME
        return (
            sums
            * self._inverses[:, offset]
            % _PRIME
            * self._block_inverses[:, block]
            % _PRIME
        )

    def heads(self, lengths: np.ndarray) -> np.ndarray:
        return self.spans(self.bounds[:-1], self.bounds[:-1] + lengths)

    def tails(self, lengths: np.ndarray) -> np.ndarray:
        return self.spans(self.bounds[1:] - lengths, self.bounds[1:])

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        components = np.vstack([stops - starts, self.spans(starts, stops)]).T.astype(
            ">u4"
        )
        return pa.array([row.tobytes().hex() for row in components], pa.string())

    def text_fingerprints(self) -> pa.Array:
        return self.fingerprints(self.bounds[:-1], self.bounds[1:])

    def _prefixes(self, positions: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(positions, _BLOCK_SIZE)
        return (
            self._before_block[:, block]
            + self._within_block[:, block, offset] * self._block_powers[:, block]
        )


def _to_int64_array(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(0).to_numpy()


def _mersenne_reduce(values: np.ndarray) -> np.ndarray:
    """Reduce ``values`` below 2^32 in place, preserving their residues. A Mersenne modulus needs no division."""
    carries = values >> 31
    values &= _PRIME
    values += carries
    return values


def _build_power_tables(
    bases: list[int], num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the modular powers of ``bases`` for each offset within a block and for each block start."""

    def compute_powers(factors: list[int], count: int) -> np.ndarray:
        table = np.ones((len(factors), 1), np.int64)
        step = np.array(factors)[:, None]
        while table.shape[1] < count:
            table = np.hstack([table, table * step % _PRIME])
            step = step * step % _PRIME
        return table[:, :count]

    return compute_powers(bases, _BLOCK_SIZE), compute_powers(
        [pow(base, _BLOCK_SIZE, _PRIME) for base in bases], num_blocks
    )


def _find_longest_match(
    max_lengths: np.ndarray, hashes_match: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Find each row's greatest length, up to ``max_lengths``, where all hashes match, by vectorised binary search."""
    low = np.zeros_like(max_lengths)
    high = max_lengths
    while (low < high).any():
        middle = (low + high + 1) // 2
        is_equal = hashes_match(middle).all(axis=0)
        low = np.where(is_equal, middle, low)
        high = np.where(is_equal, high, middle - 1)
    return low
