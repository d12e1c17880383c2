"""Ragged arrays: variable-length lists stored as a flat array of values plus the list ``offsets``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of Arrow lists within ``lists.flatten()``. Null lists are treated as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each list as an Arrow binary value, without copying the data."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_binary(encoded: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Decode the output of ``to_binary`` into a flat array of values."""
    return np.frombuffer(b"".join(encoded.to_numpy(zero_copy_only=False)), dtype)


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list of non-negative integers as LEB128: seven bits per byte, so small values take one byte."""
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 128
        pending = np.flatnonzero(values > 127)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    data[byte_offsets[1:] - 1] &= 127
    return to_binary(data, byte_offsets[offsets])


def from_varints(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``to_varints`` into a flat array of values."""
    data = from_binary(encoded, np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        still_pending = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values
