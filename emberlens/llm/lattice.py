"""Marginalise over all segmentations of words into pieces from a byte-level vocabulary.

The forward algorithm is vectorised across words and advances one byte position at a time. It tracks partial matches,
each of which starts at some byte of a word and follows the vocabulary trie until the next byte has no transition.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberlens.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    parent_indices,
    concat_ranges,
)

# Words are split into runs of at most this many bytes, which are processed in parallel. Pieces never span runs.
MAX_RUN_LENGTH = 1024
_RUNS_PER_BATCH = 8192
_DEAD_END, _ROOT = 0, 1


@dataclass(frozen=True)
class Vocabulary:
    """A trie of pieces that branches on nibbles. Non-terminal nodes have the sentinel piece id ``size``."""

    children: np.ndarray
    pieces: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> Vocabulary:
        """Build the trie, appending any missing single bytes so that every text can be segmented."""
        pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                node = transitions.setdefault(
                    16 * node + (byte >> 4), len(transitions) + 2
                )
                node = transitions.setdefault(
                    16 * node + (byte & 15), len(transitions) + 2
                )
            terminal_nodes.append(node)
        children = np.full(16 * (len(transitions) + 2), _DEAD_END, np.int32)
        children[list(transitions)] = list(transitions.values())
        piece_ids = np.full(len(transitions) + 2, len(pieces), np.int32)
        piece_ids[terminal_nodes] = np.arange(len(pieces))
        return cls(children, piece_ids, len(pieces))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a tiktoken rank file, which has one base64-encoded piece and its rank per line."""
        return cls.of(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        return self.children.take(
            16 * self.children.take(16 * nodes + (next_bytes >> 4)) + (next_bytes & 15)
        )


class _ForwardStep(NamedTuple):
    """Partial matches after consuming a byte. ``growth`` is the factor by which each run's forward sum changed."""

    runs: np.ndarray
    origins: np.ndarray
    pieces: np.ndarray
    contributions: np.ndarray
    growth: np.ndarray


def log_likelihoods(
    words: pa.Array, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood for each model (row of ``probabilities``) and word, marginalised over segmentations."""
    result = np.zeros((len(probabilities), len(words)))
    for data, word_idx, starts, lengths in _iter_run_batches(words):
        log_probs = np.zeros((len(probabilities), len(starts)))
        for step in _forward_pass(data, starts, lengths, vocabulary, probabilities):
            log_probs[:, : step.growth.shape[1]] += np.log(step.growth)
        for word_log_probs, run_log_probs in zip(result, log_probs, strict=True):
            np.add.at(word_log_probs, word_idx, run_log_probs)
    return result


def expected_counts(
    words: pa.Array,
    occurrences: np.ndarray,
    vocabulary: Vocabulary,
    probabilities: np.ndarray,
) -> np.ndarray:
    """Return each piece's expected count over all segmentations of ``words`` under a single model.

    The backward pass propagates each word's occurrence count from its last byte, splitting it at every position in
    proportion to the contributions to the forward sum.
    """
    counts = np.zeros(vocabulary.size + 1)
    for data, word_idx, starts, lengths in _iter_run_batches(words):
        offsets = lengths_to_offsets(lengths + 1)
        node_counts = np.zeros(offsets[-1])
        node_counts[offsets[1:] - 1] = occurrences[word_idx]
        steps = list(
            _forward_pass(data, starts, lengths, vocabulary, probabilities[None])
        )
        for end, step in reversed(list(enumerate(steps, 1))):
            edge_counts = (
                node_counts[offsets[step.runs] + end]
                * step.contributions[0]
                / step.growth[0, step.runs]
            )
            node_counts[offsets[step.runs] + step.origins] += edge_counts
            np.add.at(counts, step.pieces, edge_counts)
    return counts[:-1]


def _iter_run_batches(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bytes of the space-prefixed words with batches of runs (word index, start, length), longest first."""
    prefixed = pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b"")
    data = from_binary(prefixed, np.uint8)
    offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    run_counts = -(-np.diff(offsets) // MAX_RUN_LENGTH)
    word_idx = parent_indices(lengths_to_offsets(run_counts))
    starts = offsets[word_idx] + MAX_RUN_LENGTH * concat_ranges(
        np.zeros_like(run_counts), run_counts
    )
    lengths = np.minimum(offsets[word_idx + 1] - starts, MAX_RUN_LENGTH)
    order = np.argsort(-lengths.astype(np.int16), kind="stable")
    for batch_start in range(0, len(order), _RUNS_PER_BATCH):
        run_idx = order[batch_start : batch_start + _RUNS_PER_BATCH]
        yield data, word_idx[run_idx], starts[run_idx], lengths[run_idx]


def _forward_pass(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    vocabulary: Vocabulary,
    probabilities: np.ndarray,
) -> Iterator[_ForwardStep]:
    """Run the scaled forward algorithm, yielding one step per byte position.

    To avoid underflow, a partial match's weight is the forward sum at its start divided by the latest forward sum.
    """
    padded_probs = np.pad(probabilities, ((0, 0), (0, 1)))
    runs, origins, nodes = (
        np.empty(0, np.intp),
        np.empty(0, np.int32),
        np.empty(0, np.int32),
    )
    weights = np.empty((len(padded_probs), 0))
    for position in range(lengths[0]):
        num_active = np.count_nonzero(lengths > position)
        runs = np.concatenate([runs, np.arange(num_active)])
        origins = np.concatenate([origins, np.full(num_active, position, np.int32)])
        nodes = np.concatenate([nodes, np.full(num_active, _ROOT, np.int32)])
        weights = np.hstack([weights, np.ones((len(padded_probs), num_active))])

        nodes = vocabulary.follow(
            nodes, data.take(starts.take(runs) + position, mode="clip")
        )
        valid_idx = np.flatnonzero((nodes != _DEAD_END) & (runs < num_active))
        runs, origins, nodes, weights = (
            array.take(valid_idx, axis=-1) for array in (runs, origins, nodes, weights)
        )
        pieces = vocabulary.pieces.take(nodes)
        contributions = weights * padded_probs.take(pieces, axis=1)
        growth = np.array([np.bincount(runs, row, num_active) for row in contributions])
        weights /= growth.take(runs, axis=1)
        yield _ForwardStep(runs, origins, pieces, contributions, growth)
