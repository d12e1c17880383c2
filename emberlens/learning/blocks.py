"""NumPy kernels that tasks run on a block of rows. Arrays are transposed: one array row per block column.

Trees use a binary heap layout: node ``i`` has children ``2i + 1`` and ``2i + 2``, and its split is a
(feature index, bin) pair that routes rows with a greater bin to the right. This module is pickled by value, so the
package does not need to be installed on executors.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 32
# Near the root, comparing all rows against every split in a level is faster than a per-row split lookup.
_COMPARED_LEVELS = 4

# Each block is a single value of about 1 MB. Small row groups limit how many a reader or writer buffers at once.
BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

Tree = tuple[np.ndarray, np.ndarray]
"""The internal node splits and each leaf's contribution to the per-class margins."""

MarginFunction = Callable[[np.ndarray], np.ndarray]
"""A function that maps feature values of shape (features, rows) to margins of shape (classes, rows)."""


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one column per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), -1).T.copy()


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix)), matrix.T.ravel()
    )


def softmax(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def linear_margins(
    weights: np.ndarray, intercepts: np.ndarray, values: np.ndarray
) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return np.nan_to_num(
            weights @ values + intercepts[:, None], copy=False, nan=sys.float_info.max
        )


def log_loss_sums(
    coefficients: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return a linear model's weighted log loss, gradient and Hessian as one flat array."""
    margins = coefficients @ values
    margins -= margins.max(axis=0)
    exp_margins = np.exp(margins)
    probabilities = exp_margins / exp_margins.sum(axis=0)
    one_hot = labels == np.arange(len(margins))[:, None]
    loss = weights @ (np.log(exp_margins.sum(axis=0)) - (one_hot * margins).sum(axis=0))
    gradient = (weights * (probabilities - one_hot)) @ values.T
    hessian = np.zeros(2 * coefficients.shape)
    scaled = np.empty_like(values)
    for i, j in combinations(range(len(margins)), 2):
        np.multiply(
            values, np.sqrt(weights * probabilities[i] * probabilities[j]), out=scaled
        )
        gram = scaled @ scaled.T
        hessian[[i, j], :, [i, j]] += gram
        hessian[[i, j], :, [j, i]] -= gram
    return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])


def tree_margins(
    edges: Sequence[Sequence[float]], trees: Sequence[Tree], values: np.ndarray
) -> np.ndarray:
    return add_tree_margins(np.zeros(1), to_bins(values, edges), trees)


def to_bins(values: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(bounds, feature)
            for bounds, feature in zip(edges, values, strict=True)
        ],
        np.uint8,
    )


def traverse_tree(bins: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the index of the node each row reaches after the last level of ``splits``."""
    row_indices = np.arange(bins.shape[1])
    depth = len(splits).bit_length()
    offsets = splits[:, 0].astype(np.intp) * len(row_indices)
    thresholds = splits[:, 1].astype(np.uint8)
    nodes = np.zeros(len(row_indices), np.uint8)
    for level in range(min(depth, _COMPARED_LEVELS)):
        goes_right = np.zeros(len(row_indices), bool)
        for node in range(2**level - 1, 2 ** (level + 1) - 1):
            goes_right |= (nodes == node) & (bins[splits[node, 0]] > thresholds[node])
        nodes += nodes + 1 + goes_right
    nodes = nodes.astype(np.intp)
    for _ in range(_COMPARED_LEVELS, depth):
        nodes += (
            nodes
            + 1
            + (bins.take(offsets.take(nodes) + row_indices) > thresholds.take(nodes))
        )
    return nodes


def add_tree_margins(
    margins: np.ndarray, bins: np.ndarray, trees: Iterable[Tree]
) -> np.ndarray:
    for splits, leaves in trees:
        margins = margins + leaves.take(
            traverse_tree(bins, splits) - len(splits), axis=1
        )
    return margins
