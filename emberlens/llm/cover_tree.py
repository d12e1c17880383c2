"""Cover trees over one block of integer vectors, and dual-tree maximum inner product search.

For a query within ``a`` of the centre q and a point within ``b`` of the centre p, the inner product is at most
``q.p + a|p| + b|q| + ab`` (Curtin and Ram, 2014). A pair of nodes can be pruned when this upper bound is below the
lowest k-th best score in the query node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from emberlens.llm.ragged import lengths_to_offsets, concat_ranges

NO_SCORE = np.iinfo(np.int64).min

# The covering radius shrinks by this factor per level. In high dimensions, halving it would leave no internal nodes.
_BASE = 1.3
# Bounds are computed in floating point. This relative tolerance keeps them valid for the exact integer scores.
_TOLERANCE = 1e-9


class CoverTree:
    """Array-backed cover tree rooted at node 0.

    Each node is centred on one of its points, and all of its points lie within its radius. Child centres are more
    than radius / base apart and cover the parent's points at that distance. The first child shares the parent's
    centre. ``ids`` and ``vectors`` are reordered so that the points of each node are contiguous.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        points = vectors.astype(np.float64)
        order = np.arange(len(ids))
        nodes = [(0, 0, len(ids))]
        radii = []
        child_counts = []
        while len(radii) < len(nodes):
            centre, start, size = nodes[len(radii)]
            members = order[start : start + size].copy()
            offsets = points[members] - points[centre]
            sq_dists = np.einsum("ij,ij->i", offsets, offsets)
            radii.append(np.sqrt(sq_dists.max()))
            children = []
            if size > leaf_size and radii[-1] > 0:
                new_centres, nearest = _select_farthest_centres(
                    offsets, sq_dists, radii[-1] / _BASE
                )
                order[start : start + size] = members[
                    np.argsort(nearest, kind="stable")
                ]
                sizes = np.bincount(nearest)
                children = list(
                    zip(
                        [centre, *members[new_centres]],
                        start + lengths_to_offsets(sizes)[:-1],
                        sizes,
                        strict=True,
                    )
                )
            nodes += children
            child_counts.append(len(children))

        centres, self.starts, self.sizes = np.array(nodes).T
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.centres = points[centres]
        self.radii = np.array(radii)
        self.norms = np.linalg.norm(self.centres, axis=1)
        self.child_counts = np.array(child_counts)
        self._first_children = 1 + lengths_to_offsets(self.child_counts)[:-1]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self._first_children[nodes], self.child_counts[nodes])

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[nodes], self.sizes[nodes])


def _select_farthest_centres(
    offsets: np.ndarray, sq_dists: np.ndarray, radius: float
) -> tuple[list[int], np.ndarray]:
    """Run farthest-first traversal until every point is within ``radius`` of a centre. Centre 0 is the origin."""
    centres = []
    nearest = np.zeros(len(offsets), np.intp)
    min_sq_dists = sq_dists
    while min_sq_dists[farthest := min_sq_dists.argmax()] > radius**2:
        centres.append(farthest)
        new_sq_dists = sq_dists + sq_dists[farthest] - 2 * (offsets @ offsets[farthest])
        nearest[new_sq_dists < min_sq_dists] = len(centres)
        min_sq_dists = np.minimum(min_sq_dists, new_sq_dists)
    return centres, nearest


class DualTreeSearch:
    """Find the top ``k`` inner products for each query, excluding points with the query's own id.

    ``scores`` and ``ids`` are sorted by descending score, with ties broken by the smaller id. Missing results are
    padded with ``NO_SCORE``. ``scored_pairs`` counts the inner products computed after pruning.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries = queries
        self._data = data
        self._k = k
        self._fits_doubles = (queries.norms[0] + queries.radii[0]) * (
            data.norms[0] + data.radii[0]
        ) < 2**52
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.scored_pairs = 0
        stack = [(0, np.array([0]))]
        while stack:
            stack += self._visit(*stack.pop())

    def _visit(
        self, query_node: int, data_nodes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Expand data nodes with at least the radius of ``query_node``, then return its children to visit next.

        For a query leaf, descend all the way to the data leaves and score them.
        """
        queries, data = self._queries, self._data
        is_leaf = not queries.child_counts[query_node]
        while True:
            data_nodes, upper_bounds = self._prune(query_node, data_nodes)
            expand_mask = (data.child_counts[data_nodes] > 0) & (
                is_leaf | (data.radii[data_nodes] >= queries.radii[query_node])
            )
            if not expand_mask.any():
                break
            data_nodes = np.concatenate(
                [data_nodes[~expand_mask], data.children(data_nodes[expand_mask])]
            )
        if is_leaf:
            self._score_leaves(
                queries.rows(np.array([query_node])), data_nodes, upper_bounds
            )
        return (
            (child, data_nodes) for child in queries.children(np.array([query_node]))
        )

    def _prune(
        self, query_node: int, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the data nodes that may still hold a top-k result for ``query_node``, with their upper bounds.

        Centres are data points, so the (k + 1)-th highest of their worst-case scores is a lower bound on the k-th
        best score of every query in the node. The extra centre is needed because one may be the query itself.
        """
        query_radius = self._queries.radii[query_node]
        query_norm = self._queries.norms[query_node]
        data_radii = self._data.radii[data_nodes]
        data_norms = self._data.norms[data_nodes]
        centre_scores = (
            self._data.centres[data_nodes] @ self._queries.centres[query_node]
        )
        margin = query_radius * data_norms + _TOLERANCE * (
            query_norm + query_radius
        ) * (data_norms + data_radii)
        upper_bounds = centre_scores + margin + data_radii * (query_norm + query_radius)
        if len(data_nodes) <= self._k:
            return data_nodes, upper_bounds
        is_candidate = (
            upper_bounds
            >= np.partition(centre_scores - margin, -self._k - 1)[-self._k - 1]
        )
        return data_nodes[is_candidate], upper_bounds[is_candidate]

    def _score_leaves(
        self, query_rows: np.ndarray, leaves: np.ndarray, upper_bounds: np.ndarray
    ) -> None:
        """Score leaves by descending upper bound in growing batches, pruning the remainder after each batch."""
        pending = np.argsort(-upper_bounds)
        batch_size = self._k
        while len(pending):
            self._keep_best(query_rows, self._data.rows(leaves[pending[:batch_size]]))
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            pending = pending[
                upper_bounds[pending] >= self.scores[query_rows, -1].min()
            ]

    def _keep_best(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        new_scores = self._inner_products(
            self._queries.vectors[query_rows], self._data.vectors[data_rows]
        )
        new_ids = np.broadcast_to(self._data.ids[data_rows], new_scores.shape)
        new_scores[new_ids == self._queries.ids[query_rows, None]] = NO_SCORE
        self.scored_pairs += new_scores.size

        scores = np.hstack([self.scores[query_rows], new_scores])
        ids = np.hstack([self.ids[query_rows], new_ids])
        row_idx, col_idx = np.nonzero(
            scores >= np.partition(scores, -self._k, axis=1)[:, [-self._k]]
        )
        scores = scores[row_idx, col_idx]
        ids = ids[row_idx, col_idx]
        row_starts = np.searchsorted(row_idx, np.arange(len(query_rows)))
        top_k = np.lexsort((ids, ~scores, row_idx))[
            row_starts[:, None] + np.arange(self._k)
        ]
        self.scores[query_rows], self.ids[query_rows] = scores[top_k], ids[top_k]

    def _inner_products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact pairwise inner products, saturating on int64 overflow."""
        approx = left.astype(np.float64) @ right.T.astype(np.float64)
        if self._fits_doubles:
            return approx.astype(np.int64)
        return np.where(
            np.abs(approx) < 2.0**63,
            left @ right.T,
            np.where(approx > 0, ~NO_SCORE, NO_SCORE + 1),
        )
