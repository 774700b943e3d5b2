"""A per-shard vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search.

Uses the Euclidean distance between L2-normalized vectors, which ranks pairs the same way as cosine similarity but
also satisfies the triangle inequality.
"""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64

# Tolerances that keep floating-point error from pruning a true neighbour or breaking a tie.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6

# Neighbour ids and cosine similarities, one row per query.
Neighbours = tuple[np.ndarray, np.ndarray]


class Points(NamedTuple):
    """Finite, nonzero vectors with their ids and L2 norms."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Points":
        """Scale each vector by a power of two, preserving cosines exactly while avoiding overflow and underflow."""
        vectors = vectors.astype(np.float64)
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        return cls(ids, vectors, np.sqrt(np.square(vectors).sum(axis=1)))

    def at(self, indices: np.ndarray | slice) -> "Points":
        """Return the points at ``indices``."""
        return Points(self.ids[indices], self.vectors[indices], self.norms[indices])

    def cosines(self, other: "Points") -> np.ndarray:
        """Return the cosine similarity matrix, with these points as rows and ``other`` as columns."""
        return self.vectors @ other.vectors.T / np.outer(self.norms, other.norms)


class VantageTree(NamedTuple):
    """An array-backed vantage-point tree.

    Node n splits its slice of ``order`` into children 2n + 1 and 2n + 2 at the median distance from its vantage point.
    """

    order: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, points: Points) -> "VantageTree":
        """Build the tree, choosing as each node's vantage point the member farthest from its parent's."""
        n = len(points.ids)
        n_nodes = 1 << ((n - 1) // LEAF_SIZE).bit_length()
        tree = cls(np.arange(n), np.zeros(n_nodes, np.int64), np.zeros(n_nodes))

        def split_node(node: int, start: int, end: int) -> None:
            if end - start > LEAF_SIZE:
                members = tree.order[start:end]
                middle = (start + end) // 2
                distances = _cosine_to_euclidean(
                    points.at(members).cosines(points.at(members[-1:]))[:, 0]
                )
                sort_order = np.argsort(distances, kind="stable")
                tree.vantages[node], tree.radii[node] = (
                    members[-1],
                    distances[sort_order[middle - start]],
                )
                tree.order[start:end] = members[sort_order]
                split_node(2 * node + 1, start, middle)
                split_node(2 * node + 2, middle, end)

        split_node(0, 0, n)
        return tree

    def search(
        self, points: Points, queries: Points, k: int, relaxation: float
    ) -> Neighbours:
        """Return the ids and cosines of the ``k`` nearest neighbours found per query; unfilled slots score ``-inf``.

        A subtree is pruned if its triangle-inequality lower bound, times ``relaxation``, exceeds the distance to the
        current k-th nearest neighbour. A first pass scans each query's own leaf to initialize that distance.
        """
        n_queries = len(queries.ids)
        best_ids = np.zeros((n_queries, k), np.int64)
        best_scores = np.full((n_queries, k), -np.inf)
        initial_leaf = np.full(n_queries, -1)

        def scan_leaf(leaf: Points, query_idx: np.ndarray) -> None:
            batch = queries.at(query_idx)
            approx_scores = np.where(
                batch.ids[:, None] == leaf.ids, np.nan, batch.cosines(leaf)
            )
            rows, columns = np.nonzero(
                approx_scores >= best_scores[query_idx, -1:] - _COSINE_SLACK
            )
            # Matrix multiplication may round identical vectors differently, so rescore each candidate pair.
            dot_products = (batch.vectors[rows] * leaf.vectors[columns]).sum(axis=1)
            updated, slots = np.unique(query_idx[rows], return_inverse=True)
            scores = np.full((len(updated), len(leaf.ids)), -np.inf)
            scores[slots, columns] = dot_products / (
                batch.norms[rows] * leaf.norms[columns]
            )
            candidates = np.broadcast_to(leaf.ids, scores.shape), scores
            best_ids[updated], best_scores[updated] = merge_neighbours(
                (best_ids[updated], best_scores[updated]), candidates
            )

        def visit(
            node: int,
            start: int,
            end: int,
            query_idx: np.ndarray,
            bounds: np.ndarray,
            greedy: bool,
        ) -> None:
            search_radius = (
                0
                if greedy
                else _cosine_to_euclidean(best_scores[query_idx, -1]) + _DISTANCE_SLACK
            )
            is_active = (bounds * relaxation <= search_radius) & (
                initial_leaf[query_idx] != node
            )
            if greedy:
                is_active &= initial_leaf[query_idx] < 0
            query_idx = query_idx[is_active]
            bounds = bounds[is_active]
            middle = (start + end) // 2
            if len(query_idx) and end - start <= LEAF_SIZE:
                scan_leaf(points.at(self.order[start:end]), query_idx)
                if greedy:
                    initial_leaf[query_idx] = node
            elif len(query_idx):
                vantage = points.at(self.vantages[node : node + 1])
                margin = (
                    _cosine_to_euclidean(queries.at(query_idx).cosines(vantage)[:, 0])
                    - self.radii[node]
                )
                visit(
                    2 * node + 1,
                    start,
                    middle,
                    query_idx,
                    np.maximum(bounds, margin),
                    greedy,
                )
                visit(
                    2 * node + 2,
                    middle,
                    end,
                    query_idx,
                    np.maximum(bounds, -margin),
                    greedy,
                )

        for first_pass in (True, False):
            visit(
                0,
                0,
                len(self.order),
                np.arange(n_queries),
                np.zeros(n_queries),
                first_pass,
            )
        return best_ids, best_scores


def merge_neighbours(current: Neighbours, candidates: Neighbours) -> Neighbours:
    """Merge ``candidates`` into each query's ``current`` top k neighbours, breaking ties by smaller id."""
    ids, scores = map(np.hstack, zip(current, candidates))
    top_k = np.lexsort((ids, -scores))[:, : current[0].shape[1]]
    return np.take_along_axis(ids, top_k, 1), np.take_along_axis(scores, top_k, 1)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
