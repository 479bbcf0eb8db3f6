"""Exact dual-tree top-k inner product search between two bounded sets of integer vectors.

Queries and data are each indexed in a cover tree: a node is a ball centred on one of its points,
and its children form an epsilon-net at the next smaller scale. The trees are traversed together,
and a node pair is pruned when its inner product upper bound is below the lowest k-th score in the
query node. Each leaf pair is scored with a single matrix multiplication.
"""

from dataclasses import dataclass, field
from math import sqrt

import numpy as np

# Inner products of vectors up to this squared norm fit in 64 bits.
MAX_SQUARED_LENGTH = 2.0**62
LEAF_POINTS = 512
# Distances concentrate in high dimensions, so keep the scale ratio between levels small.
_SCALE_FACTOR = 1.3
# An epsilon-net with more points than this is split across several tree levels.
_MAX_CHILDREN = 8
# Relative tolerance added to bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9
NO_SCORE = -np.iinfo(np.int64).max


@dataclass
class Ball:
    """A tree node covering points ``start`` to ``stop``, all within ``radius`` of ``centre``."""

    centre: np.ndarray
    start: int
    stop: int
    radius: float = 0.0
    longest: float = 0.0
    children: list["Ball"] = field(default_factory=list)


class CoverTree:
    """Vectors and ids, ordered so each node is a contiguous range and each leaf is sorted by id."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_points: int = LEAF_POINTS
    ):
        order = np.argsort(ids)
        points = vectors.astype(float)
        self.root = Ball(points[order[0]], 0, len(ids))
        stack = [self.root]
        while stack:
            node = stack.pop()
            indices = order[node.start : node.stop]
            node_points = points[indices]
            distances = _lengths(node_points - node.centre)
            node.radius, node.longest = distances.max(), _lengths(node_points).max()
            if len(indices) > leaf_points and node.radius > 0:
                centres, nearest = _build_epsilon_net(
                    node_points, node.centre, distances
                )
                indices[:] = indices[np.argsort(nearest, kind="stable")]
                stops = (node.start + np.cumsum(np.bincount(nearest))).tolist()
                node.children = list(map(Ball, centres, [node.start, *stops], stops))
                stack += node.children
        self.ids, self.points = ids[order], points[order]


class DualTreeSearch:
    """Finds the top ``k`` data points for each query, excluding the point with the query's id.

    Attributes:
        scores, ids: one row per query tree point, by descending score with ties broken by the
            smaller id. Unfilled slots have ``NO_SCORE``.
        scored_pairs: the number of inner products computed after pruning.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self._queries = queries
        self._data = data
        self._k = k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.scored_pairs = 0

        stack = [(np.inf, queries.root, data.root)]
        while stack:
            bound, query_node, data_node = stack.pop()
            if bound < self.scores[query_node.start : query_node.stop, -1].min():
                continue
            if query_node.children and (
                query_node.radius >= data_node.radius or not data_node.children
            ):
                pairs = [(child, data_node) for child in query_node.children]
            elif data_node.children:
                # Push the highest-scoring child last, so it raises the k-th scores first.
                children = sorted(
                    data_node.children, key=lambda node: node.centre @ query_node.centre
                )
                pairs = [(query_node, child) for child in children]
            else:
                self._score_leaves(query_node, data_node)
                continue
            stack += [(_inner_product_upper_bound(*pair), *pair) for pair in pairs]

    def _score_leaves(self, query_node: Ball, data_node: Ball) -> None:
        # Among duplicate vectors only the smallest ids can qualify; one may be the query's own.
        stop = (
            data_node.stop
            if data_node.radius
            else min(data_node.stop, data_node.start + self._k + 1)
        )
        rows = slice(query_node.start, query_node.stop)
        columns = slice(data_node.start, stop)
        left = self._queries.points[rows]
        right = self._data.points[columns]
        if query_node.longest * data_node.longest >= 2.0**52:
            left = left.astype(np.int64)
            right = right.astype(np.int64)
        scores = (left @ right.T).astype(np.int64)
        self.scored_pairs += scores.size

        row, column = np.nonzero(scores >= self.scores[rows, -1:])
        ids = self._data.ids[columns][column]
        not_self = ids != self._queries.ids[rows][row]
        self._keep_best(
            query_node.start + row[not_self],
            scores[row, column][not_self],
            ids[not_self],
        )

    def _keep_best(
        self, query_rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        changed = np.unique(query_rows)
        query_rows = np.append(query_rows, np.repeat(changed, self._k))
        scores = np.append(scores, self.scores[changed])
        ids = np.append(ids, self.ids[changed])
        order = np.lexsort((ids, -scores, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], changed)[:, None] + np.arange(self._k)
        ]
        self.scores[changed], self.ids[changed] = scores[top_k], ids[top_k]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _build_epsilon_net(
    points: np.ndarray, centre: np.ndarray, distances: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return farthest-first centres at the next scale and each point's nearest centre index."""
    centres = [centre]
    nearest = np.zeros(len(points), dtype=int)
    scale = distances.max() / _SCALE_FACTOR
    while distances.max() > scale and len(centres) < _MAX_CHILDREN:
        centres.append(points[distances.argmax()].copy())
        new_distances = _lengths(points - centres[-1])
        nearest[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, nearest


def _inner_product_upper_bound(first: Ball, second: Ball) -> float:
    """Return an upper bound on the inner product of any two points, one from each ball."""
    a, b = first.centre, second.centre
    margin = (
        first.radius * sqrt(b @ b)
        + second.radius * sqrt(a @ a)
        + first.radius * second.radius
    )
    min_distance = max(sqrt((a - b) @ (a - b)) - first.radius - second.radius, 0)
    squared_norms = first.longest**2 + second.longest**2
    bounds = (
        a @ b + margin,
        (squared_norms - min_distance**2) / 2,
        first.longest * second.longest,
    )
    return min(bounds) + _TOLERANCE * squared_norms
