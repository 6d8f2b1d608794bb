"""Cover trees over a block of vectors, and dual-tree maximum inner product search between two such trees."""

import numpy as np

from tripflow.llm.arrays import ranges

_BASE = 1.3
_LEAVES_PER_STEP = 512
_ROUNDING_TOLERANCE = 1e-9
NO_ID = np.iinfo(np.int64).max


class CoverTree:
    """A tree in which each node is centred on one of its points and covers all of them within its radius.

    A node's children are more than radius / 1.3 apart and cover its points within that distance; the first child shares
    the node's centre. Nodes with at most `leaf_size` points, or only identical points, are leaves. Points are reordered
    so that a node's points span `first[node]` up to `first[node] + size[node]`, and its children have consecutive
    indices. Distances are computed in float64, but `points` keeps its dtype.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        children = []
        for start, size in spans:
            point_indices = order[start : start + size]
            node_points = points[point_indices].astype(float)
            distances = np.linalg.norm(node_points - node_points[0], axis=1)
            radii.append(distances.max())
            if size <= leaf_size or radii[-1] == 0:
                children.append((0, 0))
                continue
            nearest, centres = build_epsilon_net(node_points, radii[-1] / _BASE, size)
            point_indices[:] = point_indices[
                np.lexsort((~np.isin(np.arange(size), centres), nearest))
            ]
            sizes = np.bincount(nearest)
            children.append((len(spans), len(sizes)))
            spans.extend(
                zip((start + np.cumsum(sizes) - sizes).tolist(), sizes.tolist())
            )
        self.ids = ids[order]
        self.points = points[order]
        self.radius = np.array(radii)
        (self.first, self.size), (self.first_child, self.n_children) = (
            np.array(spans).T,
            np.array(children).T,
        )
        self.centre = self.points[self.first].astype(float)


def build_epsilon_net(
    points: np.ndarray, epsilon: float, max_centres: int
) -> tuple[np.ndarray, list[int]]:
    """Select centres by farthest-first traversal until all points are within `epsilon` of one, up to `max_centres`.

    Return each point's nearest centre and the point indices of the centres.
    """
    nearest = np.zeros(len(points), np.int64)
    centres = [0]
    distances = np.linalg.norm(points - points[0], axis=1)
    while (
        distances[farthest := distances.argmax()] > epsilon
        and len(centres) < max_centres
    ):
        offsets = points - points[farthest]
        new_distances = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
        nearest[new_distances < distances] = len(centres)
        distances = np.minimum(distances, new_distances)
        centres.append(farthest)
    return nearest, centres


def score_upper_bounds(
    queries: np.ndarray, query_radii: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the inner product between the points of each query ball and each data ball."""
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(centres, axis=1)
    max_norm_products = np.outer(query_norms + query_radii, norms + radii)
    return (
        queries @ centres.T
        + max_norm_products * (1 + _ROUNDING_TOLERANCE)
        - np.outer(query_norms, norms)
    )


class DualTreeSearch:
    """Find the top-k data points by inner product for every point in the query tree (Curtin and Ram, 2014).

    For two nodes with centres q, d and radii r, scores are bounded by  dot(q, d) + |q| r_d + |d| r_q + r_q r_d.  The
    pair is pruned only if the bound is strictly below the queries' lowest kth score, since an equal score could still
    win a tie. Integer vectors are scored exactly: in float64 if it can represent every sum, otherwise as Python ints.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int, exclude_self: bool):
        self._queries = queries
        self._data = data
        self._k = k
        self._skip_own_id = exclude_self
        max_abs_score = np.prod(
            [
                np.linalg.norm(tree.centre[0]) + tree.radius[0]
                for tree in (queries, data)
            ]
        )
        self._number = (
            object
            if data.points.dtype.kind == "i" and max_abs_score >= 2**52
            else float
        )
        self.scores = np.full((len(queries.ids), k), -np.inf, self._number)
        self.ids = np.full((len(queries.ids), k), NO_ID)
        self.pairs_scored = 0
        stack = [(0, np.array([0]))]
        while stack:
            stack += self._visit(*stack.pop())

    def _visit(self, node: int, candidates: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Expand data nodes with a larger radius than the query node, then pass the unpruned ones to its children.

        At a query leaf, descend to the data leaves and score them instead.
        """
        queries, data = self._queries, self._data
        rows = slice(queries.first[node], queries.first[node] + queries.size[node])
        batch_size = 1
        while len(candidates):
            bounds = self._bounds(node, candidates)
            unpruned = np.argsort(-bounds)[
                : np.count_nonzero(bounds >= self.scores[rows, -1].min())
            ]
            candidates = candidates[unpruned]
            is_internal = data.n_children[candidates] > 0
            if queries.n_children[node]:
                should_expand = is_internal & (
                    data.radius[candidates] > queries.radius[node]
                )
                if not should_expand.any():
                    first_child = queries.first_child[node]
                    return [
                        (child, candidates)
                        for child in range(
                            first_child, first_child + queries.n_children[node]
                        )
                    ]
                pending = candidates[~should_expand]
            else:
                should_expand = is_internal & (np.arange(len(candidates)) < batch_size)
                leaves = candidates[:batch_size][~is_internal[:batch_size]]
                self._score(rows, ranges(data.first[leaves], data.size[leaves]))
                pending = candidates[batch_size:]
                batch_size = min(4 * batch_size, _LEAVES_PER_STEP)
            parents = candidates[should_expand]
            candidates = np.concatenate(
                [pending, ranges(data.first_child[parents], data.n_children[parents])]
            )
        return []

    def _bounds(self, node: int, candidates: np.ndarray) -> np.ndarray:
        queries, data = self._queries, self._data
        balls = (
            queries.centre[[node]],
            queries.radius[[node]],
            data.centre[candidates],
            data.radius[candidates],
        )
        return score_upper_bounds(*balls)[0]

    def _score(self, rows: slice, point_indices: np.ndarray) -> None:
        if not len(point_indices):
            return
        ids = self._data.ids[point_indices]
        points = self._data.points[point_indices].T.astype(self._number)
        k = self._k
        for start in range(rows.start, rows.stop, 64):
            batch = slice(start, min(start + 64, rows.stop))
            scores = self._queries.points[batch].astype(self._number) @ points
            self.pairs_scored += scores.size
            if self._skip_own_id:
                scores[self._queries.ids[batch, None] == ids] = -np.inf
            scores = np.hstack([self.scores[batch], scores])
            row, col = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
            candidate_ids = np.where(
                col < k,
                self.ids[batch][row, np.minimum(col, k - 1)],
                ids[np.maximum(col - k, 0)],
            )
            order = np.lexsort(
                (
                    candidate_ids,
                    -np.unique(scores[row, col], return_inverse=True)[1],
                    row,
                )
            )
            top_k = order[
                np.searchsorted(row, np.arange(len(scores)))[:, None] + np.arange(k)
            ]
            self.scores[batch], self.ids[batch] = (
                scores[row, col][top_k],
                candidate_ids[top_k],
            )
