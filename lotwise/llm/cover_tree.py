"""Cover trees and exact dual-tree maximum inner product search (Curtin and Ram, 2014).

Each node has a centre point and a radius that covers all its descendants. Its children form a net of those points at
the next smaller scale. For nodes with centres q and r and radii a and b, every inner product between their points lies
within a |r| + b |q| + a b of <q, r>. A node pair is pruned if its upper bound is below the queries' lowest k-th score.
"""

from dataclasses import dataclass

import numpy as np

from lotwise.llm.batches import split_by_size, positions_in_runs

NO_SCORE = np.iinfo(np.int64).min

# Ratio between the radii of consecutive levels.
_BASE = 1.3
_QUERIES_PER_PRODUCT = 256
_ROWS_PER_PRODUCT = 4096
# Relative tolerance added to the floating-point bounds so that rounding error never prunes a tie.
_ROUNDING = 1e-9
_MAX_EXACT_DOUBLE = 2.0**53


@dataclass(frozen=True)
class CoverTree:
    """A cover tree over `points`, which are the input rows permuted by `order`. Node 0 is the root.

    Node n covers `sizes[n]` points starting at `starts[n]` and has `child_counts[n]` children starting at
    `first_child[n]`.
    """

    points: np.ndarray
    order: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    first_child: np.ndarray
    child_counts: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int = 256) -> "CoverTree":
        """Build the tree breadth-first until each leaf has at most `leaf_size` points or only identical points."""
        coordinates = points.astype(np.float64)
        order = np.arange(len(points))
        spans, nodes = [(0, len(points))], []
        for start, size in spans:
            members = order[start : start + size]
            centred_points = coordinates[members] - coordinates[members[0]]
            centre = members[0]
            radius = np.linalg.norm(centred_points, axis=1).max()
            child_sizes = []
            if size > leaf_size and radius > 0:
                point_order, child_sizes = _partition_points(
                    centred_points, radius / _BASE, leaf_size
                )
                members[:] = members[point_order]
            nodes.append((centre, radius, start, size, len(spans), len(child_sizes)))
            spans.extend(zip(start + np.cumsum([0, *child_sizes]), child_sizes))
        centres, *node_fields = map(np.array, zip(*nodes))
        return cls(points[order], order, coordinates[centres], *node_fields)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes."""
        return np.repeat(
            self.first_child[nodes], self.child_counts[nodes]
        ) + positions_in_runs(self.child_counts[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points covered by the given nodes."""
        return np.repeat(self.starts[nodes], self.sizes[nodes]) + positions_in_runs(
            self.sizes[nodes]
        )


def _partition_points(
    points: np.ndarray, scale: float, leaf_size: int
) -> tuple[np.ndarray, list[int]]:
    """Pick centres by farthest-first traversal from the first point until every point is within `scale` of a centre.

    Return the point indices grouped by nearest centre, with each centre first, and the size of each child. Very small
    children are merged into shared leaves, since checking their bounds would cost more than scoring them.
    """
    squared_norms = (points**2).sum(axis=1)
    squared_distances = squared_norms.copy()
    assignments = np.zeros(len(points), np.int64)
    while squared_distances[farthest := squared_distances.argmax()] > scale**2:
        new_squared_distances = (
            squared_norms - 2 * (points @ points[farthest]) + squared_norms[farthest]
        )
        assignments[new_squared_distances < squared_distances] = farthest
        np.minimum(squared_distances, new_squared_distances, out=squared_distances)
    sizes = np.bincount(assignments)
    point_order = np.lexsort((squared_distances, assignments, -sizes[assignments]))
    sizes = -np.sort(-sizes[sizes > 0])
    large = sizes[sizes > leaf_size // 16]
    small = sizes[sizes <= leaf_size // 16]
    return point_order, [
        *large,
        *(small[group].sum() for group in split_by_size(small, leaf_size // 2)),
    ]


def inner_product_bounds(
    centre: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product between points in one ball and points in each other ball."""
    norm = np.linalg.norm(centre)
    norms = np.sqrt(np.einsum("ij,ij->i", centres, centres))
    margin = (
        radius * norms
        + radii * norm
        + radius * radii
        + _ROUNDING * (norm + radius) * (norms + radii)
    )
    centre_products = centres @ centre
    return centre_products - margin, centre_products + margin


def kth_score_lower_bound(
    lower_bounds: np.ndarray, sizes: np.ndarray, rows_needed: int
) -> float:
    """Return a score that `rows_needed` rows are guaranteed to reach, given the nodes' `lower_bounds` and `sizes`."""
    descending_order = np.argsort(-lower_bounds)
    cutoff = np.searchsorted(np.cumsum(sizes[descending_order]), rows_needed)
    return (
        lower_bounds[descending_order[cutoff]]
        if cutoff < len(lower_bounds)
        else -np.inf
    )


class DualTreeSearch:
    """Finds the top `k` data rows per query by descending score, then ascending id, excluding the query's own id.

    `scores` and `ids` have one row for each of `queries.points`, with missing scores padded with `NO_SCORE`.
    `products` counts the inner products computed.
    """

    def __init__(
        self,
        queries: CoverTree,
        query_ids: np.ndarray,
        data: CoverTree,
        data_ids: np.ndarray,
        k: int,
    ):
        self._queries = queries
        self._query_ids = query_ids[queries.order]
        self._data = data
        self._data_ids = data_ids[data.order]
        self._k = k
        # This many rows guarantees k candidates after excluding those with the query's own id.
        self._rows_needed = k + np.unique(data_ids, return_counts=True)[1].max()
        score_bound = np.prod(
            [
                np.linalg.norm(tree.centres[0]) + tree.radii[0]
                for tree in (queries, data)
            ]
        )
        self._rows = data.points.astype(
            np.float64 if score_bound < _MAX_EXACT_DOUBLE else np.int64
        )
        self.scores = np.full((len(query_ids), k), NO_SCORE)
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.products = 0
        self._descend(0, np.zeros(1, np.int64))

    def _descend(self, query_node: int, frontier: np.ndarray) -> None:
        """Search the data nodes in `frontier` for the queries under `query_node`, expanding the larger radius first."""
        data = self._data
        is_leaf = not self._queries.child_counts[query_node]
        while True:
            lower, upper = self._bounds(query_node, frontier)
            frontier = frontier[
                upper
                >= kth_score_lower_bound(lower, data.sizes[frontier], self._rows_needed)
            ]
            expand = (data.child_counts[frontier] > 0) & (
                is_leaf | (data.radii[frontier] >= self._queries.radii[query_node])
            )
            if not expand.any():
                break
            frontier = np.concatenate(
                [frontier[~expand], data.children(frontier[expand])]
            )
        if is_leaf:
            self._score_leaves(query_node, frontier)
        for child in self._queries.children(np.array([query_node])):
            self._descend(child, frontier)

    def _bounds(
        self, query_node: int, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        centre = self._queries.centres[query_node]
        radius = self._queries.radii[query_node]
        return inner_product_bounds(
            centre, radius, self._data.centres[data_nodes], self._data.radii[data_nodes]
        )

    def _score_leaves(self, query_node: int, leaves: np.ndarray) -> None:
        """Score leaves by descending upper bound, stopping once none can reach the queries' lowest k-th score."""
        upper_bounds = self._bounds(query_node, leaves)[1]
        leaves = leaves[np.argsort(-upper_bounds)]
        upper_bounds = -np.sort(-upper_bounds)
        members = self._queries.members(np.array([query_node]))
        for queries in np.array_split(
            members, -(-len(members) // _QUERIES_PER_PRODUCT)
        ):
            for batch in split_by_size(self._data.sizes[leaves], _ROWS_PER_PRODUCT):
                candidate_leaves = leaves[batch][
                    upper_bounds[batch] >= self.scores[queries, -1].min()
                ]
                if not len(candidate_leaves):
                    break
                rows = self._data.members(candidate_leaves)
                for chunk in np.array_split(rows, -(-len(rows) // _ROWS_PER_PRODUCT)):
                    self._score(queries, chunk)

    def _score(self, queries: np.ndarray, rows: np.ndarray) -> None:
        k, ids = self._k, self._data_ids[rows]
        scores = (
            self._queries.points[queries].astype(self._rows.dtype) @ self._rows[rows].T
        ).astype(np.int64)
        scores[self._query_ids[queries, None] == ids] = NO_SCORE
        self.products += scores.size
        thresholds = self.scores[queries, -1]
        if len(rows) > k and thresholds.min() == NO_SCORE:
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        query_indices, columns = np.nonzero(scores >= thresholds[:, None])
        merged_scores = np.concatenate(
            [self.scores[queries].ravel(), scores[query_indices, columns]]
        )
        merged_ids = np.concatenate([self.ids[queries].ravel(), ids[columns]])
        query_indices = np.concatenate(
            [np.repeat(np.arange(len(queries)), k), query_indices]
        )
        top_k = np.lexsort((merged_ids, ~merged_scores, query_indices))[
            positions_in_runs(np.bincount(query_indices)) < k
        ]
        self.scores[queries], self.ids[queries] = merged_scores[top_k].reshape(
            -1, k
        ), merged_ids[top_k].reshape(-1, k)
