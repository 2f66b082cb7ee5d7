"""Vectorised k-d tree nearest-neighbour search, run by each task on its own size-bounded partition.

Points are arrays of shape (dimensions, count). Trees are complete and use a binary heap layout: node 1 is the
root and the children of n are 2n and 2n + 1. Distances are squared so that ties compare exactly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LEAF_SIZE = 16
_PAIRS_PER_STEP = 4096


def to_points(table: pa.Table | pa.RecordBatch, axes: Sequence[str]) -> np.ndarray:
    """Convert the `axes` columns, which must not contain nulls, to an array of points."""
    return np.array([table[axis].to_numpy() for axis in axes], dtype=float)


@dataclass(frozen=True)
class KdSplits:
    """Axis-aligned splits that partition space into `2 ** depth` leaves."""

    depth: int
    axis: np.ndarray
    position: np.ndarray

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        count = points.shape[1]
        flat_coords = points.ravel()
        point_idx = np.arange(count)
        node = np.ones(count, dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                flat_coords[self.axis[node] * count + point_idx] >= self.position[node]
            )
        return node - (1 << self.depth)


def split_at_medians(points: np.ndarray, depth: int) -> tuple[KdSplits, np.ndarray]:
    """Build `depth` levels of median splits on each node's widest axis. Return the splits and point order by leaf.

    The number of points must be a multiple of the number of leaves; NaN points are padding and sort last.
    """
    axis = np.zeros(1 << depth, dtype=np.int64)
    position = np.zeros(1 << depth)
    order = np.arange(points.shape[1])
    for level in range(depth):
        nodes = np.arange(1 << level)
        order = order.reshape(len(nodes), -1)
        node_points = points.take(order, axis=1)
        mid = order.shape[1] // 2
        split_axis = np.argmax(
            np.fmax.reduce(node_points, axis=2) - np.fmin.reduce(node_points, axis=2),
            axis=0,
        )
        order = np.take_along_axis(
            order, np.argpartition(node_points[split_axis, nodes], mid, axis=1), axis=1
        )
        axis[len(nodes) + nodes], position[len(nodes) + nodes] = (
            split_axis,
            points[split_axis, order[:, mid]],
        )
    return KdSplits(depth, axis, position), order.ravel()


class BoundingBoxes:
    """Bounding boxes and point counts for a tree's leaves and internal nodes. Empty boxes are NaN."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: np.ndarray):
        self.leaves = len(count)
        self.low = _roll_up(low, np.fmin)
        self.high = _roll_up(high, np.fmax)
        self.count = _roll_up(count, np.add)

    def within(
        self, points: np.ndarray, bound: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, leaf) index pairs for every leaf that may contain one of a query's `k` nearest neighbours.

        `bound` is an upper bound on the k-th distance and may be infinite. All pairs for a query are in one batch.
        """
        bound = bound.copy()
        stack = [(np.arange(len(bound)), np.ones(len(bound), dtype=np.int64))]
        while stack:
            query, node = stack.pop()
            if len(query) == 0:
                continue
            span = query[-1] - query[0] + 1
            if len(query) > _PAIRS_PER_STEP and span > 1:
                mid = np.searchsorted(query, query[0] + span // 2)
                stack += [(query[mid:], node[mid:]), (query[:mid], node[:mid])]
            elif node[0] >= self.leaves:
                yield query, node - self.leaves
            else:
                if len(query) > 4 * span:
                    self._tighten(points, bound, k, query, node)
                query, node = np.repeat(query, 2), np.repeat(2 * node, 2)
                node[1::2] += 1
                sq_dist = sum(
                    np.maximum(np.maximum(a, b), 0) ** 2
                    for a, b in self._overshoots(points, query, node)
                )
                in_range = np.flatnonzero(sq_dist <= bound[query])
                stack.append((query[in_range], node[in_range]))

    def _tighten(
        self,
        points: np.ndarray,
        bound: np.ndarray,
        k: int,
        query: np.ndarray,
        node: np.ndarray,
    ) -> None:
        """Tighten `bound` in place: the farthest corner of a box with at least `k` points bounds the k-th distance."""
        has_k_points = self.count[node] >= k
        query, node = query[has_k_points], node[has_k_points]
        np.minimum.at(
            bound,
            query,
            sum(
                np.minimum(a, b) ** 2 for a, b in self._overshoots(points, query, node)
            ),
        )

    def _overshoots(
        self, points: np.ndarray, query: np.ndarray, node: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each query's per-axis signed distances to its box's lower and upper bounds; positive is outside."""
        for coords, low, high in zip(points, self.low, self.high):
            coord = coords[query]
            yield low[node] - coord, coord - high[node]


def _roll_up(leaf_values: np.ndarray, merge: np.ufunc) -> np.ndarray:
    levels = [leaf_values]
    while levels[0].shape[-1] > 1:
        levels.insert(0, merge(levels[0][..., ::2], levels[0][..., 1::2]))
    return np.concatenate([levels[0], *levels], axis=-1)


class PointIndex:
    """A k-d tree for nearest-neighbour queries on a fixed set of points. Ties go to the lower index."""

    def __init__(self, points: np.ndarray):
        self.size = points.shape[1]
        depth = (max(self.size - 1, 0) // _LEAF_SIZE).bit_length()
        padded = np.pad(
            points, [(0, 0), (0, -self.size % (1 << depth))], constant_values=np.nan
        )
        self.cuts, order = split_at_medians(padded, depth)
        self.order = order.reshape(1 << depth, -1)
        self.by_leaf = padded.take(self.order, axis=1)
        low, high = (
            ufunc.reduce(self.by_leaf, axis=2, initial=np.nan)
            for ufunc in (np.fmin, np.fmax)
        )
        self.boxes = BoundingBoxes(low, high, (self.order < self.size).sum(axis=1))

    def nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and squared distances of each point's `k` nearest neighbours, or all if there are fewer."""
        points, k = np.ascontiguousarray(points), min(k, self.size)
        indices = np.empty((points.shape[1], k), dtype=np.int64)
        distances = np.empty((points.shape[1], k))
        if k == 0:
            return indices, distances
        bound = self._first_bound(points, k)
        for query, leaf in self.boxes.within(points, bound, k):
            sq_dist = sum(
                (indexed[leaf] - coords[query, None]) ** 2
                for indexed, coords in zip(self.by_leaf, points)
            )
            pair, slot = np.divmod(
                np.flatnonzero(sq_dist <= bound[query, None]), sq_dist.shape[1]
            )
            query, sq_dist, neighbor = (
                query[pair],
                sq_dist[pair, slot],
                self.order[leaf[pair], slot],
            )
            # Sorting on one composite integer key is several times faster than a three-key lexicographic sort.
            sort_keys = (
                query - query[0],
                np.unique(sq_dist, return_inverse=True)[1],
                neighbor,
            )
            sort_order = np.argsort(
                np.ravel_multi_index(sort_keys, [key.max() + 1 for key in sort_keys])
            )
            starts = np.flatnonzero(np.diff(query, prepend=-1))
            top_k = sort_order[starts[:, None] + np.arange(k)]
            indices[query[starts]], distances[query[starts]] = (
                neighbor[top_k],
                sq_dist[top_k],
            )
        return indices, distances

    def _first_bound(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return an initial bound for each query: the k-th distance among the points stored in and around its leaf."""
        leaf_size = self.order.shape[1]
        window_size = min(self.size, leaf_size + 2 * k)
        offsets = np.clip(
            self.cuts.leaf_of(points) * leaf_size - k, 0, self.size - window_size
        )
        windows = [
            np.lib.stride_tricks.sliding_window_view(indexed.ravel(), window_size)
            for indexed in self.by_leaf
        ]
        bound = np.empty(len(offsets))
        for start in range(0, len(offsets), _PAIRS_PER_STEP):
            batch = slice(start, start + _PAIRS_PER_STEP)
            sq_dist = sum(
                (view[offsets[batch]] - coords[batch, None]) ** 2
                for view, coords in zip(windows, points)
            )
            bound[batch] = np.partition(sq_dist, k - 1, axis=1)[:, k - 1]
        return bound
