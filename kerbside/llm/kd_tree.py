"""Balanced kd-trees with best-first traversal of their leaves.

All trees use binary heap indexing: the root is node 1, and node ``i`` has children ``2i`` and
``2i + 1``.
"""

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np


def compute_tree_order(points: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return the point indices in tree order. Each node splits at the median of its widest axis."""
    return _split_at_medians(points, _height(len(points), leaf_size))[0]


class SplitPlanes:
    """The split planes of a kd-tree built on a sample, used to assign any point to a leaf."""

    def __init__(self, sample: np.ndarray, max_height: int) -> None:
        self._height = min(max_height, _height(len(sample), 1))
        _, self._axes, self._cuts = _split_at_medians(sample, self._height)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        for _ in range(self._height):
            node = 2 * node + (points[rows, self._axes[node]] >= self._cuts[node])
        return node - (1 << self._height)


class BoundingBoxTree:
    """A tree built from its leaves' bounding boxes. The number of leaves must be a power of two."""

    def __init__(self, lower_bounds: np.ndarray, upper_bounds: np.ndarray) -> None:
        self._first_leaf = len(lower_bounds)
        self._lows = _compute_node_corners(np.minimum, lower_bounds)
        self._highs = _compute_node_corners(np.maximum, upper_bounds)

    def nearest_first(self, point: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield (squared distance, leaf index) pairs, nearest leaf first.

        The distance is a lower bound for all points in this leaf and in later ones.
        """
        heap = [(0.0, 1)]
        while heap:
            distance, node = heappop(heap)
            if node >= self._first_leaf:
                yield distance, node - self._first_leaf
                continue
            children = slice(2 * node, 2 * node + 2)
            deltas = (
                np.minimum(
                    np.maximum(point, self._lows[children]), self._highs[children]
                )
                - point
            )
            for child, distance in enumerate(
                np.vecdot(deltas, deltas).tolist(), 2 * node
            ):
                heappush(heap, (distance, child))


class KdTree:
    """A kd-tree over points already sorted by ``compute_tree_order``."""

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self._leaves = _compute_node_offsets(
            len(points), _height(len(points), leaf_size)
        ).tolist()
        lower_bounds, upper_bounds = (
            ufunc.reduceat(points, self._leaves[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        self._boxes = BoundingBoxTree(lower_bounds, upper_bounds)

    def nearest_first(self, point: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Yield (squared distance, row slice) pairs, nearest leaf first.

        The distance is a lower bound for all points in this leaf and in later ones.
        """
        for distance, leaf in self._boxes.nearest_first(point):
            yield distance, slice(*self._leaves[leaf : leaf + 2])


def _split_at_medians(
    points: np.ndarray, height: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the point order and each internal node's split axis and split value.

    The split value is the minimum of the node's upper half along the split axis.
    """
    order = np.arange(len(points))
    axes = np.zeros(1 << height, np.int64)
    split_values = np.zeros(1 << height)
    for level in range(height):
        child_offsets = _compute_node_offsets(len(points), level + 1)
        spans = zip(pairwise(child_offsets[::2]), child_offsets[1::2], strict=True)
        for node, ((start, end), mid) in enumerate(spans, 1 << level):
            node_points = points[order[start:end]]
            axis = np.ptp(node_points, axis=0).argmax()
            order[start:end] = order[start:end][
                np.argpartition(node_points[:, axis], mid - start)
            ]
            axes[node], split_values[node] = axis, points[order[mid], axis]
    return order, axes, split_values


def _compute_node_corners(reduce_fn: np.ufunc, leaf_corners: np.ndarray) -> np.ndarray:
    levels = [leaf_corners]
    while len(levels[0]) > 1:
        levels.insert(0, reduce_fn(levels[0][::2], levels[0][1::2]))
    return np.concatenate([levels[0], *levels])


def _height(n_points: int, leaf_size: int) -> int:
    """Return the maximum height at which every leaf has at least ``leaf_size`` points, or 0."""
    return max((n_points // leaf_size).bit_length() - 1, 0)


def _compute_node_offsets(n_points: int, level: int) -> np.ndarray:
    return np.arange((1 << level) + 1) * n_points >> level
