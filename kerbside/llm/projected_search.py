"""Nearest neighbour search within one vector shard, based on Sun, Wang, Qin, Zhang and Lin (2014).

Vectors are projected onto a few Gaussian directions and the projections are indexed by a kd-tree.
The Gaussian is 2-stable, so the ratio of a pair's squared projected distance to its squared true
distance is chi-square distributed. A search visits candidates in order of projected distance and
verifies them against the original vectors. It terminates early once any vector closer than the
current k-th neighbour would have been visited with high probability.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbside.llm.batches import (
    to_binary_array,
    enumerate_runs,
    to_list_array,
    lengths_to_offsets,
)
from kerbside.llm.kd_tree import KdTree, compute_tree_order

SHARD_SCHEMA = (
    "ids array<long>, copies array<long>, low array<double>, high array<double>, "
    "vectors binary, points binary"
)


@dataclass(frozen=True)
class RandomProjection:
    """Random projection settings for an index, and the minimum leaf size of its kd-trees."""

    dimensions: int = 8
    leaf_size: int = 256
    seed: int = 0

    def apply(self, vectors: pa.ListArray) -> np.ndarray:
        """Project each vector to a point, using a separate projection matrix per vector length."""
        lengths = vectors.value_lengths().to_numpy()
        points = np.empty((len(vectors), self.dimensions))
        for length in np.unique(lengths):
            values = _to_matrix(vectors.filter(lengths == length))
            directions = np.random.default_rng(self.seed).standard_normal(
                (self.dimensions, length)
            )
            # Unlike a matrix product, this rounds equal vectors identically at any row position.
            points[lengths == length] = np.transpose(
                [(values * d).sum(axis=1) for d in directions]
            )
        return points


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + n for n in range(int(value) + 100))
        half = value / 2
        return sum(
            math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def build_shard_row(table: pa.Table, projection: RandomProjection) -> dict:
    """Pack a table of ``id`` and ``vector`` into a single ``SHARD_SCHEMA`` row.

    Vectors are deduplicated: each is stored once, with its count in ``copies`` and its ``ids`` in
    ascending order. ``low`` and ``high`` are the corners of the projected points' bounding box.
    """
    vectors = table["vector"].combine_chunks()
    ids = table["id"].to_numpy()
    values = _to_matrix(vectors)
    vector_bytes = to_binary_array(
        values.ravel(), np.arange(len(ids) + 1) * values.shape[1]
    )
    codes = vector_bytes.dictionary_encode().indices.to_numpy()
    _, unique_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    points = projection.apply(vectors.take(unique_idx))
    order = compute_tree_order(points, projection.leaf_size)
    arrays = {
        "ids": ids[np.lexsort((ids, np.argsort(order)[codes]))],
        "copies": counts[order],
        "low": points.min(axis=0),
        "high": points.max(axis=0),
    }
    list_columns = {
        name: to_list_array(flat, np.array([0, len(flat)]))
        for name, flat in arrays.items()
    }
    return list_columns | {
        "vectors": [values[unique_idx[order]].tobytes()],
        "points": [points[order].tobytes()],
    }


class Shard:
    """A searchable view of one ``SHARD_SCHEMA`` row."""

    def __init__(self, row: pa.StructScalar, projection: RandomProjection) -> None:
        self._projection = projection
        self._ids, self._copies = (
            row[name].values.to_numpy() for name in ("ids", "copies")
        )
        self._first_ids = lengths_to_offsets(self._copies)
        self._vectors, self._points = (
            np.frombuffer(row[name].as_buffer()).reshape(len(self._copies), -1)
            for name in ("vectors", "points")
        )
        self._tree = KdTree(self._points, projection.leaf_size)

    def answer(
        self, queries: pa.StructArray, k: int, cutoff_factor: float
    ) -> pa.RecordBatch:
        """Return up to ``k`` nearest ids per ``probe``, within ``bound`` of its ``vector``."""
        vectors = queries.field("vector")
        bounds = queries.field("bound").to_numpy()
        query_args = zip(
            _to_matrix(vectors), self._projection.apply(vectors), bounds, strict=True
        )
        neighbour_ids, scores = zip(
            *(self._nearest(*query, k, cutoff_factor) for query in query_args),
            strict=True,
        )
        return pa.record_batch(
            {
                "probe": np.repeat(
                    queries.field("probe").to_numpy(),
                    [len(ids) for ids in neighbour_ids],
                ),
                "vec_id": np.concatenate(neighbour_ids),
                "score": np.concatenate(scores),
            }
        )

    def _nearest(
        self,
        vector: np.ndarray,
        point: np.ndarray,
        max_distance: float,
        k: int,
        cutoff_factor: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the top ``k``, stopping beyond ``cutoff_factor`` times the squared k-th distance."""
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for leaf_distance, leaf in self._tree.nearest_first(point):
            if leaf_distance > (cutoff := cutoff_factor * max_distance**2):
                break
            deltas = self._points[leaf] - point
            candidates = leaf.start + np.flatnonzero(
                np.vecdot(deltas, deltas) <= cutoff
            )
            distances = np.sqrt(
                np.square(self._vectors[candidates] - vector).sum(axis=1)
            )
            if (in_range := distances <= max_distance).any():
                match_idx, copy_idx = enumerate_runs(
                    np.minimum(self._copies[candidates[in_range]], k)
                )
                ids = np.append(
                    ids,
                    self._ids[
                        self._first_ids[candidates[in_range]][match_idx] + copy_idx
                    ],
                )
                scores = np.append(scores, distances[in_range][match_idx])
                order = np.lexsort((ids, scores))
                top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
                ids, scores = ids[top_k], scores[top_k]
                if len(ids) == k:
                    max_distance = scores[-1]
        return ids, scores


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
