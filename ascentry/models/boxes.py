"""A bounding-box tree for pruning the nearest-neighbour search over earlier profiles.

A *point* is a row of coordinates followed by a timestamp. A query's timestamp is its cutoff: only
points at or before the cutoff are *eligible* to match.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# This module runs in tasks. Pickle it by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# For this many points, a brute-force matrix product is faster than further tree traversal.
LEAF_POINTS = 4096
QUERIES_AT_ONCE = 8192
VISITS_AT_ONCE = 64
# Conservative bound on a matrix product's rounding error, relative to the squared norms involved.
PRODUCT_ERROR = 1e-13
# Distances that agree to this many decimal places are treated as ties.
TIE_DECIMALS = 9


@dataclass(frozen=True)
class BoxTree:
    """An array-backed binary tree in which node ``i`` (1-based) has children ``2i`` and ``2i + 1``.

    ``lows`` and ``highs`` hold each node's bounding box. ``ready`` holds the earliest time at which
    one of the node's leaves contains the requested number of neighbours.
    """

    lows: np.ndarray
    highs: np.ndarray
    ready: np.ndarray

    @classmethod
    def above(
        cls, lows: np.ndarray, highs: np.ndarray, ready_times: np.ndarray
    ) -> Self:
        """Build the tree bottom-up from leaf bounds. The number of leaves must be a power of two.

        Empty leaves have ``lows`` of +inf and ``highs`` of -inf.
        """

        def prepend_ancestors(level: np.ndarray, merge: np.ufunc) -> np.ndarray:
            if len(level) == 1:
                return np.concatenate([level, level])
            return np.concatenate(
                [prepend_ancestors(merge(level[::2], level[1::2]), merge), level]
            )

        return cls(
            *map(
                prepend_ancestors,
                (lows, highs, ready_times),
                (np.minimum, np.maximum, np.minimum),
            )
        )

    @classmethod
    def around(cls, points: np.ndarray, members: np.ndarray, wanted: int) -> Self:
        """Build a tree with one leaf per row of ``members`` (point indices, padded with -1)."""
        leaf_points = np.where(members[:, :, None] >= 0, points[members], np.nan)
        times = np.sort(
            np.pad(leaf_points[:, :, -1], [(0, 0), (0, wanted)], constant_values=np.inf)
        )
        return cls.above(
            np.nanmin(leaf_points, axis=1),
            np.nanmax(leaf_points, axis=1),
            times[:, wanted - 1],
        )

    def tiled(self) -> Self:
        """Expand the boxes of a tree built from ``split`` to cover the space without overlap."""
        lows = np.full_like(self.lows, -np.inf)
        highs = np.full_like(self.highs, np.inf)
        for level in range(self.depth):
            nodes = np.arange(2**level, 2 ** (level + 1))
            left, right = 2 * nodes, 2 * nodes + 1
            is_separated = self.highs[left] <= self.lows[right]
            axis = np.where(is_separated, self.highs[right] - self.lows[left], -1)[
                :, :-1
            ].argmax(axis=1)
            for bounds in (lows, highs):
                bounds[left] = bounds[right] = bounds[nodes]
            split_value = (self.highs[left, axis] + self.lows[right, axis]) / 2
            highs[left, axis] = lows[right, axis] = split_value
        return type(self)(lows, highs, self.ready)

    @property
    def depth(self) -> int:
        return len(self.ready).bit_length() - 2

    def home(self, queries: np.ndarray) -> np.ndarray:
        """Return a nearby leaf for each query, choosing one with enough eligible points if any."""
        nodes = np.ones(len(queries), int)
        for _ in range(self.depth):
            left_dist, right_dist = (
                np.where(
                    self.ready[child] <= queries[:, -1],
                    self._gaps(queries, child),
                    np.inf,
                )
                for child in (2 * nodes, 2 * nodes + 1)
            )
            nodes = 2 * nodes + (right_dist < left_dist)
        return nodes - 2**self.depth

    def within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, leaf) pairs that may have an eligible point within the radius."""
        query_idx = np.arange(len(queries))
        nodes = np.ones(len(queries), int)
        for _ in range(self.depth):
            query_idx = query_idx.repeat(2)
            nodes = np.c_[2 * nodes, 2 * nodes + 1].ravel()
            is_eligible = self.lows[nodes, -1] <= queries[query_idx, -1]
            in_range = is_eligible & (
                self._gaps(queries[query_idx], nodes) <= radii[query_idx]
            )
            query_idx = query_idx[in_range]
            nodes = nodes[in_range]
        return query_idx, nodes - 2**self.depth

    def _gaps(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _euclidean_norm(
            np.maximum(self.lows[nodes] - queries, queries - self.highs[nodes]).clip(0)
        )


def to_point_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def split(points: np.ndarray, depth: int) -> np.ndarray:
    """Split the points at the median ``depth`` times, each partition along its most spread axis.

    Returns one row of point indices per leaf, padded with -1.
    """
    positions = order = np.arange(len(points))
    for level in range(depth + 1):
        partition = (positions << level) // len(points)
        starts = np.searchsorted(partition, np.arange(2**level))
        coords = points[order, :-1]
        if level < depth:
            means = np.add.reduceat(coords, starts) / np.bincount(partition)[:, None]
            split_axis = np.add.reduceat(
                np.abs(coords - means[partition]), starts
            ).argmax(axis=1)
            order = order[
                np.lexsort((coords[positions, split_axis[partition]], partition))
            ]
    members = np.full((len(starts), np.bincount(partition).max()), -1)
    members[partition, positions - starts[partition]] = order
    return members


def find_nearest_neighbours(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, wanted: int
) -> np.ndarray:
    """Find up to ``wanted`` nearest eligible points within each query's radius.

    Returns rows of (query index, distance, point index). Ties are broken by the lower point index.
    """
    members = split(points, max((len(points) // LEAF_POINTS).bit_length() - 1, 0))
    tree = BoxTree.around(points, members, wanted)
    by_leaf = [indices[indices >= 0] for indices in members]
    by_leaf = [indices[np.argsort(points[indices, -1])] for indices in by_leaf]

    def search_leaves(
        query_indices: np.ndarray, leaves: np.ndarray
    ) -> Iterator[np.ndarray]:
        for leaf in np.unique(leaves):
            leaf_queries = query_indices[leaves == leaf]
            leaf_points = by_leaf[leaf]
            leaf_queries = leaf_queries[np.argsort(queries[leaf_queries, -1])]
            for query_idx, point_idx in _prefilter_pairs(
                queries[leaf_queries], radii[leaf_queries], points[leaf_points], wanted
            ):
                query_idx = leaf_queries[query_idx]
                point_idx = leaf_points[point_idx]
                distance = _euclidean_norm(queries[query_idx] - points[point_idx])
                pairs = np.column_stack([query_idx, distance, point_idx])
                yield _best([pairs[distance <= radii[query_idx]]], wanted)

    radii, results = radii.copy(), []
    for batch in np.array_split(
        np.arange(len(queries)), len(queries) // QUERIES_AT_ONCE + 1
    ):
        initial_leaves = tree.home(queries[batch])
        initial_matches = _best(search_leaves(batch, initial_leaves), wanted)
        bounded_idx, kth_distances, _ = initial_matches[
            _rank_within_query(initial_matches) == wanted - 1
        ].T
        radii[bounded_idx.astype(int)] = kth_distances
        batch_pos, leaves = tree.within(queries[batch], radii[batch])
        unvisited = leaves != initial_leaves[batch_pos]
        results.append(
            _best(
                [
                    initial_matches,
                    *search_leaves(batch[batch_pos[unvisited]], leaves[unvisited]),
                ],
                wanted,
            )
        )
    return np.vstack(results)


def _prefilter_pairs(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, wanted: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the eligible (query, point) index pairs that may be nearest within the radius.

    ``queries`` and ``points`` must both be sorted by time. Squared distances are computed with a
    matrix product, so every bound is widened to allow for its rounding error.
    """
    a, b = (matrix[:, :-1] - points[0, :-1] for matrix in (queries, points))
    a_squared = (a * a).sum(axis=1)
    b_squared = (b * b).sum(axis=1)
    error = PRODUCT_ERROR * (a_squared + b_squared.max())
    a = np.c_[-2 * a, a_squared, np.ones(len(a))]
    b = np.c_[b, np.ones(len(b)), b_squared]
    num_eligible = np.searchsorted(points[:, -1], queries[:, -1], side="right")
    for start in range(np.searchsorted(num_eligible, 1), len(queries), VISITS_AT_ONCE):
        batch = slice(start, start + VISITS_AT_ONCE)
        min_eligible = num_eligible[start]
        max_eligible = num_eligible[batch][-1]
        batch_radii = radii[batch]
        sq_dists = a[batch] @ b[:max_eligible].T
        sq_dists[:, min_eligible:][
            np.arange(min_eligible, max_eligible) >= num_eligible[batch, None]
        ] = np.inf
        if max_eligible >= wanted and np.isinf(batch_radii).any():
            kth_sq_dist = np.partition(sq_dists, wanted - 1)[:, wanted - 1]
            batch_radii = np.minimum(batch_radii, np.sqrt(kth_sq_dist + error[batch]))
        thresholds = (batch_radii + 2 * 10.0**-TIE_DECIMALS) ** 2 + error[batch]
        query_idx, point_idx = np.divmod(
            np.flatnonzero(sq_dists < thresholds[:, None]), max_eligible
        )
        yield start + query_idx, point_idx


def _best(matches: Iterable[np.ndarray], wanted: int) -> np.ndarray:
    rows = np.vstack([np.empty((0, 3)), *matches])
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[_rank_within_query(rows) < wanted]


def _rank_within_query(matches: np.ndarray) -> np.ndarray:
    return np.arange(len(matches)) - np.searchsorted(matches[:, 0], matches[:, 0])


def _euclidean_norm(offsets: np.ndarray) -> np.ndarray:
    coord_diffs = offsets[..., :-1]
    return np.sqrt(np.einsum("...i,...i", coord_diffs, coord_diffs)).round(TIE_DECIMALS)
