"""Exact top-k inner products by no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Spark splits queries and candidates into bounded blocks and searches each pair of blocks (a tile)
in a task. Within a tile, each dimension has a list of the candidates sorted by value. The lists are
scanned inward from both ends, since query weights can be positive or negative. Unread values lie
between a list's two cursors, which gives every score a lower and an upper bound. A candidate is
pruned once k others are guaranteed to outrank it, and later steps update only the remaining
candidates' bounds. A query finishes when k candidates remain, and exact scores are computed only
for those. Spark then merges the per-tile results.
"""

from dataclasses import dataclass
from itertools import count, product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from ascentry.llm.batches import RaggedArray
from ascentry.sources.scratch import materialize

QUERIES_AT_ONCE = 32
# Bounds are compared each time the unread part of the lists shrinks by this factor. With dense
# vectors, comparing any earlier prunes very little.
SHRINK = 8
LARGEST_SCORE = 2**63 - 1
# Dtypes, fastest first, and the magnitude below which each is exact. Larger values use Python ints.
EXACT_BELOW = {np.float64: 2.0**53, np.int64: 2.0**63}


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(scale * x.cast("double")))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return the k candidates with the highest inner product for each query.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. The result
    has ``query_id``, ``rank``, ``vec_id`` and ``score``, and is empty if either input is empty.
    Ties are broken by the smaller id. If there are fewer than k candidates, all are returned.

    Rows with a null id, vector or component are dropped, and duplicate ids are deduplicated by
    keeping the smallest vector. Shorter vectors are zero-padded, and scores are clipped to the
    range of a long. ``exclude_self`` excludes the candidate with the query's own id. Block sizes
    affect performance only, never the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    tile_rows = queries.count() // query_block + 1
    tile_cols = candidates.count() // candidate_block + 1

    def assign_tiles(vectors: DataFrame, is_query: bool) -> DataFrame:
        own_blocks, other_blocks = (
            (tile_rows, tile_cols) if is_query else (tile_cols, tile_rows)
        )
        own_block = pmod(xxhash64("vec_id"), own_blocks)
        other_block = col("other")
        row, column = (own_block, other_block) if is_query else (other_block, own_block)
        replicated = vectors.withColumn(
            "other", explode(expr(f"sequence(0L, {other_blocks - 1})"))
        )
        return replicated.withColumns(
            {"tile": row * tile_cols + column, "asks": lit(is_query)}
        )

    # Tiles are small but CPU-heavy, so partition them round-robin rather than by hash or size.
    num_partitions = min(
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        tile_rows * tile_cols,
    )
    tiles = (
        assign_tiles(queries, True).union(assign_tiles(candidates, False)).drop("other")
    )
    tiles = tiles.withColumn("task", (col("tile") % num_partitions).cast("int"))

    def search(tile: pa.Table) -> pa.Table:
        candidate_rows = tile.filter(pc.invert(tile["asks"])).sort_by("vec_id")
        return _search_tile(tile.filter(tile["asks"]), candidate_rows, k, exclude_self)

    by_tile = tiles.repartitionById(num_partitions, "task").groupBy("task", "tile")
    tile_results = by_tile.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = tile_results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


class SortedLists:
    """Per-dimension sorted lists of a candidate block, scanned inward from both ends in steps.

    Each entry is bounded by an interval, stored as the sum of its endpoints (``middle``) and their
    difference (``leeway``). This doubles all bounds but keeps them integral.
    """

    def __init__(self, vectors: np.ndarray):
        self.positions = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.positions, axis=0)
        self.depth = 0
        self.seen = np.zeros(vectors.shape, bool)
        self.read = np.zeros_like(vectors)
        self.first = self.latest = self._read_on()
        self.later: list[tuple[RaggedArray, np.ndarray, np.ndarray]] = []

    def changes(self, step: int) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return each candidate's dimensions that ``step`` narrows, and the interval deltas."""
        if step == len(self.later):
            unread, previous = ~self.seen, self.latest
            dimensions = RaggedArray.from_sizes(
                np.nonzero(unread)[1], unread.sum(axis=1)
            )
            self.latest = self._read_on()
            self.later.append(
                (dimensions, *(new - old for new, old in zip(self.latest, previous)))
            )
        return self.later[step]

    def _read_on(self) -> tuple[np.ndarray, np.ndarray]:
        size, start = len(self.values), self.depth
        self.depth = (size - (size - 2 * start) // SHRINK + 1) // 2
        for segment in (
            slice(start, self.depth),
            slice(size - self.depth, size - start),
        ):
            np.put_along_axis(
                self.read, self.positions[segment], self.values[segment], axis=0
            )
            np.put_along_axis(self.seen, self.positions[segment], True, axis=0)
        cursor = min(self.depth, size - 1)
        low = self.values[cursor]
        high = self.values[-1 - cursor]
        return np.where(self.seen, 2 * self.read, low + high), np.where(
            self.seen, 0, high - low
        )


@dataclass(frozen=True)
class CandidatePairs:
    """The (``query``, ``candidate``) pairs that have not been pruned, with their score bounds."""

    query: np.ndarray
    candidate: np.ndarray
    middle: np.ndarray
    leeway: np.ndarray

    @classmethod
    def begin(cls, queries: np.ndarray, sorted_lists: SortedLists, k: int) -> Self:
        """Return the pairs that remain after pruning with the first step's bounds."""
        midpoint = queries @ sorted_lists.first[0].T
        margin = np.abs(queries) @ sorted_lists.first[1].T
        # The k-th largest group maximum never exceeds the overall k-th largest, and is cheaper.
        group_starts = np.arange(
            0, midpoint.shape[1], max(midpoint.shape[1] // (8 * k), 1)
        )
        group_max = np.maximum.reduceat(
            _clip_to_long_range(midpoint - margin), group_starts, axis=1
        )
        threshold = np.partition(group_max, -k, axis=1)[:, -k, None]
        pairs = np.divmod(
            np.flatnonzero(_clip_to_long_range(midpoint + margin) >= threshold),
            midpoint.shape[1],
        )
        return cls(*pairs, midpoint[pairs], margin[pairs])

    def only(self, mask: np.ndarray) -> Self:
        return CandidatePairs(*(values[mask] for values in vars(self).values()))

    def without_outsiders(self, k: int) -> Self:
        """Prune pairs that cannot reach their query's top k. Ties favour earlier candidates."""
        lower, upper = (
            _clip_to_long_range(self.middle + sign * self.leeway) for sign in (-1, 1)
        )
        order = np.lexsort((self.candidate, -lower, self.query))
        kth = order[np.searchsorted(self.query, self.query) + k - 1]
        wins_tie = self.candidate <= self.candidate[kth]
        return self.only((upper > lower[kth]) | (upper == lower[kth]) & wins_tie)

    def narrowed(
        self, queries: np.ndarray, sorted_lists: SortedLists, step: int
    ) -> Self:
        """Tighten the score bounds using only the entries that were unread before ``step``."""
        unread, midpoint_deltas, margin_deltas = sorted_lists.changes(step)
        entries = unread.take(self.candidate)
        pair_idx = entries.owners()
        dimension = entries.values
        weights = queries[self.query[pair_idx], dimension]
        entry_idx = (self.candidate[pair_idx], dimension)
        midpoint = self.middle.copy()
        margin = self.leeway.copy()
        np.add.at(midpoint, pair_idx, weights * midpoint_deltas[entry_idx])
        np.add.at(margin, pair_idx, np.abs(weights) * margin_deltas[entry_idx])
        return CandidatePairs(self.query, self.candidate, midpoint, margin)


def find_top_k(queries: np.ndarray, sorted_lists: SortedLists, k: int) -> np.ndarray:
    """Return the indices of each query's top k candidates, breaking ties by the lower index."""
    top_idx = np.empty((len(queries), k), np.int64)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        batch = queries[start : start + QUERIES_AT_ONCE]
        pairs = CandidatePairs.begin(batch, sorted_lists, k)
        for step in count():
            pairs = pairs.without_outsiders(k)
            is_final = np.bincount(pairs.query)[pairs.query] == k
            top_idx[start + pairs.query[is_final][::k]] = pairs.candidate[
                is_final
            ].reshape(-1, k)
            if is_final.all():
                break
            pairs = pairs.only(~is_final).narrowed(batch, sorted_lists, step)
    return top_idx


def _clip_to_long_range(doubled_scores: np.ndarray) -> np.ndarray:
    """Clip doubled scores to twice the range of a long. Only Python ints can exceed it."""
    if doubled_scores.dtype != object:
        return doubled_scores
    return doubled_scores.clip(-2 * (LARGEST_SCORE + 1), 2 * LARGEST_SCORE)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    non_null = typed.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    return materialize(non_null.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _to_matrix(vectors: RaggedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.sizes()[:, None]] = vectors.values
    return matrix


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    arrays = [
        RaggedArray.from_lists(rows["vector"].combine_chunks())
        for rows in (queries, candidates)
    ]
    width = max(array.sizes().max(initial=1) for array in arrays)
    weights, vectors = (_to_matrix(array, width) for array in arrays)
    results = [np.empty((3, 0), np.int64)]
    for (query_idx, query_bound), (vec_idx, vec_bound) in product(
        _group_by_magnitude(weights), _group_by_magnitude(vectors)
    ):
        dtype = next(
            (
                dtype
                for dtype, limit in EXACT_BELOW.items()
                if query_bound * vec_bound < limit
            ),
            object,
        )
        # Fetch one extra result in case a self-match is filtered out.
        top_idx, scores = _best(
            weights[query_idx].astype(dtype),
            vectors[vec_idx].astype(dtype),
            k + exclude_self,
        )
        results.append(
            [
                query_idx.repeat(top_idx.shape[1]),
                vec_idx[top_idx].ravel(),
                scores.ravel(),
            ]
        )
    query_rows, vec_rows, scores = np.hstack(results)
    query_ids = queries["vec_id"].to_numpy()[query_rows]
    vec_ids = candidates["vec_id"].to_numpy()[vec_rows]
    table = pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})
    return table.filter(query_ids != vec_ids) if exclude_self else table


def _group_by_magnitude(vectors: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Bucket rows by magnitude, so a few huge vectors do not force a slow dtype on the rest.

    Returns the row indices and a magnitude bound for each bucket. No sum in a search between two
    buckets exceeds the product of their bounds.
    """
    bounds = np.abs(vectors.astype(float)).max(axis=1, initial=1) * np.sqrt(
        8 * vectors.shape[1]
    )
    buckets = np.searchsorted(np.sqrt(list(EXACT_BELOW.values())), bounds)
    return [
        (np.flatnonzero(buckets == b), bounds[buckets == b].max())
        for b in np.unique(buckets)
    ]


def _best(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of each query's top k candidates."""
    top_idx = find_top_k(queries, SortedLists(vectors), min(k, len(vectors)))
    scores = np.column_stack(
        [(queries * vectors[idx]).sum(axis=1) for idx in top_idx.T]
    )
    return top_idx, (_clip_to_long_range(2 * scores) // 2).astype(np.int64)
