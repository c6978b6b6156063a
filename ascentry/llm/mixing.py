"""Mix sources to target weights, filling each source's budget with whole documents.

Each source is repeated for as many full passes as fit its target. The remainder is a subset-sum
problem, solved on the source's histogram of exact document lengths rather than on the documents: a
source of n tokens has at most sqrt(2n) distinct lengths. Seeded sampling then selects the required
number of documents of each length.

Sampling uses only ids and sizes, and produces one cutoff per source and length. Documents are then
joined to that small table, so their texts are not shuffled as long as Spark can broadcast it. Above
the broadcast threshold they are shuffled once, and a heavily skewed length is split.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from ascentry.llm.columns import pack_passthrough_columns, word_count
from ascentry.sources.scratch import materialize
from ascentry.sources.sorted_files import add_group_positions, add_row_numbers

RESULTS = ("size", "source_size", "target", "copies")
LENGTH = ["origin", "size"]
# Hash buckets per source and length. All buckets are counted, but only one needs to be ranked.
LANES = 4096

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_repeats: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    A budget of ``budget_ratio`` times the total size is divided among sources by weight. Targets
    are capped at ``max_repeats`` times the source's size, and the excess is redistributed.
    ``weights`` is either a mapping by source, where unlisted sources get 0, or a sequence cycled
    over the sources in code point order, nulls last. ``size`` defaults to the word count of the
    full ``text``; pass a token count to mix by tokens.

    Null is treated as a regular source, a null size is 0, and a document of size 0 is included only
    in its source's full passes. All rows count, including duplicates and null ids, and the mix is
    deterministic for a given input and seed. Existing output columns are overwritten, and empty
    input returns an empty DataFrame. ``docs_df`` is scanned twice, and again if rows with equal ids
    tie at a sampling cutoff.
    """
    size = word_count() if size is None else size
    sample_hash = xxhash64("doc_id", lit(seed))
    rows = docs_df.select(
        pack_passthrough_columns(docs_df, RESULTS),
        # Wrapping the source in a struct makes joins on it null-safe.
        struct("source").alias("origin"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        pmod(sample_hash, LANES).alias("lane"),
        sample_hash.alias("draw"),
    )
    sample_keys_df = materialize(rows.drop("row"))
    histogram_df = materialize(
        sample_keys_df.groupBy(LENGTH).agg(count("*").alias("n"))
    )
    sources = histogram_df.groupBy("origin").agg(
        F.sum(col("size") * col("n")).alias("source_size")
    )
    sources = _with_targets(
        materialize(_with_weights(sources, weights)), budget_ratio, max_repeats
    )

    def compute_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        sizes = histogram["size"].to_numpy()
        counts = histogram["n"].to_numpy()
        total = int(sizes @ counts)
        passes, remainder = divmod(round(histogram["target"][0].as_py()), max(total, 1))
        quotas = fit_budget(sizes, counts, remainder)
        result = histogram.drop_columns("n").append_column(
            "passes", pa.repeat(passes, len(histogram))
        )
        return result.append_column("quota", pa.array(quotas))

    histogram_df = histogram_df.join(sources, "origin")
    schema = (
        histogram_df.drop("n")
        .schema.toNullable()
        .add("passes", "long")
        .add("quota", "long")
    )
    quotas_df = materialize(
        histogram_df.groupBy("origin").applyInArrow(compute_quotas, schema)
    )
    copies = col("passes") + col("drawn").cast("long")
    plan_df = _mark_sampled_rows(
        rows, _with_sampling_cutoffs(quotas_df, sample_keys_df)
    )
    return plan_df.withColumn("copies", copies).select("row.*", *RESULTS)


def apply_mix_plan(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of a plan ``copies`` times and drop the plan columns.

    Rows with 0 or null copies are dropped. All others are unchanged, whatever their text and other
    columns contain, and each duplicate row uses its own count. Empty input returns an empty
    DataFrame.
    """
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return plan_df.select(pack_passthrough_columns(plan_df, RESULTS), repeats).select(
        "row.*"
    )


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many documents of each size to select so the total is closest to ``budget``.

    ``sizes`` must be ascending. The knapsack starts from the same fraction of every length, which
    preserves the source's length distribution. It can add or remove any document from there, so the
    result is still optimal.
    """
    start = np.zeros(len(sizes), np.int64)
    carry = 0
    total = int(sizes @ counts)
    for i in np.flatnonzero(sizes * counts)[::-1]:
        carry += int(sizes[i]) * int(counts[i]) * budget
        start[i] = min(int(counts[i]), carry // (int(sizes[i]) * total))
        carry -= int(start[i]) * int(sizes[i]) * total
    return bounded_knapsack(sizes, counts, budget, start)


def bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, target: int, start: np.ndarray | None = None
) -> np.ndarray:
    """Return how many of each size, up to its count, sum closest to ``target``; ties go lower.

    Implements Pisinger's balanced dynamic programming algorithm (1999). From any ``start``, the
    optimum can be reached by adding a document while under the target and removing one while over
    it. The DP table therefore only needs sums within one document of the target, however large the
    target is. The initial documents form a sequence and are removed from the end backwards, and for
    each sum the table stores the state that leaves the longest prefix of that sequence intact.

    Longer documents are processed first. A state is pruned once the remaining additions or removals
    cannot bring it within ``error_bound``, a distance some solution is guaranteed to achieve.
    """
    selected = np.zeros(len(sizes), np.int64) if start is None else start.copy()
    order = sorted(np.flatnonzero(sizes * counts), key=lambda i: sizes[i])
    lengths, available = sizes[order].tolist(), (counts - selected)[order].tolist()
    selected_cumsum = [0, *accumulate((sizes * selected)[order].tolist())]
    available_cumsum = [0, *accumulate((sizes * (counts - selected))[order].tolist())]
    # Maps excess over the target to (intact prefix size in tokens, linked list of changes).
    dp: dict[int, tuple[int, tuple | None]] = {}
    error_bound = math.inf

    def error_key(excess: int) -> tuple[int, int]:
        return abs(excess), excess

    def add_state(*state) -> list[int]:
        """Record a state and those reachable by removals. Return the improved excesses <= 0."""
        nonlocal error_bound
        stack, improved = [state], []
        while stack and ideal_excess not in dp:
            excess, prefix_size, changes = stack.pop()
            best_prefix_size = dp.get(excess, [-1])[0]
            if prefix_size <= best_prefix_size or excess - prefix_size > error_bound:
                continue
            dp[excess], error_bound = (prefix_size, changes), min(
                error_bound, abs(excess - prefix_size)
            )
            if excess <= 0:
                improved.append(excess)
                continue
            first_index = (
                bisect_right(
                    selected_cumsum, max(best_prefix_size, excess - error_bound - 1, 0)
                )
                - 1
            )
            for i in range(first_index, bisect_right(selected_cumsum, prefix_size - 1)):
                if (
                    new_prefix_size := min(selected_cumsum[i + 1], prefix_size)
                    - lengths[i]
                ) >= selected_cumsum[i]:
                    stack.append(
                        (excess - lengths[i], new_prefix_size, (i, -1, changes))
                    )
        return improved

    length_gcd = math.gcd(*(length for length in lengths if length < 2 * target)) or 1
    ideal_excess = min(-(target % length_gcd), -target % length_gcd, key=error_key)
    add_state(int(sizes @ selected) - target, selected_cumsum[-1], None)
    for i, length in reversed(list(enumerate(lengths))):
        frontier = (
            [excess for excess in dp if excess <= 0] if ideal_excess not in dp else []
        )
        while frontier and available[i]:
            max_addable, available[i] = (
                available_cumsum[i] + length * available[i],
                available[i] - 1,
            )
            error_bound = min(error_bound, abs(max(frontier) + max_addable))
            states = [
                (excess, *dp[excess])
                for excess in set(frontier)
                if excess + max_addable >= -error_bound
            ]
            frontier = [
                new_excess
                for excess, prefix_size, path in states
                for new_excess in add_state(excess + length, prefix_size, (i, 1, path))
            ]

    changes = dp[min(dp, key=error_key)][1]
    while changes:
        i, delta, changes = changes
        selected[order[i]] += delta
    return selected


def _with_sampling_cutoffs(
    quotas_df: DataFrame, sample_keys_df: DataFrame
) -> DataFrame:
    """Add each quota's cutoff key (``last``), its row count (``holders``) and slots (``places``).

    Cumulative counts locate the bucket in which the quota ends, then the hash within that bucket.
    ``places`` is the quota remaining for rows with that key. All three columns are null for a quota
    of 0.
    """
    cutoffs_df = quotas_df.select(*LENGTH, col("quota").alias("places"))
    join_keys = LENGTH
    for key_column in ("lane", "draw"):
        counts = sample_keys_df.join(
            cutoffs_df.select(*join_keys, "places"), join_keys
        ).groupBy(*join_keys, key_column, "places")
        counts = counts.agg(count("*").alias("holders"))
        preceding_count = F.sum("holders").over(
            Window.partitionBy(join_keys).orderBy(key_column)
        ) - col("holders")
        remaining_df = counts.withColumn("places", col("places") - preceding_count)
        cutoffs_df = materialize(remaining_df.filter("places between 1 and holders"))
        join_keys = [*join_keys, key_column]
    cutoffs_df = cutoffs_df.select(
        *LENGTH, struct("lane", "draw").alias("last"), "holders", "places"
    )
    return materialize(quotas_df.join(cutoffs_df, LENGTH, "left"))


def _mark_sampled_rows(rows: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Join each row to the cutoff for its source and length, and flag sampled rows as ``drawn``."""
    sample_key = struct("lane", "draw")
    cutoff_key = col("last")
    flagged_df = rows.join(cutoffs_df, LENGTH).withColumn(
        "drawn", (sample_key <= cutoff_key).eqNullSafe(True)
    )
    # Rows with duplicate or null ids share a sample key, so a quota may end partway through them.
    exceeds_quota = col("places") < col("holders")
    if cutoffs_df.filter(exceeds_quota).isEmpty():
        return flagged_df
    is_tied = sample_key.eqNullSafe(cutoff_key) & exceeds_quota
    ranked_df = add_group_positions(
        flagged_df.filter(is_tied), LENGTH, [xxhash64(to_json("row"))]
    )
    resolved_df = ranked_df.withColumn("drawn", col("place") < col("places")).drop(
        "place"
    )
    return flagged_df.filter(~is_tied).unionByName(resolved_df)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(math.isfinite(value) and value >= 0 for value in values):
        raise ValueError("weights must be given, finite and not negative")
    source_name = col("origin.source")
    if isinstance(weights, Mapping):
        cases = [
            when(source_name.eqNullSafe(key), float(value))
            for key, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_index = pmod(col("row_no") - 1, len(values)).cast("int")
    numbered_df = add_row_numbers(sources, [source_name.asc_nulls_last()])
    return numbered_df.withColumn(
        "weight", get(lit([float(value) for value in values]), weight_index)
    )


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until no new source is capped."""
    if budget_ratio < 0 or max_repeats < 1:
        raise ValueError(
            "budget_ratio cannot be negative, and max_repeats must be at least 1"
        )
    cap = col("source_size") * max_repeats
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_ratio * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(weight * level, cap.cast("double"))
            return sources.select("origin", "source_size", target.alias("target"))
        level = next_level
