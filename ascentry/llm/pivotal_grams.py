"""Find all word pairs at edit distance 1 with pivotal prefix filtering (Deng, Li and Feng, 2014).

Bigrams are ranked by ascending frequency, and a word's *prefix* is its three rarest. Its *pivots*
are the rarest two of those that do not overlap, so one edit leaves at least one pivot intact. In a
matching pair, the intact pivots of the word whose prefix ends at the lower rank also appear in the
other word's prefix. Candidates therefore come from joining all pivots with all prefixes.

Positional filtering makes the join selective. An edit after the first pivot preserves its offset
from the start and the characters before it. Any other edit preserves the second pivot's offset from
the end and the characters after it. The join key therefore includes that *affix* of the word.

Posting lists that are still skewed are split by the segment of the word that contains the edit,
since the rest must be equal. This loses no pairs and keeps the cost linear in the vocabulary size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    floor,
    inline,
    least,
    left,
    levenshtein,
    lit,
    log2,
    right,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from ascentry.functions.values import evaluate_once
from ascentry.llm.batches import RaggedArray, as_list, map_texts
from ascentry.llm.columns import let
from ascentry.sources.scratch import materialize

GRAM, PIVOTS, PREFIX = 2, 2, 3
MIN_LENGTH = GRAM * PIVOTS
# Number of hash buckets for counting grams. Grams outside Latin-1 may collide, which only affects
# their ranks, and any ranking gives the same pairs.
GRAM_CODES = 1 << 16
# Skew threshold: splitting a posting list costs about this many comparisons per entry.
CROWDED = 1024
MAX_PARTS = 8
# Spark's levenshtein takes quadratic time, so longer words have matching ends stripped first.
SHORT_WORD = 64
SKETCH = "prefix array<int>, pivots array<int>, last_rank int, letters int"


def find_one_edit_pairs(words: DataFrame, skew_threshold: int = CROWDED) -> DataFrame:
    """Return row pairs ``(a, b)`` whose words differ by one inserted, deleted or replaced code point.

    ``words`` must have one row per distinct ``word``, and is scanned twice. A pair may appear more
    than once, in either order. Words that are null or shorter than ``MIN_LENGTH`` are ignored, long
    words are not truncated, and empty input gives empty output. ``skew_threshold`` affects only
    performance.
    """
    words = words.select("word", struct("*").alias("row")).filter(
        F.length("word") >= MIN_LENGTH
    )
    sketch = map_texts("word", partial(_sketch_words, _gram_counts(words)), SKETCH)
    sketches = materialize(
        words.select("row", sketch.alias("sketch")).select("row", "sketch.*")
    )
    index = _pivot_entries(sketches)
    probes = _prefix_entries(sketches)
    skewed_lists = materialize(
        _find_skewed_posting_lists(index, probes, skew_threshold)
    )
    index = _split(index, skewed_lists).alias("a")
    probes = _split(probes, skewed_lists).alias("b")

    # Cheap prefilter: one edit changes the parity of at most two letter counts.
    is_candidate = expr(
        "a.last_rank <= b.last_rank and bit_count(a.letters ^ b.letters) <= 2"
    )
    first = col("a.row.word")
    second = col("b.row.word")
    is_short = F.length(first) <= SHORT_WORD
    is_one_edit = levenshtein(first, second, threshold=1) == 1
    join_filter = when(is_candidate & (first != second), ~is_short | is_one_edit)
    pairs = index.join(probes, (col("a.list") == col("b.list")) & join_filter)
    verified = pairs.withColumn(
        "near", evaluate_once(is_short | _is_one_edit_apart(first, second))
    )
    return verified.filter("near").selectExpr("a.row as a", "b.row as b")


def choose_pivots(
    positions: np.ndarray, weights: np.ndarray, pivots: int = PIVOTS
) -> np.ndarray:
    """Return the positions of each row's non-overlapping grams with the minimum total weight.

    Each row lists its grams in word order. After step k of the dynamic programme, ``costs[:, i]``
    is the minimum weight of k grams ending with gram i.
    """
    can_precede = positions[:, None, :] + GRAM <= positions[:, :, None]
    costs, backpointers = weights, []
    for _ in range(pivots - 1):
        candidate_costs = np.where(can_precede, costs[:, None, :], np.inf)
        backpointers.append(candidate_costs.argmin(axis=2))
        costs = weights + candidate_costs.min(axis=2)
    selected = [costs.argmin(axis=1, keepdims=True)]
    for predecessors in reversed(backpointers):
        selected.insert(0, np.take_along_axis(predecessors, selected[0], axis=1))
    return np.take_along_axis(positions, np.hstack(selected), axis=1)


def _code_points(words: pa.Array) -> RaggedArray:
    code_points = np.frombuffer("".join(as_list(words)).encode("utf-32-le"), "<i4")
    return RaggedArray.from_sizes(code_points, pc.utf8_length(words).to_numpy())


def _gram_codes(words: RaggedArray) -> RaggedArray:
    codes = (words.values * 256 + np.roll(words.values, -1)) % GRAM_CODES
    return RaggedArray.from_sizes(
        np.delete(codes, words.offsets[1:] - 1), words.sizes() - 1
    )


def _gram_counts(words: DataFrame) -> np.ndarray:
    """Count each gram code across all words, collecting at most ``GRAM_CODES`` rows."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(GRAM_CODES, np.int64)
        for batch in batches:
            totals += np.bincount(
                _gram_codes(_code_points(batch["word"])).values, None, GRAM_CODES
            )
        yield pa.record_batch({"code": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = words.select("word").mapInArrow(
        count_partition, "code long, n long"
    )
    counts = np.zeros(GRAM_CODES)
    for code, total in partial_counts.groupBy("code").sum("n").collect():
        counts[code] = total
    return counts


def _sketch_words(gram_counts: np.ndarray, words: pa.Array) -> pa.Array:
    code_points = _code_points(words)
    grams = _gram_codes(code_points)
    ranks = np.argsort(np.argsort(gram_counts, kind="stable"))
    # Break ties between repeated grams by position, an order that edits elsewhere preserve.
    sort_keys = ranks[grams.values] << 32 | np.arange(len(grams.values))
    rarest = np.empty((len(words), PREFIX), np.int64)
    for i in range(PREFIX):
        rarest[:, i] = np.minimum.reduceat(sort_keys, grams.offsets[:-1]) & 0xFFFFFFFF
        sort_keys[rarest[:, i]] = GRAM_CODES << 32
    sorted_indices = np.sort(rarest, axis=1)
    prefix = (sorted_indices - grams.offsets[:-1, None]).astype(np.int32)

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return RaggedArray(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        ).to_lists()

    sketch = {
        "prefix": to_list_array(prefix),
        "pivots": to_list_array(
            choose_pivots(prefix, gram_counts[grams.values[sorted_indices]])
        ),
        "last_rank": ranks[grams.values[rarest[:, -1]]].astype(np.int32),
        "letters": np.bitwise_xor.reduceat(
            1 << code_points.values % 31, code_points.offsets[:-1]
        ),
    }
    return pa.record_batch(sketch).to_struct_array()


def _pivot_entries(sketches: DataFrame) -> DataFrame:
    """Index the first pivot from the start and the second from the end, for each match length."""
    first = col("pivots")[0]
    second = col("pivots")[1]
    anchors = [(first, False), (second, True)]
    return _build_posting_entries(
        sketches, [(*anchor, delta) for anchor in anchors for delta in (-1, 0, 1)]
    )


def _prefix_entries(sketches: DataFrame) -> DataFrame:
    """Build probe entries for every prefix gram, anchored at the start and at the end."""
    positions = [col("prefix")[i] for i in range(PREFIX)]
    return _build_posting_entries(
        sketches,
        [(pos, from_end, 0) for pos in positions for from_end in (False, True)],
    )


def _build_posting_entries(
    sketches: DataFrame, grams: list[tuple[Column, bool, int]]
) -> DataFrame:
    """Return one row per gram, with its posting list key in ``list``.

    All probe words in a posting list have the same length. The edit falls within a span of ``open``
    code points, preceded by ``before`` code points and followed by ``after``.
    """
    word = col("row.word")

    def build_entry(position: Column, from_end: bool, length_delta: int) -> Column:
        affix = substr(word, position + 1) if from_end else left(word, position + GRAM)
        length = F.length(word) + length_delta
        affix_length = F.length(affix)
        return struct(
            xxhash64(affix, lit(from_end), length).alias("list"),
            (lit(0) if from_end else affix_length).alias("before"),
            (length - affix_length).alias("open"),
            (affix_length if from_end else lit(0)).alias("after"),
        )

    entries = inline(array(*[build_entry(*gram) for gram in grams]))
    # The other pivot is outside the affix, and an edit removes at most one of its code points.
    return sketches.select("row", "last_rank", "letters", entries).filter("open > 0")


def _find_skewed_posting_lists(
    index: DataFrame, probes: DataFrame, skew_threshold: int
) -> DataFrame:
    """Return posting lists that would produce more than ``skew_threshold`` candidates per entry."""
    all_entries = index.selectExpr("list", "1D as pivot").union(
        probes.selectExpr("list", "0D")
    )
    sizes = all_entries.groupBy("list").agg(
        F.sum("pivot").alias("pivots"), count("*").alias("entries")
    )
    n_candidates = col("pivots") * (col("entries") - col("pivots"))
    skewed_lists = sizes.filter(n_candidates > skew_threshold * col("entries"))
    return skewed_lists.selectExpr("list", "true as crowded")


def _split(entries: DataFrame, crowds: DataFrame) -> DataFrame:
    """Replicate entries of skewed posting lists per segment, keyed on the text outside it."""
    n_parts = least("open", lit(MAX_PARTS))
    part = col("part")
    word = col("row.word")
    start, end = (
        floor(col("open") * boundary / n_parts).cast("int")
        for boundary in (part, part + 1)
    )
    surrounding_text = [
        left(word, col("before") + start),
        right(word, col("open") - end + col("after")),
    ]
    part_ids = when(col("crowded"), sequence(lit(0).cast("long"), n_parts - 1))
    split_key = when(part.isNotNull(), xxhash64("list", part, *surrounding_text))
    return (
        entries.join(crowds, "list", "left")
        .withColumn("part", explode_outer(part_ids))
        .select(
            coalesce(split_key, "list").alias("list"), "row", "last_rank", "letters"
        )
    )


def _is_one_edit_apart(first: Column, second: Column) -> Column:
    """Check for edit distance 1 by repeatedly stripping the half in which the words match.

    Words that are one edit apart always have a matching half.
    """

    def strip_matching_half(words: Column, _: Column) -> Column:
        half = shiftright(least(F.length(words[0]), F.length(words[1])), 1)
        suffixes = transform(words, lambda word: substr(word, half + 1))
        prefixes = transform(words, lambda word: left(word, F.length(word) - half))
        same_prefix = left(words[0], half) == left(words[1], half)
        same_suffix = right(words[0], half) == right(words[1], half)
        return when(same_prefix, suffixes).when(same_suffix, prefixes)

    iterations = sequence(lit(0), floor(log2(F.length(first))))
    remainders = aggregate(iterations, array(first, second), strip_matching_half)
    return let(remainders, lambda words: levenshtein(words[0], words[1]) == 1)
