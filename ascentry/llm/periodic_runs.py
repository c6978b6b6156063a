"""Detect and collapse verbatim repetition in text, such as the output of a looping language model.

A *run* is a periodic span of words, taken with its smallest period, that cannot be extended in
either direction. Runs are derived from *maximal pairs*: two occurrences of a word sequence whose
preceding words differ and whose following words differ. If such occurrences of ``n`` words are
``q`` apart, the ``n + q`` words they span have period ``q`` and end exactly where the periodicity
does. The pairs whose distance meets the thresholds are thus the runs, with no extension step.

Pairs come from a bottom-up traversal of the LCP-interval tree of the text's suffix array
(Abouelhoda, Kurtz and Ohlebusch, 2004). Each node represents a word sequence and groups its
occurrences by preceding word. Occurrences from different children and groups form a maximal pair.

Each text is processed in full by the task that reads it, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from ascentry.llm.batches import RaggedArray, map_texts
from ascentry.llm.columns import pack_passthrough_columns
from ascentry.llm.positions import SortedPositions
from ascentry.llm.simhash import split_words
from ascentry.llm.suffixes import SuffixRanks

RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"
# Maps ASCII whitespace to a space.
WHITESPACE_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(b"\t\n\v\f\r", b"     "), np.uint8
)


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a reported run: ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")

    def distances(self, lcp: int) -> range:
        """Return the distances at which two occurrences of ``lcp`` words form a qualifying run."""
        return range(max(self.min_words - lcp, 1), lcp // (self.min_repeats - 1) + 1)

    def least_shared(self) -> int:
        """Return the minimum common prefix length that can produce a qualifying run."""
        return max(self.min_words - self.min_words // self.min_repeats, 1)


@dataclass
class _SuffixTreeNode:
    """The sorted occurrence positions of a word sequence, grouped by preceding word."""

    size: int
    by_left_word: dict[int, SortedPositions]


def find_runs(docs: DataFrame, limits: RunThresholds = RunThresholds()) -> DataFrame:
    """Add or replace ``runs``, the runs in ``text``, and ``collapsed``, the text without repeats.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs are
    ``(start, length, period)`` in words, ordered by start and then period; they may overlap or
    nest. Collapsing removes every word that falls after the first period of any run, along with
    its leading whitespace, and changes nothing else.

    Null and empty texts have no runs and are unchanged, and long texts are not truncated. All rows
    and other columns are preserved, including nulls and duplicates. Empty input gives empty output.
    """
    result = map_texts(
        "text", partial(_search_texts, limits), f"runs {RUNS_SCHEMA}, collapsed string"
    )
    with_runs = docs.select(
        pack_passthrough_columns(docs, ["runs", "collapsed"]), result.alias("found")
    )
    collapsed = coalesce("found.collapsed", "row.text").alias("collapsed")
    return with_runs.select("row.*", "found.runs", collapsed)


def find_runs_in_words(word_ids: np.ndarray, limits: RunThresholds) -> np.ndarray:
    """Return ``(start, length, period)`` rows for ``word_ids``, whose last id must be unique."""
    periods = {}
    for first, second, lcp in _iter_maximal_pairs(word_ids, limits):
        # Multiples of a period cover the same span, but are higher in the tree and so come later.
        periods.setdefault((first, second - first + lcp), second - first)
    runs = np.array([(*span, period) for span, period in periods.items()], np.int64)
    runs = runs.reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search_texts(limits: RunThresholds, texts: pa.Array) -> pa.Array:
    data = RaggedArray.from_bytes(texts)
    words, doc_offsets = split_words(data, WHITESPACE_NORMALIZATION_TABLE)
    word_ids = RaggedArray(
        words.to_bytes().dictionary_encode().indices.to_numpy(), doc_offsets
    )
    # Each text gets its own id range and a unique end sentinel, so no pair spans two texts.
    rows = np.arange(len(texts))
    terminated_ids = np.insert(
        word_ids.owners() << 32 | word_ids.values, doc_offsets[1:], ~rows
    )
    starts, lengths, periods = find_runs_in_words(terminated_ids, limits).T
    doc_indices = np.searchsorted(doc_offsets[:-1] + rows, starts, "right") - 1
    starts = starts - doc_indices

    columns = {
        "start": starts - doc_offsets[doc_indices],
        "length": lengths,
        "period": periods,
    }
    offsets = pa.array(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)), pa.int32()
    )
    runs = pa.ListArray.from_arrays(offsets, pa.record_batch(columns).to_struct_array())
    drop_starts, drop_ends = (
        np.bincount(starts + n, minlength=len(words) + 1) for n in (periods, lengths)
    )
    drop_mask = np.cumsum(drop_starts - drop_ends) > 0
    collapsed = [None] * len(texts)
    for row in np.unique(doc_indices):
        text = data.values[data.offsets[row] : data.offsets[row + 1]]
        collapsed[row] = _remove_words(
            text, drop_mask[doc_offsets[row] : doc_offsets[row + 1]]
        )
    collapsed = pa.array(collapsed, pa.binary()).view(pa.string())
    return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])


def _remove_words(text: np.ndarray, drop_mask: np.ndarray) -> bytes:
    in_word = np.append(WHITESPACE_NORMALIZATION_TABLE[text] != 0x20, False)
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    segment_lengths = np.diff(word_ends, prepend=0, append=len(text))
    return text[np.repeat(np.append(~drop_mask, True), segment_lengths)].tobytes()


def _iter_maximal_pairs(
    word_ids: np.ndarray, limits: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Traverse the tree in post-order, yielding each pair's positions and common prefix length."""
    stack: list[tuple[int, list[_SuffixTreeNode]]] = []
    for position, left_word, next_lcp in _iter_suffix_leaves(
        word_ids, limits.least_shared()
    ):
        node = _SuffixTreeNode(1, {left_word: SortedPositions([position])})
        while stack and stack[-1][0] > next_lcp:
            lcp, children = stack.pop()
            node, pairs = _merge_child_nodes([*children, node])
            distances = limits.distances(lcp)
            yield from ((a, b, lcp) for a, b in pairs if b - a in distances)
        if stack and stack[-1][0] == next_lcp:
            stack[-1][1].append(node)
        elif next_lcp:
            stack.append((next_lcp, [node]))


def _iter_suffix_leaves(
    word_ids: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each suffix's position, preceding word and LCP with the next, in suffix array order.

    LCP values below ``min_lcp`` are reported as 0, which splits the tree into subtrees. Subtrees
    with only one distinct preceding word contain no maximal pair and are skipped.
    """
    ranks = SuffixRanks(word_ids)
    positions = ranks.recurring(min_lcp)
    lcp = np.zeros(len(positions), np.int64)
    lcp[:-1] = ranks.shared_words(positions[:-1], positions[1:])
    lcp[lcp < min_lcp] = 0
    left_words = word_ids[positions - 1]
    subtree_ids = np.cumsum(np.roll(lcp, 1) == 0)
    is_left_diverse = np.isin(
        subtree_ids, subtree_ids[(lcp > 0) & (left_words != np.roll(left_words, -1))]
    )
    return zip(
        *(values[is_left_diverse].tolist() for values in (positions, left_words, lcp))
    )


def _merge_child_nodes(
    children: list[_SuffixTreeNode],
) -> tuple[_SuffixTreeNode, list[tuple[int, int]]]:
    """Return the merged parent node and its maximal pairs that can have a smallest period.

    Such a pair has no other occurrence in between, so checking nearest neighbours is enough.
    Merging into the largest child (small-to-large) moves each occurrence at most log n times.
    """
    *smaller_children, parent = sorted(children, key=lambda child: child.size)
    incoming = sorted(
        (position, left_word, child_index)
        for child_index, child in enumerate(smaller_children)
        for left_word, positions in child.by_left_word.items()
        for position in positions
    )
    pairs = [
        (a[0], b[0]) for a, b in pairwise(incoming) if a[1] != b[1] and a[2] != b[2]
    ]
    left_word_at = {position: left_word for position, left_word, _ in incoming}
    new_positions = SortedPositions(list(left_word_at))
    for left_word, positions in parent.by_left_word.items():
        smaller, larger = (
            (positions, new_positions)
            if positions.size < len(incoming)
            else (new_positions, positions)
        )
        adjacent_pairs = larger.neighbours(smaller)
        pairs += [
            (a, b)
            for a, b in adjacent_pairs
            if left_word_at.get(a, left_word_at.get(b)) != left_word
        ]
    for position, left_word in left_word_at.items():
        if left_word in parent.by_left_word:
            parent.by_left_word[left_word].add(position)
        else:
            parent.by_left_word[left_word] = SortedPositions([position])
    parent.size += len(incoming)
    return parent, pairs
