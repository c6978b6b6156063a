"""Tests for periodic run detection. All repetitive texts are synthetic."""

import random
import re
from bisect import insort
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ascentry.llm import periodic_runs, positions, queries
from ascentry.llm.periodic_runs import RunThresholds
from ascentry.llm.suffixes import SuffixRanks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted, get_physical_plan

PASSAGES_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 7))
)


def reference_runs(words, thresholds=RunThresholds()):
    """Find runs by brute force over all periods and offsets, keeping each span's smallest period."""
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // thresholds.min_repeats + 1):
        matches = np.r_[False, word_ids[period:] == word_ids[:-period], False]
        starts, ends = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        lengths = ends - starts + period
        long_enough = lengths >= max(
            thresholds.min_words, thresholds.min_repeats * period
        )
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: r[::2],
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_report(doc_id, words):
    runs = reference_runs([word.encode().hex() for word in words])
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    runs_csv = "".join("%d,%d,%d\n" % run for run in runs)
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(sha256(t.encode()).hexdigest() for t in (runs_csv, collapsed_text)),
    )


def run_search(spark, texts, thresholds=RunThresholds()):
    runs_df = periodic_runs.find_runs(
        documents(spark, enumerate(texts)), thresholds
    ).orderBy("doc_id")
    return [(list(map(tuple, row.runs)), row.collapsed) for row in runs_df.collect()]


def fibonacci_words(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return list(current[:length])


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_ranks_give_sort_order_and_longest_common_prefixes(words):
    words = [*words, -1]
    ranks = SuffixRanks(np.array(words))
    order = np.argsort(ranks.levels[-1])
    assert order.tolist() == sorted(range(len(words)), key=lambda start: words[start:])
    for a, b, prefix_length in zip(
        order, order[1:], ranks.shared_words(order[:-1], order[1:])
    ):
        assert words[a : a + prefix_length] == words[b : b + prefix_length]
        assert words[a + prefix_length] != words[b + prefix_length]


@settings(max_examples=600, deadline=None)
@given(PASSAGES_STRATEGY, st.integers(1, 3), st.integers(0, 26), st.integers(2, 4))
def test_maximal_pair_search_matches_brute_force(
    passages, num_copies, min_words, min_repeats
):
    words = [
        word for passage, repeats in passages for word in passage * repeats
    ] * num_copies
    thresholds = RunThresholds(min_words, min_repeats)
    runs = periodic_runs.find_runs_in_words(np.array([*words, -1]), thresholds)
    assert list(map(tuple, runs.tolist())) == reference_runs(words, thresholds)


@given(st.lists(st.integers(0, 60), min_size=2, unique=True))
def test_sorted_positions_preserve_order_and_neighbours_across_blocks(values):
    query_position, first, *rest = values
    sorted_positions = positions.SortedPositions([first])
    with patch.object(positions, "BLOCK", 2):
        for position in rest:
            sorted_positions.add(position)
    assert (
        list(sorted_positions) == sorted(values[1:])
        and len(sorted_positions) == len(values) - 1
    )
    assert max(map(len, sorted_positions.blocks)) <= 2
    expected_pairs = [
        pair for pair in pairwise(sorted(values)) if query_position in pair
    ]
    assert list(sorted_positions.neighbours([query_position])) == expected_pairs


@settings(max_examples=200, deadline=None)
@given(PASSAGES_STRATEGY, st.integers(1, 3))
def test_runs_are_independent_of_block_size(passages, num_copies):
    words = [
        word for passage, repeats in passages for word in passage * repeats
    ] * num_copies
    with patch.object(positions, "BLOCK", 2):
        runs = periodic_runs.find_runs_in_words(
            np.array([*words, -1]), RunThresholds(2, 2)
        )
    assert list(map(tuple, runs.tolist())) == reference_runs(words, RunThresholds(2, 2))


def test_insertion_cost_is_bounded_for_two_long_single_word_runs(monkeypatch):
    block_sizes = []

    def insort_spy(block, position):
        block_sizes.append(len(block))
        insort(block, position)

    monkeypatch.setattr(positions, "insort", insort_spy)
    repeated_words = [0] * 20_000
    runs = periodic_runs.find_runs_in_words(
        np.array([*repeated_words, 1, *repeated_words, -1]), RunThresholds()
    )
    assert runs.tolist() == [[0, 20_000, 1], [20_001, 20_000, 1]]
    assert (
        len(block_sizes) <= 2 * len(repeated_words)
        and max(block_sizes) <= positions.BLOCK
    )


def test_enforces_thresholds_at_exact_boundaries(spark):
    nine_words = "a b c d e f g h i".split()
    texts = [
        " ".join(words)
        for words in ("x" * 23, "x" * 24, (nine_words * 3)[:-1], nine_words * 3)
    ]
    assert [runs for runs, _ in run_search(spark, texts)] == [
        [],
        [(0, 24, 1)],
        [],
        [(0, 27, 9)],
    ]
    with pytest.raises(ValueError, match="twice"):
        RunThresholds(min_repeats=1)


def test_collapsing_keeps_one_period_and_surrounding_whitespace(spark):
    text = "\tTitle\n\nné 😀  né 😀\nné 😀 né\r\nThe end. "
    nested_text = "go go go go stop " * 3
    assert run_search(
        spark, [text, nested_text, "Go go GO go"], RunThresholds(4, 3)
    ) == [
        ([(1, 7, 2)], "\tTitle\n\nné 😀\r\nThe end. "),
        ([(0, 4, 1), (0, 15, 5), (5, 4, 1), (10, 4, 1)], "go stop "),
        ([], "Go go GO go"),
    ]


def test_runs_do_not_cross_document_boundaries(spark):
    assert run_search(spark, ["x " * 20] * 30) == [([], "x " * 20)] * 30


def test_searches_long_texts_without_truncation(spark):
    toc = "".join(f"chapter{i} {'. ' * 30}{i}\n" for i in range(5000))
    passage = generate_text(1, 40_000)
    word_result, toc_result, passage_result = run_search(
        spark, ["x " * 200_000, toc, f"start {passage * 3}end"]
    )
    assert word_result == ([(0, 200_000, 1)], "x ")
    assert toc_result[0] == [(32 * i + 1, 30, 1) for i in range(5000)]
    assert passage_result == ([(1, 120_000, 40_000)], f"start {passage}end")


def test_report_matches_reference_on_edge_cases_and_complex_runs(spark):
    rng = random.Random(4)
    tied_runs_text = "a b " * 24 + "| " + "c " * 24
    periodic_texts = [
        generate_text(i, 9) + generate_text(-i, rng.randint(1, 30)) * rng.randint(2, 9)
        for i in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        tied_runs_text,
        " ".join(fibonacci_words(3000)),
        *periodic_texts,
    ]
    rows = [*enumerate(texts), *[(None, tied_runs_text)] * 2]
    result = queries.summarize_periodic_runs(
        add_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted(result) == collect_sorted(
        reference_report(doc_id, split_words(text)) for doc_id, text in rows
    )
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 6 + ["string"] * 2
    assert queries.summarize_periodic_runs(documents(spark, [])).collect() == []


def test_preserves_other_columns_and_avoids_shuffle(spark, sample_data):
    short_texts = [text for text in EDGE_CASE_TEXTS if len(split_words(text)) < 24]
    runs_df = periodic_runs.find_runs(
        add_conflicting_columns(documents(spark, enumerate(short_texts)))
    )
    assert collect_sorted(runs_df, "doc_id", "collapsed", "runs", "found") == [
        (i, text, [], "mine") for i, text in enumerate(short_texts)
    ]
    plan = get_physical_plan(
        queries.summarize_periodic_runs(queries.read_table(spark, sample_data))
    )
    assert "Exchange" not in plan and plan.count("by_slices") == 1
