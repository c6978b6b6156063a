import random
from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ascentry.llm import mixing, queries
from ascentry.session import overridden
from ascentry.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_documents,
    add_conflicting_columns,
)
from tests.support import collect_sorted, create_df, get_physical_plan

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, tokens long"


def summarize_by_source(plan_df):
    sampled_size = F.sum(col("size") * col("copies"))
    return collect_sorted(
        plan_df.groupBy("source", "source_size", "target").agg(sampled_size)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(0, 5), max_size=4),
    st.integers(0, 400),
)
def test_bounded_knapsack_matches_brute_force(counts_by_size, target):
    sizes = np.array(list(counts_by_size), int)
    counts = np.array(list(counts_by_size.values()), int)
    selected_counts = mixing.bounded_knapsack(sizes, counts, target)
    sums = [
        sizes @ np.array(choice, int)
        for choice in product(*(range(n + 1) for n in counts))
    ]
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert sizes @ selected_counts == min(
        sums, key=lambda total: (abs(total - target), total)
    )


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.integers(0, 40) | st.integers(9000, 60_000), st.integers(0, 12), max_size=5
    ),
    st.floats(0, 1.1),
)
def test_fit_budget_matches_brute_force_for_any_budget(counts_by_size, budget_ratio):
    sizes, counts = np.array(sorted(counts_by_size.items()), int).reshape(-1, 2).T
    budget = round(budget_ratio * (sizes @ counts))
    sums = np.zeros(1, int)
    for size, count in counts_by_size.items():
        sums = np.unique(sums[:, None] + size * np.arange(count + 1))
    selected_counts = mixing.fit_budget(sizes, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert sizes @ selected_counts == sums[np.abs(sums - budget).argmin()]


def test_swaps_short_documents_for_long_one_to_meet_budget(spark):
    docs = create_df(
        spark,
        [(i, "s", 1000 if i < 12 else 13_000) for i in range(18)],
        SIZED_DOCUMENTS_SCHEMA,
    )
    plan_df = mixing.plan_mix(docs, size=col("tokens"), **queries.STANDARD_MIX)
    assert summarize_by_source(plan_df) == [("s", 90_000, 135_000.0, 135_000)]


def test_unreachable_budget_avoids_exhaustive_search():
    sizes = np.array([4096, 8192, 1_000_001])
    counts = np.array([10**9, 10**9, 1])
    assert sizes @ mixing.fit_budget(sizes, counts, 4096 * 10**9 + 5) == 4096 * 10**9


@pytest.mark.parametrize(
    "budget, closest", [(4, 3_000_500), (8, 9_000_000), (10, 10_000_000)]
)
def test_fit_budget_handles_outlier_document_size(budget, closest):
    sizes = np.r_[2501:3501, 9_000_000]
    counts = np.ones(1001, int)
    assert sizes @ mixing.fit_budget(sizes, counts, budget * 1_000_000) == closest


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(20_000)
    counts = 10**9 // (sizes + 10)
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = mixing.fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget
    assert (selected_counts / counts)[1:] == pytest.approx(1 / 3, abs=0.01)


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    counts_by_source = {"B": 10, "a": 400, "é": 160, None: 430}
    sources = [source for source, n in counts_by_source.items() for _ in range(n)]
    docs = create_df(
        spark,
        [(i, source, 1) for i, source in enumerate(sources)],
        SIZED_DOCUMENTS_SCHEMA,
    )
    plan_df = mixing.plan_mix(docs, (3, 1, 2), 1.5, size=col("tokens"))
    assert summarize_by_source(plan_df) == [
        ("B", 10, 20.0, 20),
        ("a", 400, 300.0, 300),
        ("é", 160, 320.0, 320),
        (None, 430, 860.0, 860),
    ]


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (i, rng.choice("aab"), rng.choice([7, 7, rng.randint(1, 900)]))
        for i in range(3000)
    ]

    def build_plan(rows, num_partitions, seed):
        docs = create_df(
            spark, [*rows, (-1, "unnamed", 50)], SIZED_DOCUMENTS_SCHEMA
        ).repartition(num_partitions)
        return mixing.plan_mix(
            docs, {"a": 1, "b": 1}, 0.9, size=col("tokens"), seed=seed
        )

    baseline = build_plan(rows, 1, 0)
    assert [
        sampled_size - round(target)
        for *_, target, sampled_size in summarize_by_source(baseline)
    ] == [0, 0, 0]
    assert summarize_by_source(baseline)[-1] == ("unnamed", 50, 0.0, 0)
    assert (
        collect_sorted(baseline)
        == collect_sorted(build_plan(rows[::-1], 7, 0))
        != collect_sorted(build_plan(rows, 1, 1))
    )


def test_quota_cutoff_can_fall_within_bucket_or_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LANES", 3)
    rows = [(i, "distinct", 2) for i in range(100)]
    rows += [(i % 3, "repeated", 2) for i in range(100)] + [(None, None, 2)] * 100
    docs = add_conflicting_columns(
        create_df(spark, rows, SIZED_DOCUMENTS_SCHEMA).repartition(4)
    )
    plan_df = materialize(mixing.plan_mix(docs, [1], 1.37, size=col("tokens")))
    assert [sampled_size for *_, sampled_size in summarize_by_source(plan_df)] == [
        274
    ] * 3

    sampling_hash = xxhash64("doc_id", lit(0))
    sorted_df = plan_df.filter("source = 'distinct'").orderBy(
        pmod(sampling_hash, 3), sampling_hash
    )
    assert [row.copies for row in sorted_df.collect()] == [2] * 37 + [1] * 63


def test_texts_are_shuffled_only_if_cutoffs_cannot_be_broadcast(spark, sample_data):
    def build_plan():
        return mixing.plan_mix(
            queries.read_table(spark, sample_data), **queries.STANDARD_MIX
        )

    broadcast_result = build_plan()
    assert "hashpartitioning" not in get_physical_plan(broadcast_result)
    expected = collect_sorted(broadcast_result)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted(build_plan()) == expected


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300_000)]
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    rows += [(None, "one two three", None, "s")] * 4
    docs = add_conflicting_columns(documents(spark, rows))
    plan_df = mixing.plan_mix(docs, [1], budget_ratio=5)
    expected = [
        (doc_id, len((text or "").encode().split()), 2) for doc_id, text, *_ in rows
    ]
    assert collect_sorted(plan_df, "doc_id", "size", "copies") == collect_sorted(
        expected
    )
    mixed_df = mixing.apply_mix_plan(plan_df)
    assert collect_sorted(mixed_df, "doc_id", "lane") == collect_sorted(
        [(row[0], "mine") for row in rows * 2]
    )

    duplicates_plan_df = mixing.plan_mix(
        documents(spark, rows[-4:]), [1], budget_ratio=0.5
    )
    assert collect_sorted(duplicates_plan_df, "copies") == [(0,), (0,), (1,), (1,)]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mixing.plan_mix(documents(spark, []), [1]).collect() == []
    assert summarize_by_source(mixing.plan_mix(documents(spark, [(1, None)]), [1])) == [
        (None, 0, 0.0, 0)
    ]
    with pytest.raises(ValueError, match="weights"):
        mixing.plan_mix(documents(spark, []), [-1])


def test_standard_mix_meets_targets_on_sample_corpus(spark, sample_data):
    sizes = Counter()
    for row in load_sample_documents(sample_data):
        sizes[row["source"]] += len((row["text"] or "").encode().split())
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
    )
    low, high = 0, 2 * sizes.total()
    for _ in range(99):
        scale = (low + high) / 2
        targets = {
            name: min(2 * sizes[name], scale * weight)
            for name, weight in weights.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, scale)
        )

    result = queries.source_mix(spark, sample_data)
    assert result.filter("taken not in (0, size, 2 * size)").isEmpty()
    for source, source_size, target, sampled_size in summarize_by_source(result):
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert sampled_size == pytest.approx(target, abs=10)
