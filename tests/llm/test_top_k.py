import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ascentry.llm import queries, queries_sql, top_k
from tests.llm.corpus import add_conflicting_columns, write_table
from tests.support import (
    INF,
    NAN,
    arrow,
    assert_tables_equal,
    collect_sorted,
    create_df,
    get_physical_plan,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
COMPONENTS_STRATEGY = st.integers(-3, 3) | st.sampled_from([2**25, -(2**27), 2**30])


def brute_force_top_k(query_rows, rows, k):
    ranked = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        ranked += [
            (query_id, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(ranked)


def run_search(spark, query_rows, rows, k, **options):
    input_dfs = (
        add_conflicting_columns(create_df(spark, data, VECTORS_SCHEMA))
        for data in (query_rows, rows)
    )
    return collect_sorted(top_k.top_k_search(*input_dfs, k, **options))


@pytest.mark.parametrize(("span", "width"), [(1, 3), (40, 16), (2**25, 4), (2**29, 4)])
def test_results_match_brute_force_with_ties_and_large_values(spark, span, width):
    vectors = np.random.default_rng(1).integers(-span, span + 1, (301, width)).tolist()
    rows = [(i - 20, vector) for i, vector in enumerate([[0] * width, *vectors])]
    expected = brute_force_top_k(rows[::10], rows, 7)
    assert run_search(spark, rows[::10], rows, 7) == expected
    assert (
        run_search(spark, rows[::10], rows, 7, query_block=9, candidate_block=50)
        == expected
    )


def test_search_terminates_early_when_unseen_vectors_cannot_reach_top_k():
    vectors = np.random.default_rng(2).integers(-9, 10, (1000, 8)).astype(float)
    vectors[[5, 700, 900]] = [99, -99] * 4
    sorted_lists = top_k.SortedLists(vectors)
    assert top_k.find_top_k(np.array([[1.0, -2.0] * 4]), sorted_lists, 3).tolist() == [
        [5, 700, 900]
    ]
    assert not sorted_lists.seen.all()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(COMPONENTS_STRATEGY, max_size=4), max_size=40), st.integers(1, 6)
)
def test_tile_search_matches_brute_force_for_mixed_magnitudes(spark, vectors, k):
    rows = list(enumerate(vectors + vectors[:9]))
    result = top_k._search_tile(
        arrow(rows[::3], VECTORS_SCHEMA), arrow(rows, VECTORS_SCHEMA), k, True
    )
    ranked = result.sort_by(
        [("score", "descending"), ("vec_id", "ascending")]
    ).to_pylist()
    for query_id, query in rows[::3]:
        actual = [
            (row["vec_id"], row["score"])
            for row in ranked
            if row["query_id"] == query_id
        ]
        assert actual[:k] == [
            row[2:] for row in brute_force_top_k([(query_id, query)], rows, k)
        ]


def test_pruned_candidates_are_skipped_in_later_steps(monkeypatch):
    original_narrowed = top_k.CandidatePairs.narrowed
    pair_counts = Counter()

    def spy_narrowed(pairs, queries, sorted_lists, step):
        pair_counts[step] += len(pairs.candidate)
        return original_narrowed(pairs, queries, sorted_lists, step)

    monkeypatch.setattr(top_k.CandidatePairs, "narrowed", spy_narrowed)
    vectors = np.random.default_rng(3).normal(0, 99, (8000, 64)).round()
    indices = top_k.find_top_k(vectors[:100], top_k.SortedLists(vectors), 20)
    assert (
        indices == np.sort(np.argsort(-vectors[:100] @ vectors.T, stable=True)[:, :20])
    ).all()
    assert (
        pair_counts[0] < 100 * 8000 / 100
        and pair_counts[2] < pair_counts[1] < pair_counts[0]
    )


def test_large_magnitude_vector_keeps_other_vectors_on_float64_fast_path(
    spark, monkeypatch
):
    original_best, calls = top_k._best, set()

    def spy_best(queries, vectors, k):
        calls.add((len(queries), len(vectors), queries.dtype.name))
        return original_best(queries, vectors, k)

    monkeypatch.setattr(top_k, "_best", spy_best)
    table = arrow(
        [(0, [2**54, 1]), *[(i, [i % 7, -i % 5]) for i in range(1, 100)]],
        VECTORS_SCHEMA,
    )
    top_k._search_tile(table, table, 3, True)
    assert calls == {
        (99, 99, "float64"),
        (1, 99, "int64"),
        (99, 1, "int64"),
        (1, 1, "object"),
    }


def test_tiles_are_distributed_round_robin_in_one_shuffle(spark):
    df = create_df(spark, [(i, [i]) for i in range(20)], VECTORS_SCHEMA)
    plan = get_physical_plan(
        top_k.top_k_search(df, df, 1, query_block=15, candidate_block=15)
    )
    merge_exchange, tile_exchange = re.findall(r"Exchange (\w+)", plan)
    assert (merge_exchange, tile_exchange) == (
        "hashpartitioning",
        "shufflepartitionidpassthrough",
    )


def test_search_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [1, 1, *[9] * 5000])]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [4]),
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
    ]
    assert run_search(spark, rows, rows, 10) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )
    assert run_search(spark, rows[:1], rows, 1, exclude_self=False) == [(1, 1, 1, 5)]
    assert run_search(spark, [], rows, 3) == run_search(spark, rows, [], 3) == []
    overflow_rows = [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])]
    assert run_search(spark, overflow_rows[:1], overflow_rows, 2) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, -(2**63)),
    ]


def test_nearest_vectors_match_reference_sql(spark, sample_data, tmp_path):
    edge_cases = [
        (0, [0.5, -0.01]),
        (20, None),
        (40, [NAN, 1]),
        (1, [INF, 0]),
        (2, [None, 1]),
    ]
    edge_cases += [
        (3, [-INF, 1]),
        (4, [0.999, -0.5]),
        (5, [0.999, -0.5]),
        (-20, [0.0, 0.0]),
    ]
    for data_dir in (
        sample_data,
        write_table(tmp_path, edge_cases, "embeddings", EMBEDDINGS_SCHEMA),
    ):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
                "embeddings"
            )
            expected = connection.sql(queries_sql.NEAREST_VECTORS_SQL).to_arrow_table()
        assert_tables_equal(
            queries.nearest_vectors(spark, data_dir).toArrow(), expected
        )
