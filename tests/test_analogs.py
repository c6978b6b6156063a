"""Tests for the analog search, checked against brute-force pairwise comparison of launches."""

from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ascentry.models import analogs, boxes
from ascentry.queries import learned, learned_sql
from ascentry.sources.dataset import Dataset
from tests.support import assert_tables_equal, collect_sorted, create_df, run_sql, utc


@settings(max_examples=100, deadline=None)
@given(
    st.integers(1, 600),
    st.integers(1, 30),
    st.integers(1, 6),
    st.sampled_from([2.0, np.inf]),
)
def test_nearest_neighbours_match_brute_force(size, num_values, k, radius):
    queries, points = (
        np.random.default_rng(size).integers(0, num_values, (2, size, 4)).astype(float)
    )
    expected = []
    for query_id, query in enumerate(queries[:40]):
        distances = np.linalg.norm((points - query)[:, :-1], axis=1).round(
            boxes.TIE_DECIMALS
        )
        candidates = np.flatnonzero(
            (points[:, -1] <= query[-1]) & (distances <= radius)
        )
        expected += sorted(
            [query_id, distances[point_id], point_id] for point_id in candidates
        )[:k]
    assert (
        boxes.find_nearest_neighbours(
            queries[:40], np.full(40, radius), points, k
        ).tolist()
        == expected
    )


def test_search_prunes_most_leaves():
    points = np.random.default_rng(0).random((2**16, 7))
    tree = boxes.BoxTree.around(points, boxes.split(points, 10), 5)
    queries = points[:200]
    radii = np.zeros(200)
    query_ids, distances, _ = boxes.find_nearest_neighbours(
        queries, np.full(200, np.inf), points, 5
    ).T
    np.maximum.at(radii, query_ids.astype(int), distances)
    assert len(tree.within(queries, radii)[0]) < 200 * 2**10 / 30


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_analogs_match_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = learned.analog_launches(spark, data_dir).toArrow()
    assert_tables_equal(actual, run_sql(learned_sql.ANALOG_LAUNCHES, data_dir))


def test_finer_partitioning_returns_same_analogs(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(analogs, "LANE_VISITS", 40)
    analogs_df = analogs.find_analog_launches(
        Dataset(spark, awkward_data).soundings(), cell_launches=12
    )
    assert_tables_equal(
        analogs_df.toArrow(), run_sql(learned_sql.ANALOG_LAUNCHES, awkward_data)
    )


def test_duplicate_profiles_rank_by_time_and_must_be_ten_days_older(spark):
    # Simulate a stuck feed that reports the same profile for every launch.
    start = utc("2025-01-01 00:00")
    ten_days = timedelta(hours=240)
    times = {"B": start, "A": start, "C": start + ten_days - timedelta(microseconds=1)}
    times |= {f"D{n:03}": start + ten_days for n in range(300)} | {
        "E": start + 2 * ten_days
    }
    pressures = (850.0, 700.0, 500.0, 300.0)
    levels = [
        (*launch, p, None, 1.0, 0.0) for launch in times.items() for p in pressures
    ]
    analogs_df = analogs.find_analog_launches(
        create_df(spark, levels), cell_launches=40
    )
    expected = [
        (name, *pair) for name in times if name[0] == "D" for pair in enumerate("AB", 1)
    ]
    expected += [("E", *pair) for pair in enumerate(["A", "B", "C", "D000", "D001"], 1)]
    assert (
        collect_sorted(analogs_df, "station", "analog_no", "analog_station") == expected
    )


def test_each_launch_maps_to_its_own_cell_despite_outlier_profiles(spark):
    points = np.c_[np.random.default_rng(1).standard_t(2, (4000, 6)), np.zeros(4000)]
    rows = [
        (str(n), utc("2025-01-01 00:00"), p[:-1].tolist()) for n, p in enumerate(points)
    ]
    profiles_df = create_df(
        spark, rows, "station string, obs_time timestamp, profile array<double>"
    )
    cells = analogs._build_tree_from_sample(profiles_df, len(rows), 4).home(points)
    bounds = [
        np.array([agg(points[cells == n], 0) for n in range(16)])
        for agg in (np.min, np.max)
    ]
    assert (boxes.BoxTree.above(*bounds, np.zeros(16)).home(points) == cells).all()


def test_smaller_leaf_size_returns_same_neighbours(monkeypatch):
    points = np.random.default_rng(2).integers(0, 9, (2000, 7)) / 10 - 90
    expected = boxes.find_nearest_neighbours(points, np.full(2000, np.inf), points, 5)
    monkeypatch.setattr(boxes, "LEAF_POINTS", 50)
    assert (
        boxes.find_nearest_neighbours(points, np.full(2000, np.inf), points, 5).tolist()
        == expected.tolist()
    )
