"""Tests for the three invariants of significant levels.

Endpoints are kept, interpolation error stays within tolerance, and no kept point is redundant.
"""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ascentry.operators import thinning
from ascentry.plans.products import (
    SIGNIFICANT_LEVELS_SCHEMA,
    publish_significant_levels,
)
from ascentry.queries.readings_sql import PROFILE_POINTS
from ascentry.session import overridden
from ascentry.sources.dataset import Dataset
from ascentry.sources.tables import Table
from tests.support import assert_tables_equal, collect_sorted, create_df, run_sql, utc


def assert_thinned(x, y, keep_mask, tolerance):
    def max_interpolation_error(a, b):
        return np.abs(np.interp(x[a:b], x[[a, b]], y[[a, b]]) - y[a:b]).max()

    indices = np.flatnonzero(keep_mask)
    assert keep_mask[0] and keep_mask[-1]
    assert all(
        max_interpolation_error(a, b) <= tolerance + 1e-9
        for a, b in zip(indices, indices[1:])
    )
    assert all(
        max_interpolation_error(a, b) > tolerance for a, b in zip(indices, indices[2:])
    )


def assert_all_profiles_thinned(points_df):
    profiles = defaultdict(list)
    for station, obs_time, measure, *point in collect_sorted(points_df):
        profiles[station, obs_time, measure].append(point)
    for (*_, measure), profile_points in profiles.items():
        pressures, readings, keep_mask = map(np.array, zip(*profile_points))
        assert_thinned(
            np.log(pressures), readings, keep_mask, thinning.ALLOWED_ERRORS[measure]
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=1, max_size=40), min_size=1, max_size=4
    )
)
def test_batched_curves_are_thinned_independently_and_satisfy_invariants(steps):
    def thin_curves(curves):
        x = np.concatenate([np.arange(len(curve), dtype=float) for curve in curves])
        return thinning.thin(x, np.concatenate(curves), np.full(len(x), 2.0), x == 0)

    curves = [np.cumsum(curve_steps, dtype=float) for curve_steps in steps]
    assert (
        thin_curves(curves)
        == np.concatenate([thin_curves([curve]) for curve in curves])
    ).all()
    for curve in curves:
        assert_thinned(np.arange(len(curve)), curve, thin_curves([curve]), 2.0)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_publish_classifies_all_points_and_stores_only_significant_levels(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        points_df = publish_significant_levels(
            Dataset(spark, data_dir).soundings(), str(tmp_path)
        )
    assert_tables_equal(
        points_df.drop("kept").toArrow(), run_sql(PROFILE_POINTS, data_dir)
    )
    assert_all_profiles_thinned(points_df)
    stored_df = Table(spark, str(tmp_path), SIGNIFICANT_LEVELS_SCHEMA).read()
    assert_tables_equal(
        stored_df.toArrow(), points_df.filter("kept").drop("kept").toArrow()
    )


def test_launch_split_across_tasks_keeps_no_redundant_points(spark, monkeypatch):
    monkeypatch.setattr(thinning, "SLICE_HPA", 400.0)
    obs_time = utc("2025-10-01 12:00")
    pressures = np.arange(100.0, 1001.0)
    levels = [
        ("A", obs_time, p, None, -abs(40 * np.log(p / 400)), None, 7.0)
        for p in pressures
    ]
    levels.append(("B", *levels[0][1:]))
    points_df = thinning.significant_levels(create_df(spark, levels), max_group_rows=9)
    assert_all_profiles_thinned(points_df)
    constant_wind_df = points_df.filter("kept and measure = 'wspd'")
    assert collect_sorted(constant_wind_df, "station", "pressure") == [
        ("A", 100),
        ("A", 1000),
        ("B", 100),
    ]
    assert points_df.count() == 2 * 902
