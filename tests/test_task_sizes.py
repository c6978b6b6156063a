"""Task size stays bounded as the table grows, and shuffles stay small. All levels are synthetic."""

import pytest

from ascentry.operators import drift, groups
from ascentry.queries import learned, readings, weather
from ascentry.session import overridden
from ascentry.sources.dataset import Dataset
from tests.growth import FEW_PARTITIONS, STATIONS, soundings, shuffled_rows
from tests.support import (
    assert_tables_equal,
    create_df,
    get_physical_plan,
    write_dataset,
)

QUERIES = [
    readings.significant_levels,
    weather.temperature_inversions,
    weather.convective_energy,
    weather.storm_wind_shear,
    weather.balloon_drift,
    learned.gap_filled_series,
    weather.derived_launch_parameters,
    weather.tropopause_heights,
    readings.band_edge_interpolation,
]


@pytest.fixture(scope="module")
def network_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("network"), soundings=soundings())


@pytest.mark.parametrize("query", QUERIES)
def test_task_size_is_bounded_when_session_has_one_shuffle_partition(
    spark, network_data, monkeypatch, query
):
    with overridden(spark, FEW_PARTITIONS):
        expected = query(spark, network_data).toArrow()
        monkeypatch.setattr(groups, "TASK_ROWS", 600)
        with shuffled_rows(spark) as rows_per_task:
            actual = query(spark, network_data).toArrow()
    assert actual.num_rows and max(rows_per_task) <= 1200
    assert_tables_equal(actual, expected)


@pytest.mark.parametrize(
    "limit, broadcast", [("-1", False), ("100b", False), ("1k", False), ("1MB", True)]
)
def test_balloon_drift_avoids_sort_merge_join_with_stations(
    spark, network_data, limit, broadcast
):
    levels = Dataset(spark, network_data).soundings()
    locations = [
        (station, index / 2, -1.5 * index)
        for index, station in enumerate(STATIONS[10:])
    ]
    locations_df = create_df(spark, locations, "station string, lat double, lon double")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        drift_df = drift.balloon_drift(levels, locations_df)
        actual = drift_df.toArrow()
    assert "SortMergeJoin" not in get_physical_plan(drift_df)
    assert ("BroadcastHashJoin" in get_physical_plan(drift_df)) == broadcast
    assert (actual.num_rows, actual["lat"].null_count) == (4000, 400)
    assert_tables_equal(actual, drift.balloon_drift(levels, locations_df).toArrow())
