"""Tests for quantities derived from full sounding profiles. All launches are synthetic."""

import math
from collections import defaultdict
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest
from pytest import approx

from ascentry.operators.drift import balloon_drift
from ascentry.operators.inversions import temperature_inversions
from ascentry.operators.maps import interpolate_cycle_maps, grid_weights
from ascentry.operators.shear import storm_wind_shear
from ascentry.operators.stations import get_located_stations
from ascentry.operators.thermodynamics import convective_energy, launch_parameters
from ascentry.operators.tropopause import tropopause_heights
from ascentry.queries.weather_sql import TROPOPAUSE_HEIGHTS
from ascentry.sources.dataset import Dataset
from tests.support import (
    assert_tables_equal,
    collect_sorted,
    create_df,
    collect_rows,
    run_sql,
    utc,
    write_dataset,
)

NOON = utc("2025-10-01 12:00")
POSITIONS_SCHEMA = "station string, lat double, lon double"


def make_launch(station, *levels):
    return [(station, NOON, *level) for level in levels]


def saturation_mixing_ratio(temp_k, pressure):
    if temp_k < 100:
        return 0
    vapour_pressure = 6.112 * math.exp(17.67 * (temp_k - 273.15) / (temp_k - 29.65))
    return 0.622 * vapour_pressure / (pressure - vapour_pressure)


def reference_parcel_ascent(readings):
    """Return the expected start pressure, CAPE and lifted index for ``(pressure, t, td)`` rows."""
    temperatures = defaultdict(set)
    dewpoints = defaultdict(set)
    for p, t, td in readings:
        if p is not None and t is not None and 0 < p <= 1100 and -100 <= t <= 60:
            temperatures[p].add(t + 273.15)
            if td is not None and -150 <= td <= t:
                dewpoints[p].add(td + 273.15)
    start_p = max(dewpoints, default=0)
    if start_p <= 500:
        return None, None, None
    p = start_p
    temp_k = fmean(temperatures[start_p])
    temp_excess = {}
    mixing_ratio = saturation_mixing_ratio(fmean(dewpoints[start_p]), start_p)
    is_saturated = False
    for target_p in sorted(
        (level for level in temperatures if level <= start_p), reverse=True
    ):
        while p > target_p:
            r = saturation_mixing_ratio(temp_k, p)
            next_p = max(0.999 * p, target_p)
            is_saturated |= r <= mixing_ratio
            moist_exponent = (287.04 + 2501000 * r / temp_k) / (
                1004.7 + 1.3554e10 * r / temp_k**2
            )
            temp_k = temp_k * (next_p / p) ** (
                moist_exponent if is_saturated else 0.2857
            )
            p = next_p
        temp_excess[target_p] = temp_k - fmean(temperatures[target_p])
    buoyancy = {level: max(excess, 0) for level, excess in temp_excess.items()}
    layers = [
        math.log(a / b) * (buoyancy[a] + buoyancy[b]) for a, b in pairwise(temp_excess)
    ]
    cape_tolerance = 287.04 * 0.08 * math.log(start_p / p)
    lifted_index = approx(-temp_excess[500], abs=0.08) if 500 in temp_excess else None
    return start_p, approx(287.04 * sum(layers) / 2, abs=cape_tolerance), lifted_index


def test_precipitable_water_freezing_height_and_k_index(spark):
    levels = make_launch(
        "A",
        (1000.0, 100.0, -2.0),
        (850.0, 1500.0, 5.0, 0.0),
        *[(850.0, 1500.0, 7.0, 0.0)] * 2,
        (700.0, 3000.0, -3.0, 0.0),
        (600.0, 4000.0, 1.0, 61.0),
        (500.0, 5500.0, -20.0),
    )
    levels += make_launch("B", (900.0, 1000.0, 4.0, 0.0), (800.0, 2000.0, 0.0))
    levels += make_launch("C", (None, 5.0))
    precipitable_water = 15_000 * 0.622 * 6.112 * (1 / 850 + 1 / 700) / 2 / 9.80665
    assert collect_sorted(launch_parameters(create_df(spark, levels))) == [
        ("A", NOON, approx(precipitable_water), 2500, 29),
        ("B", NOON, None, 2000, None),
        ("C", NOON, None, None, None),
    ]


def test_convective_energy_matches_reference_parcel_ascent(spark, awkward_data):
    edge_cases = make_launch(
        "hot", (501.0, None, 60.0, 60.0), (500.0, None, 0.0), (1e-3, None, -100.0)
    )
    cold_upper_levels = [(500.0, None, -50.0), (5.0, None, -90.0)]
    edge_cases += make_launch("dry", (1100.0, None, 60.0, -150.0), *cold_upper_levels)
    edge_cases += make_launch("high", (500.0, None, 0.0, 0.0)) + make_launch(
        "one", (900.0, None, 9.0, 8.0)
    )
    levels_df = (
        Dataset(spark, awkward_data).soundings().union(create_df(spark, edge_cases))
    )
    launches = defaultdict(list)
    for station, obs_time, *reading in collect_rows(
        levels_df, "station", "obs_time", "pressure", "t", "td"
    ):
        launches[station, obs_time].append(reading)
    result = collect_sorted(convective_energy(levels_df))
    assert result == [
        (*key, *reference_parcel_ascent(launches[key])) for key in sorted(launches)
    ]
    assert sum((row[3] or 0) > 100 for row in result) > 5


@pytest.mark.parametrize("max_group_rows", [2000, 0])
def test_tropopause_requires_two_km_stable_layer(spark, max_group_rows):
    lower_levels = [
        (400.0, 7000.0, -30.0),
        (350.0, 8000.0, -30.0),
        (300.0, 9000.0, -45.0),
    ]
    levels = make_launch(
        "on the limits",
        *lower_levels,
        (250.0, 10_000.0, -47.0),
        (200.0, 11_000.0, -49.0),
    )
    levels += make_launch("bursts early", *lower_levels, (200.0, 10_999.0, -45.0))
    levels += make_launch("cools beyond a gap", *lower_levels, (100.0, 16_000.0, -70.0))
    levels += make_launch("stable too low", (600.0, 4000.0, 0.0), (400.0, 7000.0, 0.0))
    assert collect_sorted(
        tropopause_heights(create_df(spark, levels), max_group_rows).drop("obs_time")
    ) == [
        ("bursts early", None, None, None),
        ("cools beyond a gap", None, None, None),
        ("on the limits", 300, 9000, -45),
        ("stable too low", None, None, None),
    ]


def test_distributed_tropopause_search_matches_sql_on_dense_noisy_launches(
    spark, tmp_path
):
    rng, levels = np.random.default_rng(4), []
    for n in range(12):
        for height in rng.uniform(5500, 16_000, 400):
            t = 15 - 0.0065 * min(height, 9000 + 500 * n) + rng.normal(0, 0.1 * n)
            pressure = 1000 * math.exp(-height / 7500)
            levels += make_launch(f"S{n}", (pressure, height + rng.normal(0, 40), t))
    tropopause_df = tropopause_heights(
        create_df(spark, levels), max_group_rows=10, tried_at_once=2
    )
    expected = run_sql(TROPOPAUSE_HEIGHTS, write_dataset(tmp_path, soundings=levels))
    assert_tables_equal(tropopause_df.toArrow(), expected)


def test_balloon_drift_uses_mean_wind_and_wraps_at_antimeridian(spark):
    winds = [(100.0, 10.0, 270.0), (5100.0, 20.0, 270.0), *[(5100.0, 40.0, 270.0)] * 2]
    winds += [(6000.0, 151.0, 0.0)]
    levels = make_launch("A", *[(None, gph, None, None, *wind) for gph, *wind in winds])
    levels += make_launch(
        "mobile", *[(900.0, gph, None, None, 5.0, 180.0) for gph in (0.0, 1000.0)]
    )
    drift_df = balloon_drift(
        create_df(spark, levels),
        create_df(spark, [("A", 0.0, 179.9)], POSITIONS_SCHEMA),
    )
    assert collect_sorted(drift_df.drop("obs_time")) == [
        approx(("A", 100, 0, 0, 0, 0, 179.9)),
        approx(("A", 5100, 1000, 20, 0, 0, 179.9 + math.degrees(20 / 6371) - 360)),
        ("mobile", 0, 0, 0, 0, None, None),
        approx(("mobile", 1000, 200, 0, 1, None, None)),
    ]


def test_slicing_launches_does_not_change_balloon_drift(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    levels_df = dataset.soundings()
    positions_df = get_located_stations(dataset.inventory())
    sliced_df = balloon_drift(levels_df, positions_df, max_group_rows=4)
    assert_tables_equal(
        sliced_df.toArrow(), balloon_drift(levels_df, positions_df).toArrow()
    )


def test_grid_estimate_is_weighted_mean_of_stations_within_radius(spark):
    levels = make_launch(
        "A", (500.0, None, -10.0), *[(500.0, None, -14.0)] * 2, (500.0, None, 61.0)
    )
    levels += make_launch("B", (500.0, 5600.0, -20.0)) + make_launch(
        "C", (500.0, None, 0.0)
    )
    latitudes = [math.degrees(km / 6371) for km in (0, 250, 500.001)]
    positions_df = create_df(
        spark, zip("ABC", latitudes, [180.0] * 3), POSITIONS_SCHEMA
    )
    point_df = interpolate_cycle_maps(create_df(spark, levels), positions_df).filter(
        "lat = 0 and lon = -180"
    )
    assert collect_sorted(point_df, "measure", "stations", "estimate") == [
        ("gph", 1, approx(5600)),
        ("t", 2, approx((-12 - 0.6 * 20) / 1.6)),
    ]


def test_grid_weights_cover_same_points_as_brute_force_search(spark):
    latitudes = (-90, -84, 0.3, 71, 82.9, 86)
    positions = [(f"{lat} {lon}", lat, lon) for lat in latitudes for lon in (-180, 9)]
    lats, lons = np.meshgrid(np.arange(-87.5, 90, 2.5), np.arange(-180, 180, 2.5))
    expected = []
    for station, lat, lon in positions:
        a = np.radians(lat)
        b = np.radians(lats)
        delta_lon = np.radians(lons - lon)
        in_radius = np.sin(a) * np.sin(b) + np.cos(a) * np.cos(b) * np.cos(
            delta_lon
        ) > np.cos(500 / 6371)
        expected += [
            (station, *point) for point in zip(lats[in_radius], lons[in_radius])
        ]
    weights_df = grid_weights(create_df(spark, positions, POSITIONS_SCHEMA), 2.5, 500.0)
    assert collect_sorted(weights_df, "station", "lat", "lon") == collect_sorted(
        expected
    )


@pytest.mark.parametrize("max_group_rows", [100, 0])
def test_inversions_are_layers_of_strictly_increasing_temperature(
    spark, max_group_rows
):
    surface_based = [(10.0, 2.0), (15.0, 3.0), (200.0, 4.0), (200.0, 4.0), (200.0, 6.0)]
    at_threshold = [(1000.0, 0.2), (1100.0, 0.7)]
    below_threshold = [(2000.0, -5.0), (2100.0, -4.6)]
    interrupted = [(3000.0, -9.0), (3100.0, -8.0), (3200.0, -8.0), (3300.0, -6.0)]
    invalid = [(100.0, None), (150.0, -999.0), (None, 30.0), (3400.0, math.nan)]
    readings = [*surface_based, *at_threshold, *below_threshold, *interrupted, *invalid]
    levels = make_launch("A", *[(None, *reading) for reading in readings])
    levels += make_launch("cooling", (None, 0.0, 9.0), (None, 500.0, 6.0))
    inversions_df = temperature_inversions(
        create_df(spark, levels), max_group_rows=max_group_rows
    )
    assert collect_sorted(inversions_df.drop("obs_time")) == [
        ("A", 10, 200, 2, 5, 3, True),
        ("A", 1000, 1100, 0.2, 0.7, 0.5, False),
        ("A", 3000, 3100, -9, -8, 1, False),
        ("A", 3200, 3300, -8, -6, 2, False),
    ]


@pytest.mark.parametrize("max_group_rows", [1000, 0])
def test_storm_motion_deviates_right_of_shear_vector(spark, max_group_rows):
    def make_wind_profile(station, *readings):
        return make_launch(
            station, *[(None, gph, None, None, *wind) for gph, *wind in readings]
        )

    # Westerly wind increasing by 5 m/s per km, so the mean and the 3 km speed are both 15 m/s.
    linear_shear = make_wind_profile(
        "A", (100.0, 0.0, 0.0), *[(2100.0, 10.0, 270.0)] * 2, (8100.0, 40.0, 270.0)
    )
    linear_shear += make_wind_profile("A", (50.0, 151.0, 90.0), (None, 5.0, 90.0))
    zero_shear = make_wind_profile("B", (0.0, 9.0, 180.0), (6000.0, 9.0, 180.0))
    shallow = make_wind_profile("C", (1.0, 0.0, 0.0), (6000.0, 30.0, 270.0))
    levels_df = create_df(
        spark, linear_shear + zero_shear + shallow + make_launch("D", (500.0,))
    )
    assert collect_sorted(
        storm_wind_shear(levels_df, max_group_rows=max_group_rows).drop("obs_time")
    ) == [
        ("A", approx(30), approx(15), approx(-7.5), approx(7.5 * 15)),
        ("B", approx(0), None, None, None),
        ("C", None, None, None, None),
        ("D", None, None, None, None),
    ]
