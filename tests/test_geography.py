"""Test neighbour search and site grouping against brute-force reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from ascentry.operators.components import connected_components
from ascentry.operators.neighbours import find_nearest_stations
from ascentry.operators.sites import group_stations_by_site
from ascentry.session import overridden
from tests.support import collect_sorted, create_df, collect_rows


def placed(spark, positions):
    rows = [(f"S{n:04d}", lat, lon) for n, (lat, lon) in enumerate(positions.tolist())]
    return create_df(spark, rows, "station string, lat double, lon double")


def pairwise_distances(positions):
    lat, lon = np.radians(positions).T
    points = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    chords = np.linalg.norm(points[:, None] - points[None], axis=2)
    return 2 * 6371 * np.arcsin(np.minimum(chords / 2, 1))


def make_random_positions(rng, centre, spread_degrees, count):
    lat, lon = (centre + rng.uniform(-spread_degrees, spread_degrees, (count, 2))).T
    return np.column_stack([lat.clip(-90, 90), (lon + 180) % 360 - 180])


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {frozenset(component) for component in components.values()}


def to_component_sets(assignments):
    components = defaultdict(set)
    for node, component in assignments:
        components[component].add(node)
    return {frozenset(component) for component in components.values()}


def test_nearest_stations_match_brute_force(spark):
    rng = np.random.default_rng(3)
    positions = np.vstack(
        [
            make_random_positions(rng, (40, -100), 0.3, 300),
            make_random_positions(rng, (-20, 180), 3, 60),
            make_random_positions(rng, (0, 0), 89, 40),
            np.column_stack([rng.uniform(88, 89.9, 30), rng.uniform(-180, 180, 30)]),
            np.tile([10.0, 10.0], (200, 1)),
        ]
    )
    stations = placed(spark, positions)
    distances = pairwise_distances(positions)
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :3]
    actual = collect_sorted(find_nearest_stations(stations, stations, 3, leaf_size=16))
    assert [int(row[2][1:]) for row in actual] == nearest.ravel().tolist()
    expected_km = np.take_along_axis(distances, nearest, axis=1).ravel()
    assert [row[3] for row in actual] == pytest.approx(expected_km, abs=1e-6)


def test_fewer_than_k_targets_are_all_returned_regardless_of_distance(spark):
    stations = placed(spark, np.array([[30.0, 20.0], [-30.0, -160.0]]))
    actual = collect_rows(
        find_nearest_stations(stations.filter("lat > 0"), stations, 3)
    )
    assert actual == [("S0000", 1, "S0001", pytest.approx(np.pi * 6371))]


def test_sites_are_connected_components_of_nearby_stations(spark):
    rng = np.random.default_rng(4)
    positions = np.vstack(
        [
            make_random_positions(rng, (0, 180), 0.17, 400),
            make_random_positions(rng, (45, 7), 0.004, 150),
            make_random_positions(rng, (45.0262, 7), 0.004, 150),
            np.tile([10.0, 10.0], (100, 1)),
        ]
    )
    expected = reference_components(
        range(len(positions)), np.argwhere(pairwise_distances(positions) <= 2).tolist()
    )
    sites = collect_rows(group_stations_by_site(placed(spark, positions)))
    assert (
        to_component_sets((int(station[1:]), site) for station, site, _ in sites)
        == expected
    )
    assert {row[1:] for row in sites} == {
        (f"S{min(site):04d}", len(site)) for site in expected
    }


def test_connected_components_merge_across_tasks(spark):
    chain = np.random.default_rng(5).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1200)),
        (2000, 2001),
        (7, 7),
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        components = connected_components(
            create_df(spark, edges, "a bigint, b bigint"), 100
        )
    nodes = {node for edge in edges for node in edge}
    assert to_component_sets(collect_rows(components)) == reference_components(
        nodes, edges
    )
