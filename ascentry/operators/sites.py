"""Cluster station IDs into physical sites, across relocations and renumberings.

Enumerating all pairs of nearby stations would be quadratic in dense areas. Instead, stations are
bucketed into grid cubes small enough that all stations in a cube are linked, and links are only
computed between cubes. The bounding boxes of two cubes' stations usually determine whether they
are linked. Ambiguous pairs are subdivided until they are resolved.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    sequence,
)

from ascentry.functions.sphere import (
    AXES,
    bounding_box,
    chord_length,
    max_box_distance,
    min_box_distance,
    unit_vector,
)
from ascentry.operators.components import connected_components
from ascentry.sources.scratch import materialize

LINK_KM = 2.0
# Cubes are joined on blocks of this many cubes per side, which bounds the candidates per cube.
CUBES_PER_BLOCK = 4


def group_stations_by_site(
    stations_df: DataFrame, link_km: float = LINK_KM
) -> DataFrame:
    """Assign each located station a ``site`` (the site's lowest station ID) and ``site_size``.

    A site is a connected component of the graph that links stations at most ``link_km`` apart.
    """
    if link_km <= 0:
        raise ValueError("the linking distance must be positive")
    max_chord = chord_length(link_km)
    cube_size = max_chord / math.sqrt(len(AXES))
    points_df = materialize(
        stations_df.select("station", unit_vector().alias("point")).withColumn(
            "cube", _cube_id(cube_size)
        )
    )
    components_df = connected_components(
        _find_linked_cubes(points_df, cube_size, max_chord)
    )
    members_df = materialize(
        points_df.join(components_df.toDF("cube", "component"), "cube", "left").select(
            "station", coalesce("component", "cube").alias("component")
        )
    )
    sites_df = members_df.groupBy("component").agg(
        F.min("station").alias("site"), count("*").alias("site_size")
    )
    return members_df.join(materialize(sites_df), "component").drop("component")


def _cube_id(cube_size: float) -> Column:
    """Return the ID of the grid cube with side length ``cube_size`` that contains ``point``."""
    return concat_ws(",", *[floor(col(f"point.{axis}") / cube_size) for axis in AXES])


def _find_linked_cubes(
    points_df: DataFrame, cube_size: float, max_chord: float
) -> DataFrame:
    """Return the cube pairs ``(a, b)`` that have stations within ``max_chord`` of each other."""
    candidates_df = _find_adjacent_cubes(points_df, cube_size, max_chord)
    link_dfs = []
    while True:
        classified_df = materialize(
            candidates_df.filter(min_box_distance("box_a", "box_b") <= max_chord)
            .withColumn("linked", max_box_distance("box_a", "box_b") <= max_chord)
            .select("a", "b", "part_a", "part_b", "linked")
        )
        link_dfs.append(classified_df.filter("linked").select("a", "b"))
        unresolved_df = classified_df.filter("not linked").join(
            link_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved_df.isEmpty():
            return reduce(DataFrame.union, link_dfs)
        subcubes_df = points_df.groupBy(
            _cube_id(cube_size), _cube_id(cube_size / 2)
        ).agg(bounding_box("point"))
        candidates_df = (
            unresolved_df.selectExpr("a", "b", "part_a as whole_a", "part_b as whole_b")
            .join(subcubes_df.toDF("whole_a", "part_a", "box_a"), "whole_a")
            .join(subcubes_df.toDF("whole_b", "part_b", "box_b"), "whole_b")
        )
        cube_size /= 2


def _find_adjacent_cubes(
    points_df: DataFrame, cube_size: float, max_chord: float
) -> DataFrame:
    """Return candidate cube pairs with bounding boxes, including all pairs within ``max_chord``."""
    cubes_df = points_df.groupBy("cube").agg(bounding_box("point").alias("box"))

    def block_index(coordinate: Column) -> Column:
        return floor(coordinate / cube_size / CUBES_PER_BLOCK)

    exploded_df = cubes_df
    for axis in AXES:
        low = col(f"box.low.{axis}") - max_chord
        high = col(f"box.high.{axis}") + max_chord
        exploded_df = exploded_df.withColumn(
            axis, explode(sequence(block_index(low), block_index(high)))
        )
    indexed_df = cubes_df.withColumns(
        {axis: block_index(col(f"box.low.{axis}")) for axis in AXES}
    )
    return (
        exploded_df.toDF("a", "box_a", *AXES)
        .join(indexed_df.toDF("b", "box_b", *AXES), list(AXES))
        .filter("a < b")
        .selectExpr("a", "b", "a as part_a", "b as part_b", "box_a", "box_b")
    )
