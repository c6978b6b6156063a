"""Exact k-nearest-neighbour search for stations on the sphere, without a cross join.

Stations are indexed in an octree. Each search descends from the coarsest cells, pruning those
that cannot contain a nearest neighbour. Only a few candidate cells remain per search at each
depth, in both dense and sparse regions.
"""

from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    rint,
    row_number,
    when,
)

from ascentry.functions.sphere import (
    AXES,
    bounding_box,
    great_circle_km,
    max_box_distance,
    point_box,
    min_box_distance,
    unit_vector,
)
from ascentry.sources.scratch import materialize

# At depth d, each axis is divided into 2**d intervals. The smallest cells are 12 m wide.
MAX_DEPTH = 20
DEPTHS = (1, *range(3, MAX_DEPTH, 2), MAX_DEPTH)
OCTANTS = [
    x | y << MAX_DEPTH | z << 2 * MAX_DEPTH for x, y, z in product((0, 1), repeat=3)
]
STATIONS_PER_LEAF = 64
# Floating-point tolerance when pruning cells, equivalent to 6 mm on the ground.
CHORD_TOLERANCE = 1e-9
# Distances in kilometres are rounded to this many decimal places to detect ties.
TIE_DECIMALS = 9


def find_nearest_stations(
    origins: DataFrame,
    targets: DataFrame,
    count: int,
    leaf_size: int = STATIONS_PER_LEAF,
) -> DataFrame:
    """Find the ``count`` nearest targets for each origin, excluding the origin itself.

    Ties are broken by lowest station id. Both inputs have one row per ``station``, with ``lat``
    and ``lon``. The result has ``station``, ``neighbour_no``, ``neighbour`` and ``distance_km``.
    """
    # Search for one extra candidate, since an origin may also be a target.
    min_candidates = count + 1
    # Among targets with identical coordinates, only the lowest ids can be selected.
    colocated_rank = row_number().over(
        Window.partitionBy("lat", "lon").orderBy("station")
    )
    targets = (
        targets.withColumn("place_no", colocated_rank)
        .filter(col("place_no") <= min_candidates)
        .withColumn("point", unit_vector())
        .selectExpr("station as neighbour", "lat as to_lat", "lon as to_lon", "point")
    )
    cells = materialize(_build_octree(targets))
    max_stations_by_depth = dict(cells.groupBy("depth").max("stations").collect())

    candidate_cells = origins.select(
        "station", "lat", "lon", explode(lit(OCTANTS)).alias("cell")
    )
    for depth in DEPTHS[1:]:
        candidate_cells = _descend_octree(
            candidate_cells, cells.filter(col("depth") == depth), min_candidates
        )
        if max_stations_by_depth.get(depth, 0) <= leaf_size:
            break

    distance_window = Window.partitionBy("station").orderBy(
        rint(col("distance_km") * 10**TIE_DECIMALS), "neighbour"
    )
    return (
        candidate_cells.join(targets.withColumn("cell", _cell_id(depth)), "cell")
        .filter("station != neighbour")
        .withColumn("distance_km", great_circle_km("lat", "lon", "to_lat", "to_lon"))
        .withColumn("neighbour_no", row_number().over(distance_window))
        .filter(col("neighbour_no") <= count)
        .select("station", "neighbour_no", "neighbour", "distance_km")
    )


def find_nearest_reporting(
    locations: DataFrame, levels: DataFrame, count: int = 3
) -> DataFrame:
    """Find the nearest reporting stations for each located station absent from ``levels``."""
    reporting = levels.select("station").distinct().withColumn("reporting", lit(True))
    stations = materialize(locations.join(reporting, "station", "left"))
    return find_nearest_stations(
        stations.filter("reporting is null"), stations.filter("reporting"), count
    )


def find_neighbours_among(locations: DataFrame, df: DataFrame, count: int) -> DataFrame:
    """Find nearest neighbours among the stations present in both ``locations`` and ``df``."""
    stations = materialize(locations.join(df.select("station").distinct(), "station"))
    return find_nearest_stations(stations, stations, count)


def _cell_id(depth: int | str) -> Column:
    """Return the id of the cell containing ``point``: three axis indices packed into an integer."""
    cells_per_axis = f"shiftleft(1L, {depth})"
    axis_exprs = (
        f"shiftleft(least(floor((point.{axis} + 1) / 2 * {cells_per_axis}), {cells_per_axis} - 1), "
        f"{MAX_DEPTH * axis_index})"
        for axis_index, axis in enumerate(AXES)
    )
    return expr(" | ".join(axis_exprs))


def _build_octree(targets: DataFrame) -> DataFrame:
    """Return non-empty cells at each depth with their parent, station count and bounding box."""
    depth_pairs = ", ".join(
        f"struct({a} as above, {d} as depth)" for a, d in pairwise(DEPTHS)
    )
    return (
        targets.selectExpr("point", f"inline(array({depth_pairs}))")
        .groupBy(
            "depth", _cell_id("above").alias("parent"), _cell_id("depth").alias("child")
        )
        .agg(F.count("*").alias("stations"), bounding_box("point").alias("box"))
    )


def _descend_octree(
    candidate_cells: DataFrame, children: DataFrame, min_candidates: int
) -> DataFrame:
    """Expand each origin's candidate cells into their children and prune those out of range.

    Cells are accumulated in order of maximum distance until they contain ``min_candidates``
    stations, which gives an upper bound on the search radius. Cells whose minimum distance
    exceeds that radius are pruned.
    """
    distance_window = Window.partitionBy("station").orderBy("far")
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidate_cells.withColumn("origin", point_box(unit_vector()))
        .join(children, col("cell") == col("parent"))
        .withColumn("near", min_box_distance("origin", "box"))
        .withColumn("far", max_box_distance("origin", "box"))
        .withColumn("enough", F.sum("stations").over(distance_window) >= min_candidates)
        .withColumn("radius", F.min(when(col("enough"), col("far"))).over(full_window))
        .filter(isnull("radius") | (col("near") <= col("radius") + CHORD_TOLERANCE))
        .select("station", "lat", "lon", col("child").alias("cell"))
    )
