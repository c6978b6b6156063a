"""Find each launch's analogs: the earlier launches, at any station, with the most similar profile.

This is an exact nearest-neighbour search that compares few pairs. Profiles are partitioned into
cells by similarity. Each launch first searches one nearby cell, which gives an upper bound on the
distance to its analogs. It then searches only the cells that have a bounding box within that radius
and contain an old enough launch. Tasks apply the same pruning within a cell, so the cost stays near
O(n log n) even when there are too many launches to keep the cells small.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    forall,
    greatest,
    isnull,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ascentry.clock import MICROSECOND
from ascentry.models.boxes import (
    BoxTree,
    to_point_matrix,
    find_nearest_neighbours,
    split,
)
from ascentry.operators.thinning import POSSIBLE
from ascentry.schemas import LAUNCH_KEY
from ascentry.sources.scratch import materialize

# The (measure, pressure in hPa) pairs that make up a profile.
PROFILE = (("t", 850), ("t", 700), ("t", 500), ("t", 300), ("td", 850), ("td", 700))
# A point is a profile followed by a timestamp.
WIDTH = len(PROFILE) + 1
CELL_LAUNCHES = 4096
# Cell bounding boxes are broadcast to every executor, so cap them at 2 ** 16 cells (16 MB).
MAX_DEPTH = 16
SAMPLE_PER_CELL = 16
# Target number of queries per salt bucket (lane), or the cell's launch count if that is larger.
LANE_VISITS = 32_768
FOUND = (
    "station string, obs_time timestamp, analog_station string, analog_time timestamp, "
    "distance double"
)


def find_analog_launches(
    levels: DataFrame,
    count: int = 5,
    min_age: timedelta = timedelta(hours=240),
    cell_launches: int = CELL_LAUNCHES,
) -> DataFrame:
    """Return each launch's ``count`` nearest neighbours that are at least ``min_age`` older.

    Only launches with a complete profile are considered. ``distance`` is Euclidean, in °C.
    ``analog_no`` starts at 1, with ties broken by the earlier ``analog_time`` and then the lower
    ``analog_station``. A launch has fewer than ``count`` rows only if too few launches are old
    enough. ``cell_launches`` affects performance only, never the result.
    """
    if count < 1 or min_age <= timedelta(0):
        raise ValueError("count and min_age must be positive")
    profiles = materialize(launch_profiles(levels))
    infinity = lit(np.inf)
    num_launches = profiles.count()
    depth = min((num_launches // cell_launches).bit_length(), MAX_DEPTH)

    def broadcast_tree(tree: BoxTree) -> Broadcast:
        # Broadcast plain arrays so executors can deserialize them without this package installed.
        return levels.sparkSession.sparkContext.broadcast(vars(tree))

    def to_point(time: Column) -> Column:
        return array_append("profile", time.cast("double")).alias("point")

    # Among launches with identical profiles, only the earliest ``count`` can be analogs.
    candidates = _first(
        profiles, count, Window.partitionBy("profile").orderBy("obs_time", "station")
    )
    cell = _assign_cell(
        broadcast_tree(_build_tree_from_sample(profiles, num_launches, depth)),
        to_point(infinity),
    )
    candidates = materialize(
        candidates.select(*LAUNCH_KEY, to_point(unix_micros("obs_time")), cell)
    )
    tree = broadcast_tree(_compute_cell_bounds(candidates, depth, count))

    queries = profiles.select(
        *LAUNCH_KEY, to_point(unix_micros("obs_time") - min_age // MICROSECOND)
    )
    queries = materialize(queries.select("*", _assign_cell(tree, col("point"))))
    initial_matches = materialize(
        _search_cells(queries.withColumn("radius", infinity), candidates, count)
    )
    radius = when(F.count("*") == count, F.max("distance")).alias("radius")
    with_radius = queries.join(
        initial_matches.groupBy(*LAUNCH_KEY).agg(radius), list(LAUNCH_KEY), "left"
    )
    with_radius = with_radius.withColumn("radius", coalesce("radius", infinity))
    cell_queries = with_radius.withColumn(
        "cell", explode(array_remove(_cells_within_radius(tree), col("cell")))
    )
    matches = initial_matches.union(
        _search_cells(materialize(cell_queries), candidates, count)
    )

    window = Window.partitionBy(*LAUNCH_KEY).orderBy(
        "distance", "analog_time", "analog_station"
    )
    return _first(matches, count, window).selectExpr(
        *LAUNCH_KEY, "place as analog_no", "analog_station", "analog_time", "distance"
    )


def launch_profiles(levels: DataFrame) -> DataFrame:
    """Return launches with a complete ``PROFILE``, averaging each component's distinct values."""
    value_exprs = [
        f"if(pressure = {hpa} and {POSSIBLE[name]}, {name}, null)"
        for name, hpa in PROFILE
    ]
    readings = (
        levels.where(col("pressure").isin([hpa for _, hpa in PROFILE]))
        .selectExpr(
            *LAUNCH_KEY,
            f"posexplode(array({', '.join(value_exprs)})) as (place, value)",
        )
        .where("value is not null")
        .distinct()
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    means = (
        f"round(avg(value) filter (where place = {i}), 10)" for i in range(len(PROFILE))
    )
    profiles = readings.groupBy(*LAUNCH_KEY).agg(
        array(*map(expr, means)).alias("profile")
    )
    return profiles.where(forall("profile", lambda value: value.isNotNull()))


def _first(rows: DataFrame, count: int, window: WindowSpec) -> DataFrame:
    return rows.withColumn("place", F.row_number().over(window)).where(
        col("place") <= count
    )


def _build_tree_from_sample(
    profiles: DataFrame, num_launches: int, depth: int
) -> BoxTree:
    """Derive cell boundaries from a bounded sample. They are used only for partitioning."""
    sample_size = SAMPLE_PER_CELL << depth
    sampled_df = profiles.where(
        pmod(xxhash64(*LAUNCH_KEY), num_launches // sample_size + 1) == 0
    )
    sample = to_point_matrix(
        sampled_df.select("profile").limit(sample_size).toArrow()["profile"],
        len(PROFILE),
    )
    # An undersized sample is repeated, which leaves some cells empty but is harmless.
    points = np.c_[
        np.resize(sample, (sample_size, len(PROFILE))), np.zeros(sample_size)
    ]
    # Tile the space: assigning outliers to the nearest sample box would make the cells overlap.
    return BoxTree.around(points, split(points, depth), wanted=1).tiled()


def _compute_cell_bounds(candidates: DataFrame, depth: int, count: int) -> BoxTree:
    """Build a tree from each cell's actual bounding box and the time of its count-th launch.

    Collects one row per cell to the driver.
    """
    axes = [col("point")[axis] for axis in range(WIDTH)]
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy("obs_time"))
    cells = candidates.withColumn("place", row_number).groupBy("cell")
    cells = cells.agg(
        array(*map(F.min, axes)).alias("lows"),
        array(*map(F.max, axes)).alias("highs"),
        F.min(when(col("place") == count, axes[-1]).otherwise(np.inf)).alias("ready"),
    ).toArrow()
    lows = np.full((2**depth, WIDTH), np.inf)
    ready_times = np.full(2**depth, np.inf)
    highs, cell_ids = -lows, cells["cell"].to_numpy()
    lows[cell_ids], highs[cell_ids] = (
        to_point_matrix(cells[bound], WIDTH) for bound in ("lows", "highs")
    )
    ready_times[cell_ids] = cells["ready"].to_numpy()
    return BoxTree.above(lows, highs, ready_times)


def _assign_cell(tree: Broadcast, point: Column) -> Column:
    def find_cell(points: pa.Array) -> pa.Array:
        return pa.array(BoxTree(**tree.value).home(to_point_matrix(points, WIDTH)))

    return arrow_udf(find_cell, "long")(point).alias("cell")


def _cells_within_radius(tree: Broadcast) -> Column:
    def find_cells(points: pa.Array, radii: pa.Array) -> pa.Array:
        query_idx, cells = BoxTree(**tree.value).within(
            to_point_matrix(points, WIDTH), radii.to_numpy()
        )
        offsets = np.searchsorted(query_idx, np.arange(len(points) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), cells)

    return arrow_udf(find_cells, "array<long>")("point", "radius")


def _search_cells(
    cell_queries: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return the nearest candidates within the cell for each (query, cell) row.

    To handle skew, queries in hot cells are salted and the candidates replicated for each salt.
    """
    schema = to_arrow_schema(StructType.fromDDL(FOUND))

    def search(rows: pa.Table) -> pa.Table:
        query_rows, candidate_rows = (
            rows.filter(predicate(rows["radius"]))
            for predicate in (pc.is_valid, pc.is_null)
        )
        candidate_rows = candidate_rows.sort_by(
            [("obs_time", "ascending"), ("station", "ascending")]
        )
        queries, points = (
            to_point_matrix(table["point"], WIDTH)
            for table in (query_rows, candidate_rows)
        )
        query_idx, distance, analog_idx = find_nearest_neighbours(
            queries, query_rows["radius"].to_numpy(), points, count
        ).T
        matched = query_rows.take(query_idx.astype(int)), candidate_rows.take(
            analog_idx.astype(int)
        )
        columns = [table[name] for table in matched for name in LAUNCH_KEY]
        return pa.table([*columns, distance], schema=schema)

    combined = cell_queries.unionByName(candidates, allowMissingColumns=True)
    is_candidate = isnull("radius")
    num_salts = ceil(
        F.count("radius") / greatest(count_if(is_candidate), lit(LANE_VISITS))
    )
    cells = combined.groupBy("cell").agg(
        when(bool_or(is_candidate), num_salts).alias("lanes")
    )
    query_salt = array(pmod(xxhash64(*LAUNCH_KEY), "lanes"))
    salt = explode(
        when(is_candidate, expr("sequence(0, lanes - 1)")).otherwise(query_salt)
    )
    salted = combined.join(materialize(cells.where("lanes > 0")), "cell").withColumn(
        "lane", salt
    )
    # Cells are small but CPU-heavy, so set the partition count to stop AQE coalescing them by size.
    num_partitions = int(
        cell_queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    grouped = salted.repartition(num_partitions, "cell", "lane").groupBy("cell", "lane")
    return grouped.applyInArrow(search, FOUND)
