"""Detect the tropopause as the lowest point that meets the lapse-rate criterion.

A *point* is a pressure level of at most 500 hPa, with the mean of its distinct (height,
temperature) pairs. One point is *above* another if it has lower pressure and greater height. A
point qualifies if the profile extends at least 2 km above it, and the lapse rate is at most
2 °C per km both to the next point and to every point within those 2 km.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from ascentry.operators.groups import route_by_group_size, repartition_by_keys
from ascentry.operators.quality import RANGE_RULES
from ascentry.schemas import LAUNCH_KEY
from ascentry.sources.scratch import materialize

MAX_TROPOPAUSE_PRESSURE = 500.0
MAX_LAPSE = 0.002
LAPSE_SLACK = 1e-9
DEPTH = 2000.0
# The local array-based search compares points pairwise, so it is limited to small launches.
MAX_LAUNCH_ROWS = 2000
PRUNING_LAYER_METRES = 200.0
KEY = list(LAUNCH_KEY)


def tropopause_heights(
    levels: DataFrame, max_group_rows: int = MAX_LAUNCH_ROWS, tried_at_once: int = 32
) -> DataFrame:
    """Return each launch's tropopause ``pressure``, ``gph`` and ``t``, or nulls if it has none."""
    is_valid = expr(
        " and ".join(RANGE_RULES[name] for name in ("pressure", "gph", "t"))
    )
    reading = when(
        is_valid & (col("pressure") <= MAX_TROPOPAUSE_PRESSURE), _point_struct(col)
    )
    tropopauses = route_by_group_size(
        levels.select(*KEY, reading.alias("reading")).select(*KEY, "reading.*"),
        KEY,
        lambda df: _search_local(_build_profile_points(repartition_by_keys(df, *KEY))),
        lambda df: _search_distributed(
            materialize(_build_profile_points(df)), tried_at_once
        ),
        max_group_rows,
    )
    return tropopauses.select(*KEY, "point.*")


def _point_struct(col_fn) -> Column:
    return struct("pressure", col_fn("gph").alias("gph"), col_fn("t").alias("t"))


def _build_profile_points(readings: DataFrame) -> DataFrame:
    """Aggregate readings into points. Invalid ones become one null point, so no launch is lost."""
    point = when(isnotnull("pressure"), _point_struct(avg)).alias("point")
    return readings.distinct().groupBy(*KEY, "pressure").agg(point).drop("pressure")


def _is_above(base: Column, other: Column) -> Column:
    return (other.pressure < base.pressure) & (other.gph > base.gph)


def _is_far_above(base: Column, other: Column) -> Column:
    return _is_above(base, other) & (other.gph - base.gph >= DEPTH)


def _exceeds_lapse_rate(base: Column, other: Column) -> Column:
    return base.t - other.t > MAX_LAPSE * (other.gph - base.gph) + LAPSE_SLACK


def _disqualifies(base: Column, other: Column) -> Column:
    return (
        _is_above(base, other)
        & (other.gph - base.gph <= DEPTH)
        & _exceeds_lapse_rate(base, other)
    )


def _search_local(points: DataFrame) -> DataFrame:
    def qualifies(base: Column) -> Column:
        return (
            ~exists("upward", lambda p: _disqualifies(base, p))
            & exists("upward", lambda p: _is_far_above(base, p))
            & ~_exceeds_lapse_rate(
                base, get(F.filter("upward", lambda p: _is_above(base, p)), 0)
            )
        )

    null_point = lit(None).cast(points.schema["point"].dataType)
    first_match = aggregate(
        "upward", null_point, lambda acc, p: coalesce(acc, when(qualifies(p), p))
    )
    sorted_points = sort_array(collect_list("point"), asc=False)
    launches = points.groupBy(*KEY).agg(sorted_points.alias("upward"))
    return launches.select(*KEY, first_match.alias("point"))


def _search_distributed(points: DataFrame, tried_at_once: int) -> DataFrame:
    """Prune most candidates cheaply, then evaluate the rest bottom-up in small batches.

    Pruning compares each point with the ``witnesses``: the coldest point in each thin layer, after
    adjusting for height. Heights are bounded, so the number of witnesses per launch is too, yet
    they eliminate nearly every candidate that a full pairwise comparison would.
    """
    point = col("point")
    candidate = col("candidate")
    valid_points = points.filter(point.isNotNull())
    layers = valid_points.groupBy(*KEY, floor(point.gph / PRUNING_LAYER_METRES)).agg(
        min_by(point, point.t + MAX_LAPSE * point.gph).alias("witness"),
        F.max(point.gph).alias("top"),
    )
    launches = layers.groupBy(*KEY).agg(
        collect_list("witness").alias("witnesses"), F.max("top").alias("top")
    )
    is_disqualified = exists("witnesses", lambda witness: _disqualifies(point, witness))
    is_candidate = (col("top") - point.gph >= DEPTH) & ~is_disqualified
    pending = valid_points.join(materialize(launches), KEY).filter(is_candidate)
    pending = materialize(pending.select(*KEY, point.alias("candidate")))

    rank = row_number().over(Window.partitionBy(*KEY).orderBy(candidate.desc()))
    next_above = F.max(when(_is_above(candidate, point), point))
    is_stable = ~bool_or(_disqualifies(candidate, point)) & ~_exceeds_lapse_rate(
        candidate, next_above
    )
    qualifies = bool_or(_is_far_above(candidate, point)) & is_stable
    results = [points.select(*KEY, when(lit(False), point).alias("point"))]
    while not pending.isEmpty():
        batch = materialize(
            pending.withColumn("place", rank).filter(f"place <= {tried_at_once}")
        )
        evaluated = (
            valid_points.join(batch, KEY)
            .groupBy(*KEY, candidate)
            .agg(qualifies.alias("qualifies"))
        )
        results.append(
            materialize(
                evaluated.filter("qualifies").select(*KEY, candidate.alias("point"))
            )
        )
        unresolved = pending.join(results[-1], KEY, "left_anti")
        pending = materialize(unresolved.join(batch, [*KEY, "candidate"], "left_anti"))
    return (
        reduce(DataFrame.union, results).groupBy(*KEY).agg(F.max(point).alias("point"))
    )
