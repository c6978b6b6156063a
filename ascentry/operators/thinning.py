"""Simplify profiles to the significant levels needed to reconstruct them within a tolerance.

All points are initially kept. Each round takes every other kept point as a candidate, and drops it
if linear interpolation between its kept neighbours (the anchors) matches all readings between them
within the tolerance. Anchors are never candidates in the same round, so the decisions are
independent. Rounds alternate between odd and even points until no more can be dropped.

Normal-sized profiles are thinned in batches within tasks. An oversized launch is first thinned
locally in pressure slices, then by distributed rounds across the slices, so no task has to hold the
entire launch.
"""

import sys
from collections.abc import Iterator, Mapping
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    expr,
    floor,
    inline,
    row_number,
    struct,
    when,
)

from ascentry.operators.ascent import AscentWindow
from ascentry.operators.groups import (
    MAX_GROUP_ROWS,
    route_by_group_size,
    repartition_by_keys,
)
from ascentry.operators.quality import RANGE_RULES
from ascentry.schemas import LAUNCH_KEY, LEVEL_KEY
from ascentry.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Valid range and maximum interpolation error (°C, m/s) for each measure.
POSSIBLE = {
    "t": RANGE_RULES["t"],
    "td": "td between -150 and 60",
    "wspd": RANGE_RULES["wspd"],
}
ALLOWED_ERRORS = {"t": 1.0, "td": 2.0, "wspd": 5.0}
# Absorbs floating-point rounding when an error is exactly equal to the tolerance.
SLACK = 1e-10
SLICE_HPA = 1.0
PROFILE = (*LAUNCH_KEY, "measure")
POINT = (*PROFILE, "pressure", "reading", "allowed", "kept")


def significant_levels(
    levels: DataFrame,
    allowed_errors: Mapping[str, float] = ALLOWED_ERRORS,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the ``reading`` and a ``kept`` flag per launch, ``measure`` and ``pressure``.

    A reading is the mean of the distinct valid values. Each profile keeps both endpoints, and
    linear interpolation in log-pressure between its kept points matches every reading within the
    measure's tolerance. Dropping any one of the kept points would violate these guarantees.
    """
    reading_structs = [
        expr(
            f"struct('{m}' as measure, if({POSSIBLE[m]}, {m}, null) as value, {tol}D as allowed)"
        )
        for m, tol in allowed_errors.items()
    ]

    def build_points(df: DataFrame) -> DataFrame:
        values = df.select(*LEVEL_KEY, inline(array(*reading_structs))).filter(
            "value is not null"
        )
        by_pressure = values.distinct().groupBy(*PROFILE, "pressure", "allowed")
        return by_pressure.agg(avg("value").alias("reading"))

    def thin_small_groups(df: DataFrame) -> DataFrame:
        return _thin_local(build_points(repartition_by_keys(df, *LAUNCH_KEY)), *PROFILE)

    def thin_large_groups(df: DataFrame) -> DataFrame:
        sliced = build_points(df).withColumn(
            "slice", floor(col("pressure") / SLICE_HPA)
        )
        return _thin_distributed(_thin_local(sliced, *PROFILE, "slice"))

    df = levels.filter(RANGE_RULES["pressure"]).select(*LEVEL_KEY, *allowed_errors)
    thinned = route_by_group_size(
        df, LAUNCH_KEY, thin_small_groups, thin_large_groups, max_group_rows
    )
    return thinned.drop("allowed")


def thin(
    x: np.ndarray, y: np.ndarray, tolerance: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the keep mask for concatenated curves; ``is_start`` flags each curve's first point."""
    kept = np.ones(len(x), bool)
    indices = np.arange(len(x))
    is_endpoint = is_start | np.roll(is_start, -1)
    curve_start = np.maximum.accumulate(indices * is_start)
    parities = cycle((1, 0))
    idle_rounds = 0
    while idle_rounds < 2:
        rank = np.cumsum(kept)
        is_candidate = (
            kept & ~is_endpoint & ((rank - rank[curve_start]) % 2 == next(parities))
        )
        anchors = np.flatnonzero(kept & ~is_candidate)
        segment = np.cumsum(kept & ~is_candidate) - 1
        lo = anchors[segment]
        hi = np.append(anchors[1:], anchors[-1])[segment]
        with np.errstate(invalid="ignore", divide="ignore"):
            interpolated = y[lo] + (y[hi] - y[lo]) * (x - x[lo]) / (x[hi] - x[lo])
        in_tolerance = (np.abs(y - interpolated) <= tolerance + SLACK) | (indices == lo)
        dropped = is_candidate & np.logical_and.reduceat(in_tolerance, anchors)[segment]
        kept = kept & ~dropped
        idle_rounds = 0 if dropped.any() else idle_rounds + 1
    return kept


def _thin_local(points: DataFrame, *curve_key: str) -> DataFrame:
    is_start = (
        row_number().over(Window.partitionBy(*curve_key).orderBy("pressure")) == 1
    )
    ordered = points.withColumn("opens", is_start).sortWithinPartitions(
        *curve_key, "pressure"
    )
    ordered = ordered.select(*POINT[:-1], "opens")
    return ordered.mapInArrow(_thin_batches, ordered.toDF(*POINT).schema.toNullable())


def _thin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for curves in _iter_complete_curves(batches):
        pressure, *other_cols = (
            column.to_numpy() for column in curves.columns[len(PROFILE) :]
        )
        kept = pa.array(thin(np.log(pressure), *other_cols))
        yield from curves.drop_columns("opens").append_column("kept", kept).to_batches()


def _iter_complete_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        if len(starts := np.flatnonzero(batch["opens"].to_numpy(zero_copy_only=False))):
            yield from filter(
                len, [pa.Table.from_batches([*buffer, batch[: starts[-1]]])]
            )
            buffer, batch = [], batch[starts[-1] :]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _thin_distributed(points: DataFrame) -> DataFrame:
    # Pack the measure into the station column so that each profile gets its own launch key.
    points = points.withColumn("station", struct("station", "measure"))
    parities, idle_rounds = cycle((1, 0)), 0
    while idle_rounds < 2:
        points = materialize(_run_thinning_round(points.select(*POINT), next(parities)))
        idle_rounds = idle_rounds + 1 if points.filter("dropped").isEmpty() else 0
    return points.withColumn("station", col("station.station")).select(*POINT)


def _run_thinning_round(points: DataFrame, parity: int) -> DataFrame:
    window = AscentWindow(SLICE_HPA)
    pressure = col("pressure")
    anchor = when(expr("kept and not tried"), struct("height", "pressure", "reading"))
    points = window.sum_below(
        points.withColumn("height", -pressure), number=expr("int(kept)")
    )
    points = points.withColumn("tried", expr(f"kept and number % 2 = {parity}"))
    points = window.greatest_below(points, a=anchor).withColumn("height", pressure)
    points = materialize(window.greatest_below(points, b=anchor))

    # Endpoints have no anchor on one side, so their error is null and they are never dropped.
    fraction = (
        "try_divide(ln(pressure) - ln(a.pressure), ln(b.pressure) - ln(a.pressure))"
    )
    error = expr(f"abs(reading - a.reading - (b.reading - a.reading) * {fraction})")
    in_tolerance = (error <= col("allowed") + SLACK).eqNullSafe(True)
    segments = points.filter("tried or not kept").groupBy(*LAUNCH_KEY, "a")
    candidate = F.max(when(col("tried"), pressure)).alias("pressure")
    redundant = (
        segments.agg(candidate, bool_and(in_tolerance).alias("dropped"))
        .filter("dropped")
        .drop("a")
    )
    flagged = points.join(redundant, list(LEVEL_KEY), "left")
    return flagged.select(
        *POINT[:-1], expr("kept and dropped is null as kept"), "dropped"
    )
