"""Detect inversions: layers where temperature increases with height, trapping fog and pollution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct, when

from ascentry.operators.ascent import AscentWindow, apply_along_ascents
from ascentry.operators.groups import MAX_GROUP_ROWS
from ascentry.operators.quality import RANGE_RULES
from ascentry.schemas import LAUNCH_KEY

SLICE_METRES = 10.0
READING_COLUMNS = ("gph", "t")
# Temperatures are rounded to this many decimals so that summation order cannot affect comparisons.
DECIMALS = 6


def temperature_inversions(
    levels: DataFrame, min_strength: float = 0.5, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return one row per contiguous layer of a launch in which temperature increases with height.

    Each row has the height and temperature of the layer's base and top. A layer is kept if its
    ``strength``, the temperature increase from base to top, is at least ``min_strength`` degrees
    Celsius. It is ``surface_based`` if it starts at the launch's lowest reading. The whole profile
    is searched, including the stratosphere.

    Distinct temperatures at the same height are averaged, and an unchanged temperature ends a layer.
    Readings with a missing or out-of-range height or temperature are dropped.
    """
    previous = col("below")
    reading = struct(*READING_COLUMNS)
    is_warming = (col("t") > previous.t).eqNullSafe(True)
    candidate_base = when(
        ~is_warming, struct(*READING_COLUMNS, previous.isNull().alias("surface_based"))
    )

    def find_layers(df: DataFrame, ascent_window: AscentWindow) -> DataFrame:
        by_height = df.distinct().groupBy(*LAUNCH_KEY, "gph")
        points = by_height.agg(F.round(avg("t"), DECIMALS).alias("t"))
        points = ascent_window.greatest_below(
            points.withColumn("height", col("gph")), below=reading
        )
        warming_points = ascent_window.greatest_below(
            points, base=candidate_base
        ).filter(is_warming)
        return warming_points.groupBy(
            *LAUNCH_KEY, "base.gph", "base.t", "base.surface_based"
        ).agg(F.max("gph").alias("top_gph"), F.max("t").alias("top_t"))

    readings = levels.filter(
        " and ".join(RANGE_RULES[name] for name in READING_COLUMNS)
    )
    readings = readings.select(*LAUNCH_KEY, *READING_COLUMNS)
    layers = apply_along_ascents(
        readings, find_layers, SLICE_METRES, max_group_rows
    ).select(
        *LAUNCH_KEY,
        col("gph").alias("base_gph"),
        "top_gph",
        col("t").alias("base_t"),
        "top_t",
        F.round(col("top_t") - col("t"), DECIMALS).alias("strength"),
        "surface_based",
    )
    return layers.filter(col("strength") >= min_strength)
