"""Reconstruct balloon trajectories from wind readings to estimate where each reading was taken."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, struct

from ascentry.functions.air import wind_components
from ascentry.functions.sphere import destination_point
from ascentry.operators.ascent import AscentWindow, apply_along_ascents
from ascentry.operators.groups import MAX_GROUP_ROWS
from ascentry.operators.quality import RANGE_RULES
from ascentry.schemas import LAUNCH_KEY
from ascentry.sources.scratch import materialize_lookup_table

SLICE_METRES = 10.0
WIND_READING_COLUMNS = ("gph", "wspd", "wdir")


def balloon_drift(
    levels: DataFrame,
    station_locations: DataFrame,
    rise_rate: float = 5.0,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute elapsed time, displacement and position per launch and height with a wind reading.

    The balloon starts at the lowest such height and rises at ``rise_rate`` m/s. Between two heights
    it moves with the mean of their winds. ``lat`` and ``lon`` are null for stations missing from
    ``station_locations``. Out-of-range and duplicate readings are dropped.
    """
    previous, gph = col("below"), col("gph")
    east_wind, north_wind = wind_components(col("wspd"), col("wdir"))
    segment_seconds = (gph - previous.gph) / rise_rate
    displacements = {
        f"{axis}_km": coalesce(
            segment_seconds * (previous[axis] + col(axis)) / 2 / 1000, lit(0.0)
        )
        for axis in ("east", "north")
    }

    def compute_trajectories(df: DataFrame, ascent_window: AscentWindow) -> DataFrame:
        by_height = df.distinct().groupBy(*LAUNCH_KEY, "gph")
        points = by_height.agg(
            avg(east_wind).alias("east"), avg(north_wind).alias("north")
        )
        points = ascent_window.greatest_below(
            points.withColumn("height", gph),
            below=struct("gph", "east", "north"),
            depth=-gph,
        )
        return ascent_window.sum_below(points, **displacements).select(
            *LAUNCH_KEY,
            "gph",
            coalesce((gph + col("depth")) / rise_rate, lit(0.0)).alias("elapsed_s"),
            *[(col(name) + delta).alias(name) for name, delta in displacements.items()],
        )

    winds = levels.filter(
        " and ".join(RANGE_RULES[name] for name in WIND_READING_COLUMNS)
    )
    winds = winds.select(*LAUNCH_KEY, *WIND_READING_COLUMNS)
    trajectories = apply_along_ascents(
        winds, compute_trajectories, SLICE_METRES, max_group_rows
    )
    lat, lon = destination_point("lat", "lon", "east_km", "north_km")
    return trajectories.join(
        materialize_lookup_table(station_locations), "station", "left"
    ).withColumns({"lat": lat, "lon": lon})
