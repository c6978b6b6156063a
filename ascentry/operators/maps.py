"""Interpolate each cycle's station readings onto a regular grid using Cressman weighting."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from ascentry.functions.sphere import EARTH_RADIUS_KM, great_circle_km
from ascentry.functions.times import cycle_number, cycle_start, is_synoptic
from ascentry.operators.quality import null_if_out_of_range
from ascentry.sources.scratch import materialize

MAP_MEASURES = ("gph", "t")


def interpolate_cycle_maps(
    levels: DataFrame,
    locations: DataFrame,
    pressure: float = 500.0,
    step: float = 2.5,
    radius_km: float = 500.0,
) -> DataFrame:
    """Compute the weighted ``estimate`` and ``stations`` count per cycle, measure and grid point.

    A station's value is the mean of its distinct in-range readings at ``pressure``. Grid points
    are ``step`` degrees apart and exclude the poles. Points with no station closer than
    ``radius_km`` are omitted.
    """
    station_means = (
        levels.filter((col("pressure") == pressure) & is_synoptic())
        .withColumn("cycle", cycle_start(cycle_number()))
        .unpivot(
            ["station", "cycle"],
            [null_if_out_of_range(n).alias(n) for n in MAP_MEASURES],
            "measure",
            "value",
        )
        .dropna()
        .distinct()
        .groupBy("station", "cycle", "measure")
        .agg(avg("value").alias("value"))
    )
    weighted_mean = F.sum(col("weight") * col("value")) / F.sum("weight")
    return (
        station_means.join(
            materialize(grid_weights(locations, step, radius_km)), "station"
        )
        .groupBy("cycle", "measure", "lat", "lon")
        .agg(count("*").alias("stations"), weighted_mean.alias("estimate"))
    )


def grid_weights(locations: DataFrame, step: float, radius_km: float) -> DataFrame:
    """Compute each station's Cressman ``weight`` at the grid points within ``radius_km``."""
    if step <= 0 or not (90 / step).is_integer():
        raise ValueError("the grid's step must divide 90 degrees")
    steps_to_pole = round(90 / step)
    radius_deg = math.degrees(radius_km / EARTH_RADIUS_KM)
    row_indices = sequence(
        floor((locations.lat - radius_deg) / step),
        ceil((locations.lat + radius_deg) / step),
    )
    # Longitude half-width of the spherical cap, in degrees. Only valid if it contains no pole.
    half_width = degrees(asin(math.sin(math.radians(radius_deg)) / cos(radians("lat"))))
    column_indices = when(
        F.abs("lat") + radius_deg < 90 - step,
        sequence(
            floor((locations.lon - half_width) / step),
            ceil((locations.lon + half_width) / step),
        ),
    ).otherwise(sequence(lit(1), lit(4 * steps_to_pole)))
    distance_sq = great_circle_km("station_lat", "station_lon", "lat", "lon") ** 2
    return (
        locations.withColumn("row", explode(row_indices))
        .withColumn("column", explode(column_indices))
        .filter(F.abs("row") < steps_to_pole)
        .withColumnsRenamed({"lat": "station_lat", "lon": "station_lon"})
        .withColumn("lat", col("row") * step)
        .withColumn(
            "lon",
            pmod(col("column") + 2 * steps_to_pole, 4 * steps_to_pole) * step - 180,
        )
        .withColumn(
            "weight", (radius_km**2 - distance_sq) / (radius_km**2 + distance_sq)
        )
        .filter("weight > 0")
        .select("station", "lat", "lon", "weight")
    )
