"""Wind shear and storm-relative helicity per launch, which indicate potential storm rotation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    hypot,
    least,
    lit,
    struct,
    when,
)

from ascentry.functions.air import wind_components
from ascentry.operators.ascent import AscentWindow, apply_along_ascents
from ascentry.operators.drift import SLICE_METRES, WIND_READING_COLUMNS
from ascentry.operators.groups import MAX_GROUP_ROWS
from ascentry.operators.quality import RANGE_RULES
from ascentry.schemas import LAUNCH_KEY

# Deviation (m/s) of a right-moving supercell from the mean wind (Bunkers et al., 2000).
STORM_MOTION_DEVIATION = 7.5
# Below this magnitude (m/s), the shear has no meaningful direction.
MIN_SHEAR = 0.001
BELOW_GROUND_HEIGHT = -1000.0


def storm_wind_shear(
    levels: DataFrame,
    shear_depth: float = 6000.0,
    helicity_depth: float = 3000.0,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute the bulk ``shear``, storm motion and storm-relative ``helicity`` of each launch.

    Depths are measured from the lowest wind reading, and winds are linearly interpolated between
    heights. The shear (m/s) is the vector wind difference over ``shear_depth``. Storm motion
    (``storm_u`` eastward, ``storm_v`` northward) is that layer's mean wind, offset by
    ``STORM_MOTION_DEVIATION`` to the right of the shear vector. The helicity (m^2/s^2) is
    integrated over the inflow layer of depth ``helicity_depth``.

    All four values are null if the wind profile is shallower than ``shear_depth``, and the last
    three if the shear is negligible. Out-of-range readings are ignored and duplicates count once.
    """
    if not 0 < helicity_depth <= shear_depth:
        raise ValueError("helicity_depth must be positive and at most shear_depth")
    wind_u, wind_v = wind_components(col("wspd"), col("wdir"))
    below = col("below")
    ground_height = -col("depth")

    def clip_layer(depth: float) -> tuple[Column, Column, Column]:
        """Clip the layer below a point to ``depth`` and return its thickness and u and v deltas."""
        top = least("gph", ground_height + depth)
        thickness = when(top > below.gph, top - below.gph)
        fraction = thickness / (col("gph") - below.gph)
        return (
            thickness,
            fraction * (col("u") - below.u),
            fraction * (col("v") - below.v),
        )

    thickness, shear_du, shear_dv = clip_layer(shear_depth)
    _, helicity_du, helicity_dv = clip_layer(helicity_depth)
    # Helicity is linear in storm motion, so all its terms can be summed in a single pass.
    layer_terms = {
        "shear_u": shear_du,
        "shear_v": shear_dv,
        "mean_u": thickness * (below.u + shear_du / 2) / shear_depth,
        "mean_v": thickness * (below.v + shear_dv / 2) / shear_depth,
        "low_u": helicity_du,
        "low_v": helicity_dv,
        "at_rest": helicity_du * below.v - helicity_dv * below.u,
    }

    def aggregate_profile(df: DataFrame, ascent: AscentWindow) -> DataFrame:
        by_height = df.distinct().groupBy(*LAUNCH_KEY, "gph")
        points_df = by_height.agg(avg(wind_u).alias("u"), avg(wind_v).alias("v"))
        points_df = points_df.withColumn(
            "height", coalesce("gph", lit(BELOW_GROUND_HEIGHT))
        )
        points_df = ascent.greatest_below(
            points_df, below=struct("gph", "u", "v"), depth=-col("gph")
        )
        is_deep_enough = (F.max("gph") - F.min("gph") >= shear_depth).alias(
            "deep_enough"
        )
        totals = [F.sum(term).alias(name) for name, term in layer_terms.items()]
        return points_df.groupBy(*LAUNCH_KEY).agg(is_deep_enough, *totals)

    # Rows without a valid wind collapse to one null point, which keeps their launch in the result.
    has_wind = expr(" and ".join(RANGE_RULES[name] for name in WIND_READING_COLUMNS))
    winds_df = levels.select(
        *LAUNCH_KEY, *[when(has_wind, col(n)).alias(n) for n in WIND_READING_COLUMNS]
    )
    deviation_scale = when(
        col("shear") >= MIN_SHEAR, STORM_MOTION_DEVIATION / col("shear")
    )
    return (
        apply_along_ascents(winds_df, aggregate_profile, SLICE_METRES, max_group_rows)
        .withColumn("shear", when(col("deep_enough"), hypot("shear_u", "shear_v")))
        .withColumn("storm_u", col("mean_u") + deviation_scale * col("shear_v"))
        .withColumn("storm_v", col("mean_v") - deviation_scale * col("shear_u"))
        .withColumn("helicity", expr("at_rest + storm_u * low_v - storm_v * low_u"))
        .select(*LAUNCH_KEY, "shear", "storm_u", "storm_v", "helicity")
    )
