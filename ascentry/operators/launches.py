"""Per-launch summaries, interpolation to target pressures, and launch sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline_outer,
    isnotnull,
    lit,
    posexplode_outer,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from ascentry.functions.bands import BAND_EDGES, band_index
from ascentry.functions.values import (
    finite_or_null,
    is_finite,
    nan_to_null,
    percent,
    normalize_zero,
)
from ascentry.operators.groups import (
    MAX_GROUP_ROWS,
    route_by_group_size,
    apply_per_launch,
)
from ascentry.operators.lookback import (
    LookbackWindow,
    filter_time_range,
    span,
    window_mask,
    explode_window_mask,
)
from ascentry.operators.merge import replace_nan_with_null
from ascentry.schemas import LAUNCH_KEY, LEVEL_KEY
from ascentry.sources.scratch import materialize

INTERPOLATED_MEASURES = ("t", "td", "wspd")


def launch_summary(
    levels: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Summarize each launch's row and level counts, vertical extent and maximum wind speed.

    A typical launch is shuffled as one row with its set of pressures. Only launches larger than
    ``max_group_rows`` use a distinct count, which shuffles every level.
    """
    band_bit = coalesce(call_function("shiftleft", lit(1), band_index()), lit(0))
    wind = when(isnotnull("wspd"), struct("wspd", "pressure"))

    def summarize(df: DataFrame, distinct_pressure_count: Column) -> DataFrame:
        summary = df.groupBy("obs_time", "station").agg(
            count("*").alias("level_rows"),
            distinct_pressure_count.cast("bigint").alias("pressure_levels"),
            F.max("pressure").alias("bottom_pressure"),
            F.min("pressure").alias("top_pressure"),
            F.max("gph").alias("top_gph"),
            bit_count(bit_or("band_bit")).alias("bands"),
            F.max("wind").wspd.alias("max_wspd"),
            F.max("wind").pressure.alias("max_wspd_pressure"),
        )
        return summary.select(*LAUNCH_KEY, *summary.columns[len(LAUNCH_KEY) :])

    return route_by_group_size(
        replace_nan_with_null(levels).withColumns({"band_bit": band_bit, "wind": wind}),
        LAUNCH_KEY,
        lambda df: summarize(df, size(collect_set(normalize_zero("pressure")))),
        lambda df: summarize(df, count_distinct("pressure")),
        max_group_rows,
    )


def lowest_ascent_stations(
    levels: DataFrame,
    windows: Sequence[LookbackWindow],
    top: int = 20,
    min_launches: int = 10,
) -> DataFrame:
    """Rank each window's ``top`` stations by the percentage of launches ending below the top band."""
    launches = (
        filter_time_range(levels, *span(windows))
        .filter(nan_to_null("pressure").isNotNull())
        .groupBy(*LAUNCH_KEY)
        .agg((F.min("pressure") >= BAND_EDGES[-1]).alias("short"))
    )
    station_stats = (
        explode_window_mask(
            launches.withColumn("windows", window_mask(windows)), windows
        )
        .groupBy("window_label", "station")
        .agg(count("*").alias("launches"), count_if("short").alias("short_launches"))
        .filter((col("launches") >= min_launches) & (col("short_launches") > 0))
        .withColumn("pct_short", percent(col("short_launches"), col("launches")))
    )
    # Spark pushes the row_number limit below the shuffle, so each task shuffles only its top rows.
    rank_window = Window.partitionBy("window_label").orderBy(
        desc("pct_short"), desc("launches"), "station"
    )
    return (
        station_stats.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .select(
            "window_label",
            "rank_no",
            "station",
            "launches",
            "short_launches",
            "pct_short",
        )
    )


def interpolate_levels(
    levels: DataFrame,
    targets: Sequence[float] = BAND_EDGES,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Interpolate each launch's temperature, dewpoint and wind speed to the target pressures.

    Interpolation is linear in log pressure between the nearest readings on either side. Values
    are never extrapolated. Multiple readings at the same pressure are averaged.
    """
    targets = [float(target) for target in targets]
    means = array(*[avg(finite_or_null(name)) for name in INTERPOLATED_MEASURES])
    target_structs = [
        struct(
            lit(target).alias("pressure"),
            *[
                expr(
                    f"max(if(measure = {measure_index}, at_{target_index}, null))"
                ).alias(name)
                for measure_index, name in enumerate(INTERPOLATED_MEASURES)
            ],
        )
        for target_index, target in enumerate(targets)
    ]

    def interpolate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*LEVEL_KEY)
            .agg(means.alias("means"))
            .select(*LEVEL_KEY, posexplode_outer("means").alias("measure", "value"))
            .filter("value is not null")
            .groupBy(*LAUNCH_KEY, "measure")
            .agg(
                *[
                    _interpolate_at_pressure(target).alias(f"at_{i}")
                    for i, target in enumerate(targets)
                ]
            )
            .groupBy(*LAUNCH_KEY)
            .agg(array(*target_structs).alias("levels"))
            .select(*LAUNCH_KEY, inline_outer("levels"))
            .filter(coalesce(*INTERPOLATED_MEASURES).isNotNull())
        )

    valid_levels = levels.filter(is_finite("pressure") & (col("pressure") > 0))
    return apply_per_launch(valid_levels, interpolate, max_group_rows)


def sample_launches(
    levels: DataFrame, per_station: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_station`` launches per station, uniformly and without replacement.

    Launches are ordered by a seeded hash of their key, so the sample is deterministic regardless
    of row order or task retries.
    """
    launches = materialize(
        levels.groupBy(*LAUNCH_KEY).agg(count("*").alias("level_rows"))
    )
    totals = launches.groupBy("station").agg(count("*").alias("station_launches"))
    key_hash = xxhash64(lit(seed), *LAUNCH_KEY)
    sample_rank = row_number().over(
        Window.partitionBy("station").orderBy(key_hash, "obs_time")
    )
    return (
        launches.withColumn("draw_no", sample_rank)
        .filter(col("draw_no") <= per_station)
        .join(totals, "station")
        .select("station", "draw_no", "station_launches", "obs_time", "level_rows")
    )


def _interpolate_at_pressure(target: float) -> Column:
    """Build an aggregate that interpolates ``(pressure, value)`` points to the target pressure."""
    below = f"if(pressure >= {target}D, pressure, null)"
    above = f"if(pressure < {target}D, pressure, null)"
    p0 = f"min({below})"
    v0 = f"min_by(value, {below})"
    p1 = f"max({above})"
    v1 = f"max_by(value, {above})"
    interpolated = f"{v0} + ({v1} - {v0}) * ln({target}D / {p0}) / ln({p1} / {p0})"
    return expr(f"if({p0} = {target}D, {v0}, {interpolated})")
