"""Detect change points in each station's temperatures relative to its neighbours.

Each temperature is assigned to the layer around its nearest standard pressure and expressed as a
departure from the standard atmosphere. The annual cycle is removed per station and layer, and the
daily anomaly is the mean over the observed layers. On days when at least two neighbours report,
their median anomaly is subtracted to remove the shared regional signal.

An instrument change appears as a step in the resulting series, and is found by binary
segmentation. Each day is tested as the step in a regression that also refits the annual cycle,
which would otherwise absorb part of the step. If the best-scoring day is significant, the series
is split there, and the search repeats until no significant change remains.

Each series has one row per day, so window partition sizes are bounded by the date range.
"""

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    date_from_unix_date,
    desc,
    expr,
    isnull,
    lag,
    least,
    lit,
    max_by,
    sin,
    struct,
    try_divide,
    when,
)

from ascentry.functions.air import standard_temperature_k
from ascentry.functions.bands import STANDARD_PRESSURES
from ascentry.functions.times import day_number
from ascentry.operators.climate import DAYS_PER_YEAR
from ascentry.operators.neighbours import find_neighbours_among
from ascentry.operators.quality import RANGE_RULES, compute_neighbour_departures
from ascentry.sources.scratch import materialize

# Noise floor for a series, set to the instrument resolution (degrees Celsius).
MIN_NOISE = 0.1
MAX_AUTOCORRELATION = 0.9
# Of 900 simulated stations without a shift, 14 scored over 4.5 and none over 5.1.
MIN_SCORE = 5.5
SERIES_COLUMNS = ("station", "day", "value", "segment")


def detect_instrument_change_points(
    levels: DataFrame,
    station_locations: DataFrame,
    neighbours: int = 20,
    min_days: int = 15,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per ``station`` and ``change_date``, the first date after a shift.

    ``shift`` is in degrees Celsius, and ``score`` is in standard errors adjusted for day-to-day
    autocorrelation. ``days_before`` and ``days_after`` count the days compared, and are both at
    least ``min_days``. Stations returned by ``find_untestable_stations`` produce no rows.
    """
    anomalies, neighbour_pairs = _prepare_comparison_inputs(
        levels, station_locations, neighbours, min_days
    )
    series = compute_neighbour_departures(anomalies, neighbour_pairs).selectExpr(
        "station", "day", "departure as value", "int(null) as segment"
    )
    change_points = []
    while True:
        candidates = _score_step_changes(_fit_annual_cycle(series), min_days)
        best_day = max_by("day", when(col("score") >= min_score, col("score")))
        changed_series = materialize(
            candidates.withColumn(
                "change", best_day.over(Window.partitionBy("station"))
            ).filter("change is not null")
        )
        change_points.append(changed_series.filter("day = change"))
        if changed_series.isEmpty():
            break
        # Use the day on which a segment starts as its ID.
        series = changed_series.withColumn(
            "segment", expr("if(day >= change, greatest(segment, change), segment)")
        )
    change_date = date_from_unix_date("day").alias("change_date")
    return _drop_mirrored_changes(
        reduce(DataFrame.union, change_points), neighbour_pairs, min_days
    ).select("station", change_date, "shift", "score", "days_before", "days_after")


def find_untestable_stations(
    levels: DataFrame,
    station_locations: DataFrame,
    neighbours: int = 20,
    min_days: int = 15,
) -> DataFrame:
    """Return each ``station`` that cannot be tested for change points, with the ``reason``."""
    anomalies, neighbour_pairs = _prepare_comparison_inputs(
        levels, station_locations, neighbours, min_days
    )
    day_counts = (
        compute_neighbour_departures(anomalies, neighbour_pairs)
        .groupBy("station")
        .count()
    )
    checks = {
        "no possible temperature": _valid_temperatures(levels),
        "no position": station_locations,
        "too short a record": anomalies,
        "too few days beside two neighbours": day_counts.filter(
            col("count") >= 2 * min_days
        ),
    }
    stations = levels.select("station").distinct()
    for reason, passing_rows in checks.items():
        passing_stations = passing_rows.select(
            "station", lit(True).alias(reason)
        ).distinct()
        stations = stations.join(passing_stations, "station", "left")
    first_failure = coalesce(*[when(isnull(reason), reason) for reason in checks])
    return stations.select("station", first_failure.alias("reason")).dropna()


def _prepare_comparison_inputs(
    levels: DataFrame, station_locations: DataFrame, neighbours: int, min_days: int
) -> tuple[DataFrame, DataFrame]:
    anomalies = materialize(_daily_anomalies(levels, station_locations, 2 * min_days))
    return anomalies, materialize(
        find_neighbours_among(station_locations, anomalies, neighbours)
    )


def _valid_temperatures(levels: DataFrame) -> DataFrame:
    valid_levels = levels.filter(f"{RANGE_RULES['pressure']} and {RANGE_RULES['t']}")
    return valid_levels.select("station", "obs_time", "pressure", "t")


def _daily_anomalies(
    levels: DataFrame, station_locations: DataFrame, min_days: int
) -> DataFrame:
    """Return the daily mean temperature anomaly as ``value`` for each station with a location."""
    pressure = col("pressure")
    layer = sum(
        (pressure < math.sqrt(a * b)).cast("int")
        for a, b in pairwise(STANDARD_PRESSURES)
    )
    daily_means = (
        _valid_temperatures(levels)
        .distinct()
        .groupBy("station", layer.alias("layer"), day_number().alias("day"))
        .agg(avg(col("t") - standard_temperature_k(pressure)).alias("value"))
        .join(station_locations, "station", "left_semi")
    )
    series = daily_means.withColumns(
        {"station": struct("station", "layer"), "segment": lit(None).cast("int")}
    )
    fitted = _fit_annual_cycle(series).filter(col("days") >= min_days)
    return (
        fitted.groupBy("station.station", "day").agg(avg("e").alias("value")).dropna()
    )


def _drop_mirrored_changes(
    changes: DataFrame, neighbour_pairs: DataFrame, within_days: int
) -> DataFrame:
    """Drop changes that coincide with a neighbour's higher-scoring shift of the opposite sign.

    With few neighbours, one station's shift can move the median and cause such false positives.
    """
    neighbour_changes = changes.select(
        col("station").alias("neighbour"),
        struct("day", "shift", "score").alias("theirs"),
    )
    nearby_changes = neighbour_pairs.join(neighbour_changes, "neighbour").selectExpr(
        "station as beside", "theirs"
    )
    is_mirrored = (
        f"station = beside and abs(day - theirs.day) < {within_days} "
        "and shift * theirs.shift < 0 and score < theirs.score"
    )
    return changes.join(nearby_changes, expr(is_mirrored), "left_anti")


def _fit_annual_cycle(series: DataFrame) -> DataFrame:
    """Fit ``value`` with one mean per segment and one annual cycle per station.

    Adds the residual ``e``, the centred seasonal cosine ``c`` and sine ``s``, their per-station
    sums of products, and the segment length in ``days``.
    """
    station_window = Window.partitionBy("station")
    segment_window = Window.partitionBy("station", "segment")
    angle = col("day") * (2 * math.pi / DAYS_PER_YEAR)
    terms = {"c": cos(angle), "s": sin(angle), "y": col("value")}
    product_sums = {
        a + b: F.sum(col(a) * col(b)) for a, b in ("cc", "cs", "ss", "cy", "sy")
    }
    annual_cycle = "try_divide(c * (cy * ss - sy * cs) + s * (sy * cc - cy * cs), cc * ss - cs * cs)"
    return (
        series.repartition("station")
        .select(
            *SERIES_COLUMNS,
            count("*").over(segment_window).alias("days"),
            *[
                (term - avg(term).over(segment_window)).alias(name)
                for name, term in terms.items()
            ],
        )
        .withColumns(
            {name: total.over(station_window) for name, total in product_sums.items()}
        )
        .withColumn("e", expr(f"y - {annual_cycle}"))
    )


def _score_step_changes(fitted: DataFrame, min_days: int) -> DataFrame:
    """Compute the least-squares ``shift`` and ``score`` of a step starting on each day.

    The shift is the sum of the residuals from that day onward divided by ``leverage``, the step
    regressor's sum of squares not explained by the segment means and the annual cycle. Both are
    computed from running sums.
    """
    station_window = Window.partitionBy("station")
    reverse_window = Window.partitionBy("station", "segment").orderBy(desc("day"))
    explained_by_cycle = (
        "try_divide(ss * uc * uc - 2 * cs * uc * us + cc * us * us, cc * ss - cs * cs)"
    )
    residual_variance = (
        f"greatest((squares - shift * ue) / total_days, {MIN_NOISE**2}D)"
    )
    autocorrelation = (
        f"least(greatest(1 - jumps / (2 * variance), 0), {MAX_AUTOCORRELATION}D)"
    )
    score = (
        "abs(shift) * sqrt(leverage / variance * (1 - persistence) / (1 + persistence))"
    )
    has_min_days = least("days_before", "days_after") >= min_days
    return (
        fitted.withColumns(
            {f"u{name}": F.sum(name).over(reverse_window) for name in "cse"}
        )
        .withColumn("days_after", count("*").over(reverse_window))
        .withColumn("days_before", expr("days - days_after"))
        .withColumn("jump", col("e") - lag("e").over(reverse_window))
        .withColumns(
            {
                "total_days": count("*").over(station_window),
                "squares": expr("sum(e * e)").over(station_window),
                "jumps": expr("avg(jump * jump)").over(station_window),
            }
        )
        .withColumn(
            "leverage", expr(f"days_before * days_after / days - {explained_by_cycle}")
        )
        .withColumn("shift", when(has_min_days, try_divide("ue", "leverage")))
        .withColumn("variance", expr(residual_variance))
        .withColumn("persistence", expr(autocorrelation))
        .withColumn("score", expr(score))
        .select(*SERIES_COLUMNS, "shift", "score", "days_before", "days_after")
    )
