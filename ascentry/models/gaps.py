"""Fill gaps in each station's twice-daily temperature series and evaluate the estimates.

Linear interpolation alone ignores the diurnal cycle, noise in the two endpoints, and mean
reversion. Outliers are therefore excluded first, and the diurnal cycle is removed from each
series. The interpolated value is then corrected using its difference from nearby cycles, at the
same pressure and at the station's other pressures. The correction weights are fitted by ridge
regression on leave-one-out estimates of the known cycles.

Each series has one row per cycle, so window partition sizes are bounded by the date range.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    expr,
    get,
    greatest,
    isnull,
    last,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from ascentry.functions.air import ZERO_CELSIUS, standard_temperature_k
from ascentry.functions.times import cycle_number, cycle_start, is_synoptic
from ascentry.operators.groups import route_by_group_size, repartition_by_keys
from ascentry.operators.quality import RANGE_RULES
from ascentry.sources.scratch import materialize

PRESSURES = (850.0, 500.0, 200.0)
SERIES_KEY = ("station", "pressure")
COLDEST, WARMEST = -100.0, 60.0
# Outlier threshold (degrees Celsius from the rolling median) and that median's radius (cycles).
GROSS_ERROR, MEDIAN_REACH = 7.0, 3
# Radii (cycles) of the rolling means used to correct the interpolation.
WINDOW_RADII = (2, 4, 16)
# Shrinks the diurnal amplitude towards 0; equivalent to about ten extra cycles with no variation.
DIURNAL_PRIOR = 40.0
# Ridge penalty (degrees squared) that shrinks the weights towards 0, i.e. plain interpolation.
WEIGHT_PRIOR = 100.0


def fill_gaps(
    levels: DataFrame, pressures: Sequence[float] = PRESSURES, hold_out_every: int = 10
) -> DataFrame:
    """Return one row per station, pressure and ``cycle``, from the first reading to the last.

    ``t`` is the mean of the cycle's distinct in-range values, or null in a gap. By default, every
    tenth cycle in which a station has a reading is ``held_out`` from both fitting and estimation.
    ``t_estimate`` is set for gaps and held-out rows, and is null otherwise.
    """
    features = materialize(
        _add_features(_build_dense_series(levels, pressures, hold_out_every))
    )
    correction = lit(0.0)
    for pressure, weights in _fit_weights(features).items():
        weighted_sum = sum(weight * col("hints")[i] for i, weight in enumerate(weights))
        correction = when(col("pressure") == pressure, weighted_sum).otherwise(
            correction
        )
    # Fall back to the standard atmosphere when all of a series' readings are held out.
    standard_t = standard_temperature_k(col("pressure")) - ZERO_CELSIUS
    estimate = coalesce(col("line") + col("swing") + correction, standard_t)
    clamped = least(greatest(estimate, lit(COLDEST)), lit(WARMEST))
    return features.select(
        *SERIES_KEY,
        cycle_start(col("number")).alias("cycle"),
        "t",
        "held_out",
        when(isnull("t") | col("held_out"), clamped).alias("t_estimate"),
    )


def coalesce_estimates(filled: DataFrame) -> DataFrame:
    """Replace null ``t`` values with their estimates and flag those rows as ``estimated``."""
    return filled.selectExpr(
        *SERIES_KEY, "cycle", "nvl(t, t_estimate) as t", "t is null as estimated"
    )


def score_estimates(filled: DataFrame) -> DataFrame:
    """Return mean absolute errors on the held-out rows, per pressure and overall (null pressure).

    ``linear_error`` is the baseline error of linear interpolation between the nearest readings
    that are not held out. Only rows with such a reading on both sides are ``scored``.
    """
    numbered = repartition_by_keys(filled, "station").withColumn(
        "number", cycle_number("cycle")
    )
    baseline = _interpolate_linear(
        when(~col("held_out"), col("t")), one_side_is_enough=False
    )
    scored = numbered.withColumn("line", baseline).filter(
        "held_out and t + line is not null"
    )
    return scored.rollup("pressure").agg(
        count("*").alias("scored"),
        expr("avg(abs(t - t_estimate)) as model_error"),
        expr("avg(abs(t - line)) as linear_error"),
    )


def _build_dense_series(
    levels: DataFrame, pressures: Sequence[float], hold_out_every: int
) -> DataFrame:
    """Return each station's readings by cycle ``number``, with a null ``t`` for missing cycles."""
    valid_readings = (
        levels.filter(col("pressure").isin(*pressures) & is_synoptic())
        .filter(RANGE_RULES["t"])
        .select(*SERIES_KEY, cycle_number().alias("number"), "t")
    )

    def average_by_cycle(df: DataFrame) -> DataFrame:
        return df.distinct().groupBy(*SERIES_KEY, "number").agg(avg("t").alias("t"))

    cycle_key = ("station", "number")
    readings = route_by_group_size(
        valid_readings,
        cycle_key,
        lambda df: average_by_cycle(repartition_by_keys(df, *cycle_key)),
        average_by_cycle,
    )
    readings = materialize(readings)
    # Gaps are exploded into rows, so size the partitions by series length, not input row count.
    series_lengths = readings.groupBy(*SERIES_KEY).agg(
        expr("max(number) - min(number) + 1 as cycles")
    )
    next_cycle = lead("number").over(Window.partitionBy(*SERIES_KEY).orderBy("number"))
    dense_series = (
        repartition_by_keys(
            readings,
            "station",
            size=series_lengths.agg(F.sum("cycles")).first()[0] or 0,
        )
        .withColumn("until", coalesce(next_cycle - 1, "number"))
        .select(
            *SERIES_KEY,
            "t",
            posexplode(sequence("number", "until")).alias("since", "number"),
        )
        .select(*SERIES_KEY, "number", when(col("since") == 0, col("t")).alias("t"))
        .withColumn(
            "reported", count("t").over(Window.partitionBy("station", "number")) > 0
        )
    )
    cycle_rank = dense_rank().over(
        Window.partitionBy("station", "reported").orderBy("number")
    )
    return dense_series.withColumn(
        "held_out", col("reported") & (cycle_rank % hold_out_every == 0)
    )


def _add_features(series: DataFrame) -> DataFrame:
    """Add the diurnal term (``swing``), interpolated value (``line``) and features (``hints``).

    ``miss`` is the regression target: the interpolation residual for a known cycle.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    ordered_window = series_window.orderBy("number")
    training_t = col("known")
    inlier_t = col("sound")
    adjusted_t = col("level")
    nearby_values = collect_list(training_t).over(
        ordered_window.rowsBetween(-MEDIAN_REACH, MEDIAN_REACH)
    )
    median = get(sort_array("nearby"), shiftright(size("nearby"), 1))
    diurnal_sign = 1.0 - 2 * pmod("number", 2)
    series = (
        series.withColumn("known", when(~col("held_out"), col("t")))
        .withColumn("nearby", nearby_values)
        .withColumn(
            "sound", when(F.abs(training_t - median) <= GROSS_ERROR, training_t)
        )
    )
    # Fit the amplitude by regressing the interpolation residuals on those of a one-degree signal.
    unit_signal = when(inlier_t.isNotNull(), diurnal_sign)
    series = series.withColumns(
        {
            "x": unit_signal - _interpolate_linear(unit_signal),
            "y": inlier_t - _interpolate_linear(inlier_t),
        }
    )
    amplitude = expr("sum(x * y)").over(series_window) / (
        expr("sum(x * x)").over(series_window) + DIURNAL_PRIOR
    )
    series = series.withColumn("swing", diurnal_sign * coalesce(amplitude, lit(0.0)))
    series = series.withColumn("level", inlier_t - col("swing")).withColumn(
        "line", _interpolate_linear(adjusted_t)
    )

    def rolling_mean_offset(radius: int) -> Column:
        rolling_window = ordered_window.rowsBetween(-radius, radius)
        other_count = count(adjusted_t).over(
            rolling_window
        ) - adjusted_t.isNotNull().cast("int")
        mean = try_divide(
            F.sum(adjusted_t).over(rolling_window) - coalesce(adjusted_t, lit(0.0)),
            other_count,
        )
        return coalesce(mean - col("line"), lit(0.0))

    series_features = {
        f"hint_{radius}": rolling_mean_offset(radius) for radius in WINDOW_RADII
    }
    station_features = [
        avg(name).over(Window.partitionBy("station", "number"))
        for name in series_features
    ]
    features = array(*series_features, *station_features).alias("hints")
    residual = (adjusted_t - col("line")).alias("miss")
    output_columns = (*SERIES_KEY, "number", "t", "held_out", "swing", "line")
    return series.withColumns(series_features).select(
        *output_columns, features, residual
    )


def _interpolate_linear(value: Column, one_side_is_enough: bool = True) -> Column:
    """Interpolate between the nearest earlier and later non-null values, ignoring the current row."""

    def nearest_point(order: Column) -> Column:
        ordered_window = Window.partitionBy(*SERIES_KEY).orderBy(order)
        point = when(value.isNotNull(), struct("number", value.alias("value")))
        return last(point, True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    left = nearest_point(asc("number"))
    right = nearest_point(desc("number"))
    interpolated = left.value + (right.value - left.value) * (
        col("number") - left.number
    ) / (right.number - left.number)
    return (
        coalesce(interpolated, left.value, right.value)
        if one_side_is_enough
        else interpolated
    )


def _fit_weights(features: DataFrame) -> dict[float, list[float]]:
    """Fit the feature weights for each pressure by ridge regression.

    Spark aggregates the normal equations, so only one row per pressure is collected to the driver.
    """
    num_features = 2 * len(WINDOW_RADII)
    terms = [*(f"hints[{i}]" for i in range(num_features)), "miss"]
    products = [expr(f"sum({a} * {b})") for a in terms[:-1] for b in terms]
    sums = features.filter("miss is not null").groupBy("pressure").agg(array(*products))
    normal_equations = {
        pressure: np.reshape(totals, (num_features, -1))
        for pressure, totals in sums.collect()
    }
    return {
        pressure: np.linalg.solve(
            matrix[:, :-1] + WEIGHT_PRIOR * np.eye(num_features), matrix[:, -1]
        ).tolist()
        for pressure, matrix in normal_equations.items()
    }
