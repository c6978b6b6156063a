"""Thermodynamic parameters per launch: moisture, freezing level and instability.

Every launch produces a row, with nulls where readings are missing. Out-of-range values are
ignored, and each measure's distinct values are averaged per pressure level, so duplicate rows do
not affect the result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    max_by,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from ascentry.functions.air import (
    POISSON_EXPONENT,
    GRAVITY,
    VAPOUR_OFFSET,
    MOLAR_MASS_RATIO,
    VAPOUR_SCALE,
    VAPOUR_SLOPE,
    ZERO_CELSIUS,
    specific_humidity,
)
from ascentry.operators.ascent import AscentWindow, apply_along_ascents
from ascentry.operators.groups import MAX_GROUP_ROWS
from ascentry.operators.quality import null_if_out_of_range
from ascentry.schemas import LAUNCH_KEY, LEVEL_KEY

SLICE_HPA = 0.25
LOWEST_DEWPOINT, HIGHEST_DEWPOINT = -150.0, 60.0
# Pressure level (hPa) of the lifted index. Parcels must start at a higher pressure than this.
PARCEL_TARGET_PRESSURE = 500.0
# Gas constant and heat capacity of dry air (J/kg/K), latent heat (J/kg), and 0.622 * L * L / R.
GAS_CONSTANT = 287.04
HEAT_CAPACITY = 1004.7
LATENT_HEAT = 2_501_000.0
LATENT_TERM = 1.3554e10
# Temperature (K) below which air is treated as dry, and the integration step in log pressure.
DRY_BELOW, LIFT_STEP = 100.0, 0.2


def launch_parameters(
    levels: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute ``precipitable_water`` (mm), ``freezing_height`` (m) and ``k_index`` per launch.

    The K-index is in degrees Celsius. The freezing height is interpolated within the lowest layer
    that cools from above 0 to 0 or below.
    """
    pressure = col("pressure")
    t = col("t")
    gph = col("gph")
    humidity = specific_humidity(col("td"), pressure).alias("humidity")
    prev_moisture = col("moist_below")
    prev_level = col("placed_below")
    layer_water = (
        100
        * (prev_moisture.pressure - pressure)
        * (prev_moisture.humidity + humidity)
        / 2
        / GRAVITY
    )
    crosses_freezing = (prev_level.t > 0) & (t <= 0) & gph.isNotNull()
    freezing_height = prev_level.gph + (gph - prev_level.gph) * try_divide(
        prev_level.t, prev_level.t - t
    )
    k_index = (
        _value_at_pressure(850, t)
        - _value_at_pressure(500, t)
        + _value_at_pressure(850, "td")
        - _value_at_pressure(700, t)
        + _value_at_pressure(700, "td")
    )

    def aggregate_profile(df: DataFrame, ascent: AscentWindow) -> DataFrame:
        points_df = ascent.greatest_below(
            _aggregate_by_pressure(df, "gph", "t", "td"),
            moist_below=when(isnotnull("td"), struct("height", pressure, humidity)),
            placed_below=when((t + gph).isNotNull(), struct("height", t, gph)),
        )
        return points_df.groupBy(*LAUNCH_KEY).agg(
            F.sum(layer_water).alias("precipitable_water"),
            max_by(freezing_height, when(crosses_freezing, pressure)).alias(
                "freezing_height"
            ),
            k_index.alias("k_index"),
        )

    dewpoint = when(col("td").between(LOWEST_DEWPOINT, HIGHEST_DEWPOINT), col("td"))
    measures = [
        null_if_out_of_range(name).alias(name) for name in ("pressure", "gph", "t")
    ]
    readings_df = levels.select(*LAUNCH_KEY, *measures, dewpoint.alias("td"))
    return apply_along_ascents(
        readings_df, aggregate_profile, SLICE_HPA, max_group_rows
    )


def convective_energy(
    levels: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute the parcel ``start_pressure``, ``cape`` and ``lifted_index`` of each launch.

    The parcel is lifted from the lowest level with a valid dewpoint. ``cape`` (J/kg) integrates
    its positive buoyancy over the ascent. The lifted index is the environment temperature minus
    the parcel temperature at 500 hPa. All three are null if the parcel would start at that level
    or higher up.
    """
    pressure = col("pressure")
    start = col("start")
    below = col("below")
    start_candidate = when(
        isnotnull("td") & (pressure > PARCEL_TARGET_PRESSURE),
        struct(pressure, "t", "td"),
    )
    buoyancy = greatest("excess_below", lit(0.0)) + greatest("excess", lit(0.0))
    log_pressure_delta = log(below.pressure) - log(pressure)
    layer_energy = coalesce(GAS_CONSTANT * log_pressure_delta * buoyancy / 2, lit(0.0))

    def temperature_excess(level_pressure: Column, t: Column) -> Column:
        return parcel_temperature(start.pressure, start.t, start.td, level_pressure) - t

    # Evaluate both ends of a layer in one row: a window after the Python UDF would add a shuffle.
    def aggregate_profile(df: DataFrame, ascent: AscentWindow) -> DataFrame:
        point = struct("height", pressure, "t")
        return (
            ascent.greatest_below(
                _aggregate_by_pressure(df, "t", "td"),
                start=start_candidate,
                below=point,
            )
            .withColumn("below", when(start.isNotNull(), below))
            .withColumn("start", greatest(start, start_candidate))
            .withColumn("excess", temperature_excess(pressure, col("t")))
            .withColumn("excess_below", temperature_excess(below.pressure, below.t))
            .groupBy(*LAUNCH_KEY)
            .agg(
                F.max(start.pressure).alias("start_pressure"),
                F.sum(when(start.isNotNull(), layer_energy)).alias("cape"),
                _value_at_pressure(PARCEL_TARGET_PRESSURE, -col("excess")).alias(
                    "lifted_index"
                ),
            )
        )

    readings_df = levels.select(
        *LAUNCH_KEY,
        when(
            null_if_out_of_range("t").isNotNull(), null_if_out_of_range("pressure")
        ).alias("pressure"),
        "t",
        when(col("td").between(LOWEST_DEWPOINT, col("t")), col("td")).alias("td"),
    )
    return apply_along_ascents(
        readings_df, aggregate_profile, SLICE_HPA, max_group_rows
    )


def parcel_temperature(
    start_pressure: Column, t: Column, td: Column, pressure: Column
) -> Column:
    """Return the Celsius temperature of a parcel lifted from ``start_pressure`` to ``pressure``.

    The parcel follows the dry adiabat until saturation, then the pseudo-adiabat. The latter has
    no closed form, so it is integrated with Runge-Kutta steps, vectorized over each batch. The
    result is null if any input is null.
    """

    def moist_adiabat_slope(
        log_kelvins: np.ndarray, log_pressure: np.ndarray
    ) -> np.ndarray:
        kelvins = np.exp(log_kelvins)
        celsius = kelvins - ZERO_CELSIUS
        vapour_pressure = VAPOUR_SCALE * np.exp(
            VAPOUR_SLOPE * celsius / (celsius + VAPOUR_OFFSET)
        )
        mixing_ratio = (
            MOLAR_MASS_RATIO
            * vapour_pressure
            / (np.exp(log_pressure) - vapour_pressure)
        )
        effective_heat_capacity = (
            HEAT_CAPACITY + LATENT_TERM * mixing_ratio / kelvins**2
        )
        return (
            GAS_CONSTANT + LATENT_HEAT * mixing_ratio / kelvins
        ) / effective_heat_capacity

    def solve_lcl_offset(t: np.ndarray, td: np.ndarray) -> np.ndarray:
        """Return the change in log pressure up to the lifting condensation level (LCL)."""
        offset = np.zeros(len(t))
        for _ in range(12):
            exponent = VAPOUR_SLOPE * td / (td + VAPOUR_OFFSET) + offset
            dewpoint = VAPOUR_OFFSET * exponent / (VAPOUR_SLOPE - exponent)
            log_temp_ratio = np.log((dewpoint + ZERO_CELSIUS) / (t + ZERO_CELSIUS))
            offset = np.minimum(log_temp_ratio / POISSON_EXPONENT, 0)
        return offset

    def lift_parcel(
        start_pressure: pa.Array, t: pa.Array, td: pa.Array, pressure: pa.Array
    ) -> pa.Array:
        start_pressure, t, td, pressure = map(
            np.asarray, (start_pressure, t, td, pressure)
        )
        target_log_p = np.log(pressure)
        log_p = np.maximum(
            np.log(start_pressure) + solve_lcl_offset(t, td), target_log_p
        )
        log_t = np.log(t + ZERO_CELSIUS) + POISSON_EXPONENT * (
            log_p - np.log(start_pressure)
        )
        while (active := (log_p > target_log_p) & (log_t > np.log(DRY_BELOW))).any():
            log_p0, log_t0 = log_p[active], log_t[active]
            log_p[active] = np.maximum(log_p0 - LIFT_STEP, target_log_p[active])
            step = log_p[active] - log_p0
            k1 = moist_adiabat_slope(log_t0, log_p0)
            k2 = moist_adiabat_slope(log_t0 + step * k1 / 2, log_p0 + step / 2)
            k3 = moist_adiabat_slope(log_t0 + step * k2 / 2, log_p0 + step / 2)
            k4 = moist_adiabat_slope(log_t0 + step * k3, log_p0 + step)
            log_t[active] = log_t0 + step * (k1 + 2 * k2 + 2 * k3 + k4) / 6
        kelvins = np.exp(log_t + GAS_CONSTANT / HEAT_CAPACITY * (target_log_p - log_p))
        return pa.array(kelvins - ZERO_CELSIUS, mask=np.isnan(kelvins))

    return arrow_udf(lift_parcel, "double")(start_pressure, t, td, pressure)


def _aggregate_by_pressure(readings_df: DataFrame, *measures: str) -> DataFrame:
    """Average distinct values per launch and pressure. Null pressures collapse to one null row."""
    values = when(isnotnull("pressure"), array(*measures))
    means = [
        expr(f"avg(value) filter (where measure = {i})") for i in range(len(measures))
    ]
    return (
        readings_df.select(
            *LEVEL_KEY, posexplode_outer(values).alias("measure", "value")
        )
        .distinct()
        .groupBy(*LEVEL_KEY)
        .agg(*[mean.alias(name) for mean, name in zip(means, measures)])
        .withColumn("height", -col("pressure"))
    )


def _value_at_pressure(pressure: float, value: Column | str) -> Column:
    return max_by(value, when(col("pressure") == pressure, 0))
