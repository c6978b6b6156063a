"""Means and normals at the band-edge pressures, for stations and for the network."""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    cos,
    count,
    covar_pop,
    dayofyear,
    expr,
    greatest,
    hypot,
    lit,
    month,
    pandas_udf,
    radians,
    sin,
    stddev_samp,
    struct,
)

from ascentry.functions.bands import BAND_EDGES
from ascentry.functions.times import format_month, utc_date, utc_month
from ascentry.functions.values import finite_or_null, normalize_zero
from ascentry.operators.groups import MAX_GROUP_ROWS, route_by_group_size
from ascentry.operators.quality import RANGE_RULES, select_edge_temperatures
from ascentry.schemas import LEVEL_KEY, MEASURES
from ascentry.sources.scratch import materialize

SERIES_KEY = ["station", "pressure"]
DAYS_PER_YEAR = 365.25
# Prevents floating-point error from clipping a series of identical readings.
CLIP_TOLERANCE = 1e-9


def station_monthly_means(levels: DataFrame) -> DataFrame:
    """Compute monthly mean height, temperature and resultant wind per station and band edge.

    The resultant is the magnitude of the mean wind vector, so opposite winds cancel.
    """
    east_wind = col("wspd") * sin(radians("wdir"))
    north_wind = col("wspd") * cos(radians("wdir"))
    return (
        levels.where(col("pressure").isin(*BAND_EDGES))
        .select(*LEVEL_KEY, *[finite_or_null(name).alias(name) for name in MEASURES])
        .distinct()
        .groupBy("station", utc_month().alias("obs_month"), "pressure")
        .agg(
            count("*").alias("readings"),
            avg("gph").alias("gph_mean"),
            avg("t").alias("t_mean"),
            count(east_wind).alias("wind_readings"),
            hypot(avg(east_wind), avg(north_wind)).alias("resultant_wspd"),
        )
        .withColumn("obs_month", format_month("obs_month"))
    )


def seasonal_temperature_fit(levels: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit ``t = annual_mean + cos_term * cos(x) + sin_term * sin(x)`` per station and band edge.

    ``x`` is the day of the year as an angle. Least squares needs only means and covariances,
    which are built-in aggregates. Series with fewer than ``min_months`` calendar months are dropped.
    """
    angle = 2 * math.pi * dayofyear(utc_date()) / DAYS_PER_YEAR
    month_bit = call_function("shiftleft", lit(1), month(utc_date()))
    covariance_pairs = ("cc", "cs", "ss", "ct", "st", "tt")
    moments = (
        select_edge_temperatures(levels)
        .where(RANGE_RULES["t"])
        .distinct()
        .withColumns({"c": cos(angle), "s": sin(angle)})
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("readings"),
            bit_count(bit_or(month_bit)).alias("months"),
            *[avg(name).alias(f"mean_{name}") for name in "cst"],
            *[covar_pop(*pair).alias(pair) for pair in covariance_pairs],
        )
    )
    return (
        moments.where(col("months") >= min_months)
        .withColumn(
            "cos_term", expr("try_divide(ct * ss - st * cs, cc * ss - cs * cs)")
        )
        .withColumn(
            "sin_term", expr("try_divide(st * cc - ct * cs, cc * ss - cs * cs)")
        )
        .selectExpr(
            *SERIES_KEY,
            "readings",
            "mean_t - cos_term * mean_c - sin_term * mean_s as annual_mean",
            "cos_term",
            "sin_term",
            "sqrt(greatest(tt - cos_term * ct - sin_term * st, 0)) as rmse",
        )
    )


def clipped_level_means(
    levels: DataFrame, sigmas: float = 3.0, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute the sigma-clipped mean temperature per station and band edge.

    Readings more than ``sigmas`` standard deviations from the mean of the remaining readings are
    removed iteratively until convergence. ``rounds`` counts the iterations that removed outliers.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at under one standard deviation could remove every reading"
        )
    return route_by_group_size(
        select_edge_temperatures(levels),
        SERIES_KEY,
        lambda df: _sigma_clip_local(df, sigmas),
        lambda df: _sigma_clip_distributed(df.distinct(), sigmas),
        max_group_rows,
    )


def adjusted_network_temperature(
    levels: DataFrame, pressure: float = 500.0, iterations: int = 10
) -> DataFrame:
    """Compute the daily network mean temperature, unadjusted and adjusted for station coverage.

    Each station-day is modelled as a date effect plus a station offset, fitted by alternating
    least squares. Station-days are shuffled once, by station; each iteration then shuffles and
    broadcasts only the date effects. The number of dates bounds both a station's row count and
    the size of the broadcast.
    """
    station_days = (
        select_edge_temperatures(levels, [pressure])
        .groupBy("station", utc_date().alias("date"))
        .agg(avg("t").alias("value"))
    )
    by_station = materialize(station_days).repartition("station")
    unadjusted = by_station.groupBy("date").agg(
        count("*").alias("stations"), avg("value").alias("plain_mean")
    )
    value = col("value")
    date_effect = col("adjusted_mean")
    adjusted = unadjusted.select("date", col("plain_mean").alias("adjusted_mean"))
    for _ in range(iterations - 1):
        adjusted = (
            by_station.join(broadcast(adjusted), "date")
            .withColumn(
                "offset", avg(value - date_effect).over(Window.partitionBy("station"))
            )
            .groupBy("date")
            .agg(avg(value - col("offset")).alias("adjusted_mean"))
        )
    return unadjusted.join(adjusted, "date")


def _sigma_clip_local(df: DataFrame, sigmas: float) -> DataFrame:
    def sigma_clip(values: np.ndarray) -> tuple:
        num_readings, num_rounds = len(values), 0
        while len(values) > 1:
            mean, stddev = values.mean(), values.std(ddof=1)
            is_outlier = np.abs(values - mean) > sigmas * stddev + CLIP_TOLERANCE
            if not is_outlier.any():
                return num_readings, len(values), num_rounds, mean, stddev
            values = values[~is_outlier]
            num_rounds = num_rounds + 1
        return num_readings, 1, num_rounds, values[0], None

    @pandas_udf("readings bigint, kept bigint, rounds int, t_mean double, t_sd double")
    def sigma_clip_udf(series: pd.Series) -> pd.DataFrame:
        column_names = ["readings", "kept", "rounds", "t_mean", "t_sd"]
        return pd.DataFrame(map(sigma_clip, series), columns=column_names)

    distinct_readings = collect_set(
        struct("obs_time", normalize_zero("t").alias("t"))
    ).t
    clipped = df.groupBy(*SERIES_KEY).agg(
        sigma_clip_udf(distinct_readings).alias("clipped")
    )
    return clipped.select(*SERIES_KEY, "clipped.*")


def _sigma_clip_distributed(readings: DataFrame, sigmas: float) -> DataFrame:
    remaining = materialize(readings.select(*SERIES_KEY, "t"))
    totals = remaining.groupBy(*SERIES_KEY).agg(count("*").alias("readings"))
    mean = col("t_mean")
    threshold = sigmas * col("t_sd") + CLIP_TOLERANCE
    has_outliers = greatest(col("highest") - mean, mean - col("lowest")) > threshold
    converged_by_round = []
    while True:
        stats = materialize(
            remaining.groupBy(*SERIES_KEY).agg(
                count("*").alias("kept"),
                lit(len(converged_by_round)).alias("rounds"),
                avg("t").alias("t_mean"),
                stddev_samp("t").alias("t_sd"),
                F.min("t").alias("lowest"),
                F.max("t").alias("highest"),
            )
        )
        converged_by_round.append(
            stats.where(~has_outliers.eqNullSafe(True)).drop("lowest", "highest")
        )
        if stats.where(has_outliers).isEmpty():
            return totals.join(reduce(DataFrame.union, converged_by_round), SERIES_KEY)
        unconverged = remaining.join(stats.where(has_outliers), SERIES_KEY)
        remaining = materialize(
            unconverged.where(F.abs(col("t") - mean) <= threshold).select(
                *SERIES_KEY, "t"
            )
        )
