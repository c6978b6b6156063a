"""Balloon release timing and launch position checks, derived from launch headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from ascentry.functions.sphere import great_circle_km
from ascentry.functions.times import format_month
from ascentry.functions.values import percent
from ascentry.operators.sites import LINK_KM

MINUTES_PER_DAY = 24 * 60
HEADER_KEY = ("station", "launch_date", "launch_hour")


def get_latest_headers(headers_df: DataFrame) -> DataFrame:
    """Deduplicate headers per launch, keeping the first one in the latest downloaded file.

    Launches with a null hour are distinguished by their release time and position.
    """
    fields = ("release_minute", "lat", "lon")
    latest_header = F.min(struct(bitwise_not("file_id"), "line_no", *fields))
    fallback_key = when(isnull("launch_hour"), struct(*fields)).alias("untimed")
    by_launch = headers_df.groupBy(*HEADER_KEY, fallback_key)
    return by_launch.agg(*[latest_header[name].alias(name) for name in fields]).drop(
        "untimed"
    )


def release_punctuality(
    headers_df: DataFrame, earliest: int = -60, latest: int = 30
) -> DataFrame:
    """Summarize early, on-time and late balloon releases by station and month.

    Balloons are released before the nominal hour so that they are aloft by then. A release is on
    time if its offset from that hour is between ``earliest`` and ``latest`` minutes. Release times
    have no date, so the nearest occurrence is used: 23:15 is 45 minutes before a 00 UTC launch.
    """
    half_day = MINUTES_PER_DAY // 2
    raw_offset = col("release_minute") - 60 * col("launch_hour")
    offset = pmod(raw_offset + half_day, lit(MINUTES_PER_DAY)) - half_day
    on_time_count = count_if(offset.between(earliest, latest))
    return (
        get_latest_headers(headers_df.filter("launch_hour is not null"))
        .groupBy("station", format_month("launch_date").alias("obs_month"))
        .agg(
            count("*").alias("launches"),
            count(offset).alias("timed"),
            count_if(offset < earliest).alias("early"),
            count_if(offset > latest).alias("late"),
            avg(offset).alias("mean_offset_minutes"),
            percent(on_time_count, count(offset)).alias("pct_on_time"),
        )
    )


def station_position_check(
    headers_df: DataFrame, locations_df: DataFrame, max_km: float = LINK_KM
) -> DataFrame:
    """Return each station's launch positions and their distance from its inventory position.

    A ``displaced`` position means that the station moved, the inventory is wrong, or launches were
    recorded under the wrong ID. ``distance_km`` and ``displaced`` are null if the station has no
    inventory position.
    """
    listed_df = locations_df.selectExpr(
        "station", "lat as listed_lat", "lon as listed_lon"
    )
    distance = great_circle_km("lat", "lon", "listed_lat", "listed_lon")
    return (
        get_latest_headers(headers_df)
        .filter("lat between -90 and 90 and lon between -180 and 180")
        .groupBy("station", "lat", "lon")
        .agg(
            count("*").alias("launches"),
            F.min("launch_date").alias("first_date"),
            F.max("launch_date").alias("last_date"),
        )
        .join(listed_df, "station", "left")
        .withColumn("distance_km", when(isnotnull("listed_lat"), distance))
        .withColumn("displaced", col("distance_km") > max_km)
        .drop("listed_lat", "listed_lon")
    )
