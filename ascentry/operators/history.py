"""Backfill the headline metrics as a daily refresh would have computed them on each day.

Running the metrics once per day and window would read each level hundreds of times. Instead,
each observation becomes a *validity interval*: the refresh days on which it is its station's
latest, or on which its cycle is known. Intervals are aggregated across stations first, so the
result's size depends only on the date range, and only that result is exploded by day and window.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofyear,
    explode,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from ascentry.clock import DAY, days_before, periods_since_epoch
from ascentry.functions.times import (
    cycle_number,
    cycle_start,
    is_synoptic,
    period_number,
    utc_date,
)
from ascentry.functions.values import percent
from ascentry.operators.lookback import DAY_MICROS, WINDOW_DAYS, filter_time_range

MAX_WINDOW_DAYS = 366
REFRESH_KEY = ["window_end", "window_label"]


def headline_history(levels: DataFrame, last_end: datetime, days: int) -> DataFrame:
    """Compute headline metrics per standard window for ``days`` daily refreshes up to ``last_end``."""
    # Refresh days are offsets from last_end (day 0). A row is visible from day `known_on` to windows
    # that start no later than `latest_start`. The two are equal only for rows exactly on a window end.
    offset_micros = unix_micros("obs_time") - periods_since_epoch(last_end)
    known_on = period_number(timestamp_micros(offset_micros + DAY_MICROS - 1), DAY)
    latest_start = F.max(period_number(timestamp_micros(offset_micros), DAY)).alias(
        "latest_start"
    )
    levels_in_range = filter_time_range(
        levels, days_before(last_end, days + MAX_WINDOW_DAYS), last_end
    )

    next_known_on = lead("known_on", 1, 1).over(
        Window.partitionBy("station").orderBy("known_on")
    )
    station_intervals = (
        levels_in_range.groupBy("station", known_on.alias("known_on"))
        .agg(latest_start)
        .withColumn("last_day", next_known_on - 1)
        .groupBy("known_on", "last_day", "latest_start")
        .count()
    )
    cycle_intervals = (
        levels_in_range.filter(is_synoptic())
        .groupBy("station", cycle_number().alias("cycle_no"))
        .agg(F.min(known_on).alias("known_on"), latest_start)
        .groupBy("cycle_no", "known_on", "latest_start")
        .count()
        .withColumn("last_day", lit(0))
    )

    network_sizes = (
        _explode_refresh_windows(station_intervals, last_end, days)
        .groupBy(*REFRESH_KEY)
        .agg(F.sum("count").alias("network_size"))
    )
    cycle_stats = (
        _explode_refresh_windows(
            cycle_intervals.repartition("cycle_no"), last_end, days
        )
        .groupBy(*REFRESH_KEY, "cycle_no")
        .agg(F.sum("count").alias("stations"))
        .groupBy(*REFRESH_KEY)
        .agg(
            count("*").alias("cycles_in_window"),
            cycle_start(F.max("cycle_no")).alias("latest_cycle"),
            max_by("stations", "cycle_no").cast("int").alias("stations_reporting"),
        )
    )
    pct_reporting = percent(col("stations_reporting"), col("network_size"))
    return network_sizes.join(cycle_stats, REFRESH_KEY).withColumn(
        "pct_reporting", pct_reporting
    )


def _explode_refresh_windows(
    intervals: DataFrame, last_end: datetime, days: int
) -> DataFrame:
    """Explode each validity interval into one row per refresh day and window that includes it."""
    first_day = greatest("known_on", lit(1 - days))
    window_end = timestamp_micros(
        col("day") * DAY_MICROS + periods_since_epoch(last_end)
    )
    window_structs = [
        struct(
            lit(label).alias("window_label"),
            (
                lit(lookback_days)
                if lookback_days
                else dayofyear(utc_date("window_end"))
            ).alias("reach"),
        )
        for label, lookback_days in WINDOW_DAYS.items()
    ]
    return (
        intervals.filter(first_day <= col("last_day"))
        .withColumn("day", explode(sequence(first_day, "last_day")))
        .withColumn("window_end", window_end)
        .select("*", inline(array(*window_structs)))
        .filter("day - reach <= latest_start")
    )
