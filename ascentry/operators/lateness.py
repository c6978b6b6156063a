"""Measure arrival delays and the impact of late-arriving data on published metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    greatest,
    lit,
    nullifzero,
    unix_micros,
)

from ascentry.functions.times import cycle_number, cycle_start
from ascentry.functions.values import percent
from ascentry.operators.cleaning import normalize_levels
from ascentry.operators.lookback import DAY_MICROS, LookbackWindow
from ascentry.schemas import LAUNCH_KEY


def arrival_delay(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Count new launches by the delay, in days rounded up, until their first ingestion run.

    ``pct_covered`` is the cumulative percentage that a rolling ingest of that many days would capture.
    """
    # A launch's levels share one date string, so deduplicating first avoids most of the parsing.
    raw_launches = raw.groupBy("station", "date_text").agg(
        F.min("run_end").alias("run_end")
    )
    delay_micros = unix_micros(F.min("run_end")) - unix_micros("obs_time")
    delay_counts = (
        normalize_levels(raw_launches)
        .filter("obs_time is not null")
        .join(stored.select(*LAUNCH_KEY).distinct(), list(LAUNCH_KEY), "left_anti")
        .groupBy(*LAUNCH_KEY)
        .agg(
            greatest(ceil(delay_micros / DAY_MICROS), lit(0))
            .cast("int")
            .alias("delay_days")
        )
        .groupBy("delay_days")
        .agg(count("*").alias("launches"))
    )
    # Only one row per delay value remains, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    launch_sum = F.sum("launches")
    return delay_counts.withColumn(
        "pct_covered",
        percent(launch_sum.over(cumulative_window), launch_sum.over(total_window)),
    )


def late_data_impact(
    stored: DataFrame, incoming: DataFrame, window: LookbackWindow
) -> DataFrame:
    """Compare each cycle's station count and percentage before and after upserting ``incoming``.

    An upsert never deletes keys, so the resulting launches are the union of both inputs and the
    merge itself does not need to run.
    """
    combined = stored.select(*LAUNCH_KEY, lit(True).alias("known")).unionByName(
        incoming.select(*LAUNCH_KEY, lit(False).alias("known"))
    )
    station_cycles = (
        window.select(combined)
        .groupBy("station", cycle_number().alias("cycle_no"))
        .agg(bool_or("known").alias("known"))
    )
    grouped_counts = station_cycles.groupingSets(
        [["cycle_no"], ["station"]], "cycle_no", "station"
    ).agg(count_if("known").alias("before"), count("*").alias("after"))
    stages = ("before", "after")
    is_station_row = col("station").isNotNull()
    cycle_counts = grouped_counts.groupBy("cycle_no").agg(
        *[F.sum(stage).cast("int").alias(f"stations_{stage}") for stage in stages],
        *[
            count_if(is_station_row & (col(stage) > 0)).alias(f"network_{stage}")
            for stage in stages
        ],
    )
    # Only one row per cycle remains, so an unpartitioned window is safe.
    pct_columns = {
        f"pct_{stage}": percent(
            nullifzero(f"stations_{stage}"),
            F.sum(f"network_{stage}").over(Window.partitionBy()),
        )
        for stage in stages
    }
    cycle = cycle_start(col("cycle_no")).alias("cycle")
    return (
        cycle_counts.withColumns(pct_columns)
        .filter("cycle_no is not null")
        .select(cycle, "stations_before", "stations_after", *pct_columns)
    )
