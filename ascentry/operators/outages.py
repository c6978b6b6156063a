"""Detect station outages, outage clusters across neighbours and continuous reporting spells."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    struct,
    unix_micros,
)

from ascentry.clock import CYCLE, periods_since_epoch
from ascentry.functions.times import cycle_start, instant, utc_date
from ascentry.operators.components import connected_components
from ascentry.operators.coverage import reported_cycles
from ascentry.operators.lookback import DAY_MICROS
from ascentry.operators.neighbours import find_neighbours_among
from ascentry.sources.scratch import materialize


def station_outages(levels: DataFrame, end: datetime) -> DataFrame:
    """Find each station's runs of consecutive missed cycles, from its first report to ``end``."""
    final_cycle = periods_since_epoch(end, CYCLE)
    first, last = col("first"), col("last")
    return _gaps(
        reported_cycles(levels.filter(col("obs_time") <= instant(end))), final_cycle
    ).select(
        "station",
        cycle_start(first).alias("first_missed"),
        cycle_start(last).alias("last_missed"),
        (last - first + 1).alias("missed_cycles"),
        (last == final_cycle).alias("ongoing"),
    )


def outage_clusters(
    levels: DataFrame, locations: DataFrame, num_neighbours: int = 3
) -> DataFrame:
    """Cluster outages that overlap in time at neighbouring stations into events.

    Only gaps between two reports are included. Two stations are neighbours if either is among the
    other's nearest. An event affecting many stations suggests a shared feed problem or weather.
    """
    cycles = materialize(
        reported_cycles(levels).join(locations, "station", "left_semi")
    )
    outages = materialize(
        _gaps(cycles).withColumn("node", concat_ws(" ", "first", "station"))
    )
    missed_cycles = outages.select(
        "node", "station", explode(sequence("first", "last"))
    )
    overlap_edges = (
        missed_cycles.toDF("a", "station", "cycle_no")
        .join(find_neighbours_among(locations, cycles, num_neighbours), "station")
        .join(
            missed_cycles.toDF("b", "neighbour", "cycle_no"), ["neighbour", "cycle_no"]
        )
        .select("a", "b")
    )
    # Aggregate by station first to avoid a distinct count; a station has few outages per event.
    event_stations = (
        outages.join(connected_components(overlap_edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("event"), "station")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum(col("last") - col("first") + 1).alias("misses"),
        )
    )
    events = event_stations.groupBy("event").agg(
        cycle_start(F.min("first")).alias("first_cycle"),
        F.min(struct("first", "station")).station.alias("first_station"),
        cycle_start(F.max("last")).alias("last_cycle"),
        count("*").alias("stations"),
        F.sum("misses").alias("misses"),
    )
    return events.drop("event")


def reporting_spells(launches: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Sessionize distinct launches into spells, starting a new one after a gap of over 24 hours.

    ``known`` contains existing spells, which new launches may extend or merge. Launches on the
    same day always share a spell and are pre-aggregated, so the number of days bounds each
    station's window partition.
    """
    intervals = (
        launches.groupBy("station", utc_date().alias("date"))
        .agg(
            F.min("obs_time").alias("spell_start"),
            F.max("obs_time").alias("spell_end"),
            count("*").alias("launches"),
        )
        .drop("date")
    )
    if known is not None:
        intervals = intervals.unionByName(known)
    station_window = Window.partitionBy("station").orderBy("spell_start")
    max_previous_end = F.max("spell_end").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("spell_start") - unix_micros(max_previous_end)
    return (
        intervals.withColumn("breaks", gap_micros > DAY_MICROS)
        .withColumn("spell", count_if("breaks").over(station_window))
        .groupBy("station", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("launches").alias("launches"),
        )
        .drop("spell")
    )


def _gaps(cycles: DataFrame, final_cycle: int | None = None) -> DataFrame:
    """Return the ``first`` and ``last`` cycle of each gap.

    Ongoing gaps are included only if ``final_cycle`` is given. A station's window partition has
    at most two rows per day.
    """
    next_cycle = lead("cycle_no").over(
        Window.partitionBy("station").orderBy("cycle_no")
    )
    return cycles.select(
        "station",
        (col("cycle_no") + 1).alias("first"),
        coalesce(next_cycle - 1, lit(final_cycle)).alias("last"),
    ).filter("first <= last")
