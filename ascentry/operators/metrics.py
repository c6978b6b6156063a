"""The four monitoring metrics, for any set of look-back windows at once.

Shares are taken of the *network*: the stations seen in the window at any hour and pressure.
Gaps are absent rows, not zeros.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    expr,
    get,
    getbit,
    lit,
    posexplode,
    row_number,
    unix_date,
    when,
)

from ascentry.functions.bands import BAND_EDGES, BANDS, band_index, band_name
from ascentry.functions.times import (
    cycle_bit,
    cycle_start,
    days_between,
    instant,
    utc_date,
)
from ascentry.functions.values import percent
from ascentry.operators.lookback import (
    LookBack,
    filter_time_range,
    span,
    split_days,
    with_labels,
)
from ascentry.operators.quantiles import exact_quantiles

CYCLES_PER_DAY = 2
# The measures that get statistics, by the prefix of their result columns, and the statistics.
STAT_MEASURES = {"t": "t", "td": "td", "wind": "wspd"}
STAT_QUANTILES = {"med": 0.5, "p95": 0.95}
STAT_COLUMNS = tuple(f"{m}_{q}" for m in STAT_MEASURES for q in STAT_QUANTILES)


def station_days(levels: DataFrame, windows: Sequence[LookBack]) -> DataFrame:
    """Reduce levels to one row per station, date and window mask: all that three metrics need.

    ``cycles`` has a bit for each cycle with a launch, and ``band_cycles`` such a pair of bits
    for each band. Bits combine before the shuffle, however many rows a station sends.
    """
    return _sightings(split_days(levels, windows), "date", "windows")


def station_dates(levels: DataFrame) -> DataFrame:
    """The ``station_days`` of whole dates, without windows."""
    return _sightings(levels.withColumn("date", utc_date()), "date")


def launches_by_cycle(days: DataFrame, windows: Sequence[LookBack]) -> DataFrame:
    """The stations that reported in each cycle and their share, from ``station_days``."""
    reported = [getbit("cycles", lit(bit)) for bit in range(CYCLES_PER_DAY)]
    return _totals_with_network_size(days, windows, reported).select(
        "window_label",
        cycle_start(unix_date("date") * CYCLES_PER_DAY + col("place")).alias("cycle"),
        col("total").cast("int").alias("stations_reporting"),
        percent(col("total"), col("network_size")).alias("pct_reporting"),
        "network_size",
    )


def missingness_by_band(days: DataFrame, windows: Sequence[LookBack]) -> DataFrame:
    """The daily share of expected launches that have a level in each band, from ``station_days``.

    Every station is expected twice on every date, even one that a window holds only in part. A
    level is present even if all its measures are missing.
    """
    present = [
        expr(f"bit_count(band_cycles & {0b11 << 2 * band})")
        for band in range(len(BANDS))
    ]
    expected_launches = CYCLES_PER_DAY * col("network_size")
    return _totals_with_network_size(days, windows, present).select(
        "window_label",
        "date",
        band_name("place").alias("band"),
        percent(col("total"), expected_launches).alias("pct_present"),
    )


def band_stats_daily(levels: DataFrame, windows: Sequence[LookBack]) -> DataFrame:
    """The exact daily median and 95th percentile of each measure by band, for each window."""
    stats = band_stats(split_days(levels, windows), ["date", "windows"])
    return with_labels(stats, windows).select(
        "window_label", "date", "band", *STAT_COLUMNS
    )


def station_uptime(
    levels: DataFrame, windows: Sequence[LookBack], now: datetime | Column
) -> DataFrame:
    """Each station's latest ``obs_time`` in each window, and the calendar days from it to now.

    Windows that end together have the same latest time, so one small aggregate serves them all.
    As a column, ``now`` may depend on ``window_label``.
    """
    now = instant(now) if isinstance(now, datetime) else now
    ends = sorted({window.micros[-1] for window in windows})
    maxima = (
        f"max(obs_time) filter (where obs_time <= timestamp_micros({end}))"
        for end in ends
    )
    latest = expr(f"array({', '.join(maxima)}) as latest")
    times = [
        (f"latest[{ends.index(window.micros[-1])}]", window.micros[0])
        for window in windows
    ]
    seen = (
        f"if({time} >= timestamp_micros({start}), {time}, null)"
        for time, start in times
    )
    label = get(lit([window.label for window in windows]), "place").alias(
        "window_label"
    )
    age = days_between("last_seen", now).alias("days_since_last")
    return (
        filter_time_range(levels, *span(windows))
        .groupBy("station")
        .agg(latest)
        .selectExpr(
            "station", f"posexplode(array({', '.join(seen)})) as (place, last_seen)"
        )
        .filter("last_seen is not null")
        .select(label, "station", "last_seen", age)
    )


def banded(levels: DataFrame) -> DataFrame:
    """The levels that lie in a band, with its ``band_index``."""
    return levels.filter(col("pressure") <= BAND_EDGES[0]).withColumn(
        "band_index", band_index()
    )


def band_stats(
    levels: DataFrame, keys: Sequence[str], measures: Iterable[str] = STAT_MEASURES
) -> DataFrame:
    """``rows`` and the exact statistics by ``keys`` and band, pooling all levels unweighted."""
    columns = {name: STAT_MEASURES[name] for name in measures}
    in_bands = banded(levels).withColumnRenamed("band_index", "band")
    stats = exact_quantiles(in_bands, [*keys, "band"], columns, STAT_QUANTILES)
    return stats.withColumn("band", band_name("band"))


def band_stats_by_date(
    levels: DataFrame, measures: Iterable[str] = STAT_MEASURES
) -> DataFrame:
    """The exact statistics of each date and band, without windows."""
    return band_stats(levels.withColumn("date", utc_date()), ["date"], measures).drop(
        "rows"
    )


def station_band_stats(levels: DataFrame) -> DataFrame:
    """The exact statistics by band for each station, and with a null station for all of them."""
    stats = band_stats(levels, ["station"]).unionByName(
        band_stats(levels, []), allowMissingColumns=True
    )
    return stats.withColumnRenamed("rows", "level_rows")


def window_band_totals(levels: DataFrame, windows: Sequence[LookBack]) -> DataFrame:
    """How much each window holds in each band, and since when. Levels in no band are 'none'.

    ``band_no`` orders a window's bands by first appearance, as a chart lists them.
    """
    days = (
        split_days(levels, windows)
        .groupBy("station", band_index().alias("band_index"), "date", "windows")
        .agg(count("*").alias("rows"), bit_count(bit_or(cycle_bit())).alias("pairs"))
    )
    stations = days.groupBy("station", "band_index", "windows").agg(
        F.sum("rows").alias("rows"),
        F.sum("pairs").alias("pairs"),
        F.min("date").alias("date"),
    )
    totals = (
        with_labels(stations, windows)
        .groupBy("window_label", band_name("band_index").alias("band"))
        .agg(
            F.sum("rows").alias("level_rows"),
            count_distinct("station").alias("stations"),
            F.min("date").alias("first_date"),
            F.sum("pairs").alias("present_pairs"),
        )
    )
    band = col("band")
    appearance = Window.partitionBy("window_label").orderBy(
        band.isNull(), "first_date", band
    )
    numbered = totals.withColumn(
        "band_no", when(band.isNotNull(), row_number().over(appearance))
    )
    return numbered.fillna({"band": "none"})


def _sightings(levels: DataFrame, *keys: str) -> DataFrame:
    return (
        levels.withColumn("cycle", cycle_bit())
        .groupBy("station", *keys)
        .agg(
            F.max("obs_time").alias("last_seen"),
            bit_or("cycle").alias("cycles"),
            bit_or(call_function("shiftleft", col("cycle"), 2 * band_index())).alias(
                "band_cycles"
            ),
        )
    )


def _totals_with_network_size(
    days: DataFrame, windows: Sequence[LookBack], counts: Sequence[Column]
) -> DataFrame:
    """Sum each of ``counts`` by window and date, and attach the window's ``network_size``.

    One row per positive ``total``; ``place`` says which count it is. Grouping sets yield the
    daily sums and the distinct stations from one pass. They meet in a window function whose
    partitions hold one row per date.
    """
    names = [f"count_{place}" for place in range(len(counts))]
    sums = [F.sum(name).alias(name) for name in names]
    by_date_or_station = (
        days.withColumns({"part": col("windows"), **dict(zip(names, counts))})
        .groupingSets([["date", "part"], ["station"]], "date", "part", "station")
        .agg(bit_or("windows").alias("windows"), *sums)
    )
    network_size = F.sum("stations").over(Window.partitionBy("window_label"))
    return (
        with_labels(by_date_or_station, windows)
        .groupBy("window_label", "date")
        .agg(count("station").alias("stations"), *sums)
        .withColumn("network_size", network_size)
        .select("*", posexplode(array(*names)).alias("place", "total"))
        .filter("date is not null and total > 0")
    )
