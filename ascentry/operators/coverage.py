"""Network reporting coverage by cycle, hour, month and region, and against the roster."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    dayofmonth,
    explode,
    expr,
    get,
    grouping,
    isnull,
    lag,
    last_day,
    lead,
    lit,
    pmod,
    sort_array,
    substring,
    weekday,
    when,
)

from ascentry.clock import DAY, HOUR, cycle_numbers
from ascentry.functions.bands import BANDS, band_index
from ascentry.functions.times import (
    cycle_bit,
    cycle_number,
    cycle_start,
    days_between,
    instant,
    is_synoptic,
    format_month,
    utc_date,
    utc_hour,
    utc_month,
)
from ascentry.functions.values import percent
from ascentry.operators.lookback import LookbackWindow, filter_time_range
from ascentry.operators.metrics import CYCLES_PER_DAY
from ascentry.operators.stations import deduplicate_inventory
from ascentry.schemas import LAUNCH_KEY

# Selects the 00 UTC cycles from a cycle bitmask with two bits per day.
MIDNIGHT_CYCLES_MASK = int("01" * 31, 2)


def reported_cycles(levels: DataFrame) -> DataFrame:
    """Return the distinct ``(station, cycle_no)`` pairs of the synoptic rows."""
    synoptic = levels.filter(is_synoptic())
    return synoptic.select("station", cycle_number().alias("cycle_no")).distinct()


def build_cycle_calendar(
    spark: SparkSession, start: datetime, end: datetime
) -> DataFrame:
    """Return one row per ``cycle_no`` in the period, whether or not it was reported."""
    cycles = cycle_numbers(start, end)
    return spark.range(cycles.start, cycles.stop, 1, 1).selectExpr(
        "cast(id as int) as cycle_no"
    )


def roster_reporting_by_cycle(
    levels: DataFrame, roster: DataFrame, window: LookbackWindow
) -> DataFrame:
    """Count reporting and missing roster stations, and stations not on the roster, per cycle."""
    roster_stations = (
        roster.select("station").distinct().withColumn("listed", lit(True))
    )
    counts = (
        reported_cycles(window.select(levels))
        .join(roster_stations, "station", "left")
        .groupBy("cycle_no")
        .agg(
            count("listed").alias("reporting"),
            count_if(isnull("listed")).alias("unlisted"),
        )
    )
    reporting = col("reporting")
    roster_size = col("roster_size")
    return (
        build_cycle_calendar(levels.sparkSession, window.start, window.end)
        .join(counts, "cycle_no", "left")
        .fillna(0)
        .withColumn("roster_size", roster_stations.agg(count("*")).scalar())
        .select(
            cycle_start(col("cycle_no")).alias("cycle"),
            reporting,
            (roster_size - reporting).alias("missing"),
            "unlisted",
            percent(reporting, roster_size).alias("pct_of_roster"),
        )
    )


def find_silent_stations(
    levels: DataFrame, roster: DataFrame, window: LookbackWindow, now: datetime
) -> DataFrame:
    """Return roster stations with no rows in the window, and their last observation time, if any."""
    last_seen = col("last_seen")
    last_seen_by_station = (
        levels.filter(col("obs_time") <= instant(window.end))
        .groupBy("station")
        .agg(F.max("obs_time").alias("last_seen"))
    )
    return (
        roster.select("station")
        .distinct()
        .join(last_seen_by_station, "station", "left")
        .filter(last_seen.isNull() | (last_seen < instant(window.start)))
        .withColumn("days_since_last", days_between(last_seen, instant(now)))
    )


def reporting_drop_alerts(
    levels: DataFrame,
    window: LookbackWindow,
    baseline_days: int = 7,
    alert_below: float = 0.5,
) -> DataFrame:
    """Compare each cycle's station count with the trailing median for the same hour of day.

    Cycles with no reports count as zero. ``baseline_days`` must be odd so the median is an integer.
    """
    if baseline_days < 1 or baseline_days % 2 == 0:
        raise ValueError("the baseline needs an odd number of days")
    start = window.start - baseline_days * DAY - HOUR
    reported = reported_cycles(filter_time_range(levels, start, window.end))
    cycle_no = col("cycle_no")
    baseline_window = (
        Window.partitionBy(pmod(cycle_no, lit(CYCLES_PER_DAY)))
        .orderBy(cycle_no)
        .rowsBetween(-baseline_days, -1)
    )
    median = get(
        sort_array(collect_list("count").over(baseline_window)), baseline_days // 2
    )
    return (
        build_cycle_calendar(levels.sparkSession, start, window.end)
        .join(reported.groupBy("cycle_no").count(), "cycle_no", "left")
        .fillna(0)
        .withColumn("baseline", median.cast("int"))
        .filter(cycle_no >= cycle_numbers(window.start, window.end).start)
        .select(
            cycle_start(cycle_no).alias("cycle"),
            col("count").cast("int").alias("stations_reporting"),
            "baseline",
            (col("count") < alert_below * col("baseline")).alias("alert"),
        )
    )


def launches_by_hour(levels: DataFrame) -> DataFrame:
    """Count launches, station-days, stations and rows by month and hour of day."""
    day_bit = _shift_left(lit(1), dayofmonth(utc_date()))
    station_counts = (
        levels.groupBy(*LAUNCH_KEY)
        .count()
        .groupBy("station", utc_month().alias("month"), utc_hour().alias("launch_hour"))
        .agg(
            count("*").alias("launches"),
            bit_count(bit_or(day_bit)).alias("days"),
            F.sum("count").alias("rows"),
        )
    )
    return station_counts.groupBy(
        format_month("month").alias("obs_month"),
        "launch_hour",
        col("launch_hour").isin(0, 12).alias("synoptic"),
    ).agg(
        F.sum("launches").alias("launches"),
        F.sum("days").alias("station_days"),
        count("*").alias("stations"),
        F.sum("rows").alias("level_rows"),
    )


def station_monthly_completeness(levels: DataFrame) -> DataFrame:
    """Count reported cycles, and cycles with data in every band, per station and month.

    Gaps between a station's first and last month are filled with zeros. A month has at most 62
    cycles, so they fit in a 64-bit mask and only one row per station and month is shuffled.
    """
    cycle_mask = _shift_left(cycle_bit(), CYCLES_PER_DAY * (dayofmonth(utc_date()) - 1))
    all_bands_sql = " & ".join(
        f"bit_or(if(band = {b}, cycle, 0L))" for b in range(len(BANDS))
    )
    monthly_masks = (
        levels.withColumns({"cycle": cycle_mask, "band": band_index()})
        .groupBy("station", utc_month().alias("month"))
        .agg(bit_or("cycle").alias("cycles"), expr(all_bands_sql).alias("full"))
    )
    next_month = lead("month").over(Window.partitionBy("station").orderBy("month"))
    gap_filled = monthly_masks.withColumn(
        "until", coalesce(add_months(next_month, -1), "month")
    ).select(
        "*",
        explode(expr("sequence(0, int(months_between(until, month)))")).alias("later"),
    )

    def count_cycles(mask: Column) -> Column:
        return when(col("later") == 0, bit_count(mask)).otherwise(0)

    month = add_months("month", "later")
    reported_mask = col("cycles")
    expected_cycles = CYCLES_PER_DAY * dayofmonth(last_day(month))
    return gap_filled.select(
        "station",
        format_month(month).alias("obs_month"),
        count_cycles(reported_mask.bitwiseAND(MIDNIGHT_CYCLES_MASK)).alias("cycles_00"),
        count_cycles(reported_mask.bitwiseAND(MIDNIGHT_CYCLES_MASK << 1)).alias(
            "cycles_12"
        ),
        count_cycles(col("full")).alias("full_cycles"),
        percent(count_cycles(reported_mask), expected_cycles).alias("pct_reported"),
    )


def launch_schedule_changes(levels: DataFrame, min_days: int = 4) -> DataFrame:
    """Find the weeks in which a station switched between 00 UTC, 12 UTC and twice-daily launches.

    Weeks start on Monday. A week has a schedule if each cycle is reported on either at least
    ``min_days`` days or none. Other weeks, including empty ones, are treated as outages and skipped.
    """
    day = utc_date()
    cycle_mask = bit_or(_shift_left(cycle_bit(), CYCLES_PER_DAY * weekday(day)))
    days_00, days_12 = (
        bit_count(cycle_mask.bitwiseAND(MIDNIGHT_CYCLES_MASK << bit)) for bit in (0, 1)
    )
    schedule = (
        when((days_00 >= min_days) & (days_12 >= min_days), "00 and 12")
        .when((days_00 >= min_days) & (days_12 == 0), "00 only")
        .when((days_00 == 0) & (days_12 >= min_days), "12 only")
    )
    station_window = Window.partitionBy("station").orderBy("week")
    return (
        levels.filter(is_synoptic())
        .groupBy("station", date_sub(day, weekday(day)).alias("week"))
        .agg(schedule.alias("schedule"))
        .filter("schedule is not null")
        .withColumns(
            {
                f"previous_{name}": lag(name).over(station_window)
                for name in ("week", "schedule")
            }
        )
        .filter("schedule != previous_schedule")
    )


def reporting_by_region(
    levels: DataFrame, inventory: DataFrame, window: LookbackWindow
) -> DataFrame:
    """Summarize reporting in the window by state, with country subtotals and a network total."""
    stations = (
        window.select(levels)
        .groupBy("station")
        .agg(count_distinct(cycle_number()).alias("cycles"))
        .join(deduplicate_inventory(inventory, "state"), "station", "left")
        .fillna({"state": "unknown"})
        .withColumn("country", substring("station", 1, 2))
    )
    grain = (
        when(grouping("country") == 1, "network")
        .when(grouping("state") == 1, "country")
        .otherwise("state")
    )
    regions = stations.rollup("country", "state").agg(
        grain.alias("grain"),
        count("*").alias("stations"),
        F.sum("cycles").alias("cycles"),
    )
    expected_cycles = len(cycle_numbers(window.start, window.end)) * col("stations")
    return regions.select(
        "grain",
        "country",
        "state",
        "stations",
        col("cycles").alias("reported_cycles"),
        percent(col("cycles"), expected_cycles).alias("pct_reporting"),
    )


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value.cast("bigint"), num_bits)
