"""Approximate statistics in fixed memory, and half-day summaries that combine into any window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from ascentry.clock import CYCLE, EPOCH
from ascentry.functions.bands import band_name
from ascentry.functions.times import micros_into, utc_date
from ascentry.operators.lookback import LookBack, label_windows, split_days, with_labels
from ascentry.operators.merge import without_nan
from ascentry.operators.metrics import (
    STAT_COLUMNS,
    STAT_MEASURES,
    STAT_QUANTILES,
    banded,
)
from ascentry.schemas import LAUNCH_KEY

# KLL sketches of this size miss a rank by under 0.4% in 99 cases of 100.
KLL_SIZE = 800
# HyperLogLog with 2**14 registers has a standard error of 0.8%.
HLL_BITS = 14

QUANTILE_SUMMARIES = "date date, obs_time timestamp, band string, measure string, readings bigint, sketch binary"
COUNT_SUMMARIES = (
    "date date, obs_time timestamp, level_rows bigint, stations binary, launches binary"
)


def approx_band_stats_daily(
    levels: DataFrame, windows: Sequence[LookBack]
) -> DataFrame:
    """Estimates of the daily band statistics, from one scan whatever the readings' resolution."""
    estimates = [
        _estimate(kll_sketch_agg_double(column, KLL_SIZE), fraction).alias(
            f"{name}_{statistic}"
        )
        for name, column in STAT_MEASURES.items()
        for statistic, fraction in STAT_QUANTILES.items()
    ]
    days = without_nan(banded(split_days(levels, windows))).groupBy(
        "date", "windows", "band_index"
    )
    return with_labels(days.agg(*estimates), windows).select(
        "window_label", "date", band_name("band_index").alias("band"), *STAT_COLUMNS
    )


def quantile_summaries(levels: DataFrame) -> DataFrame:
    """A quantile sketch for each half day, band and measure that has a reading."""
    sketches = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("readings"),
            kll_sketch_agg_double(name, KLL_SIZE).alias("sketch"),
        )
        for name in STAT_MEASURES.values()
    ]
    return (
        without_nan(banded(levels))
        .groupBy(_slot(), "band_index")
        .agg(array(*sketches).alias("sketches"))
        .withColumns({"date": utc_date(), "band": band_name("band_index")})
        .select("date", "obs_time", "band", inline_outer("sketches"))
        .filter("readings > 0")
    )


def count_summaries(levels: DataFrame) -> DataFrame:
    """Each half day's rows, and sketches of its distinct stations and launches."""
    slots = levels.groupBy(_slot()).agg(
        count("*").alias("level_rows"),
        hll_sketch_agg(xxhash64("station"), HLL_BITS).alias("stations"),
        hll_sketch_agg(xxhash64(*LAUNCH_KEY), HLL_BITS).alias("launches"),
    )
    return slots.select(utc_date().alias("date"), "*")


def window_quantiles(summaries: DataFrame, windows: Sequence[LookBack]) -> DataFrame:
    """Each whole window's median and 95th percentile by band, from ``quantile_summaries``."""
    merged = kll_merge_agg_double("sketch", KLL_SIZE)
    estimates = [_estimate(merged, q).alias(name) for name, q in STAT_QUANTILES.items()]
    return (
        _label_slots(summaries, windows)
        .groupBy("window_label", "band", "measure")
        .agg(F.sum("readings").alias("readings"), *estimates)
    )


def window_counts(summaries: DataFrame, windows: Sequence[LookBack]) -> DataFrame:
    """Each window's exact rows and estimated stations and launches, from ``count_summaries``."""
    sketched = ("stations", "launches")
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketched
    ]
    return (
        _label_slots(summaries, windows)
        .groupBy("window_label")
        .agg(F.sum("level_rows").alias("level_rows"), *estimates)
    )


def _estimate(sketch: Column, fraction: float) -> Column:
    filled = kll_sketch_get_n_double(sketch) > 0
    return when(filled, kll_sketch_get_quantile_double(sketch, lit(fraction)))


def _slot() -> Column:
    """The ``obs_time`` that stands for a level's half day.

    Windows include their end, so the very instant of 00:00 or 12:00 is a slot of its own. The
    rest of the half day is represented by the microsecond after it.
    """
    surplus = greatest(micros_into("obs_time", CYCLE) - 1, lit(0))
    return timestamp_micros(unix_micros("obs_time") - surplus).alias("obs_time")


def _label_slots(summaries: DataFrame, windows: Sequence[LookBack]) -> DataFrame:
    if any((bound - EPOCH) % CYCLE for w in windows for bound in (w.start, w.end)):
        raise ValueError(
            "summaries answer only windows that start and end at 00:00 or 12:00 UTC"
        )
    return label_windows(summaries, windows)
