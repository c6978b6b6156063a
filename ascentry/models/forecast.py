"""Predict whether a station will report in the next cycle.

A station's recent history is encoded as a *pattern* of features: which of the last four cycles it
reported in, and how often in the last week it reported at the forecast hour and at the other
synoptic hour. The forecast is the network-wide reporting rate following that pattern. Rates for
rare patterns are smoothed towards the rate of a coarser pattern.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, lag, lead, lit

from ascentry.clock import CYCLE, periods_since_epoch
from ascentry.functions.times import cycle_start
from ascentry.operators.coverage import reported_cycles
from ascentry.sources.scratch import materialize

HISTORY_CYCLES = 14
# Features ordered from coarse to fine. Bit 0 of the `history` bitmask is the previous cycle.
HISTORY_FEATURES = {
    "last_day": "history & 3",
    "day_before": "(history >> 2) & 3",
    "same_hour": f"bit_count(history & {int('10' * 7, 2)})",
    "other_hour": f"bit_count(history & {int('01' * 7, 2)}) div 2",
}
# Smoothing weight of the coarser pattern's rate, as a pseudo-count of observed cycles.
PRIOR_CYCLES = 10


def forecast_next_cycle(levels: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return one-step-ahead forecasts from ``start`` to ``end``, with the ``reported`` outcome.

    Rates are fitted on cycles before ``start``, and only stations that had reported by then are
    included. Each forecast uses only the station's history before the forecast cycle.
    """
    first_cycle = periods_since_epoch(start, CYCLE)
    last_cycle = periods_since_epoch(end, CYCLE)
    cycle_no = col("cycle_no")
    history = materialize(
        _build_cycle_history(
            reported_cycles(levels).filter(cycle_no <= last_cycle), last_cycle
        )
    )

    is_training = cycle_no < first_cycle
    pattern_counts = history.groupBy(*HISTORY_FEATURES).agg(
        count_if(is_training).alias("trials"),
        count_if(is_training & col("reported")).alias("reports"),
    )
    probability = lit(0.5)
    for num_features in range(1, len(HISTORY_FEATURES) + 1):
        pattern_window = Window.partitionBy(*list(HISTORY_FEATURES)[:num_features])
        probability = (
            F.sum("reports").over(pattern_window) + PRIOR_CYCLES * probability
        ) / (F.sum("trials").over(pattern_window) + PRIOR_CYCLES)
    # There are at most 512 patterns, so the probabilities are small enough to broadcast.
    return (
        history.filter(~is_training & (col("first_report") < first_cycle))
        .join(
            broadcast(pattern_counts.withColumn("probability", probability)),
            list(HISTORY_FEATURES),
        )
        .select(
            "station", cycle_start(cycle_no).alias("cycle"), "reported", "probability"
        )
    )


def _build_cycle_history(cycles: DataFrame, last_cycle: int) -> DataFrame:
    """Return each cycle from a station's first report to ``last_cycle``, with history features."""
    station_window = Window.partitionBy("station").orderBy("cycle_no")
    reported = col("reported").cast("int")
    history_mask = sum(
        lag(reported, bit + 1, 0).over(station_window) * (1 << bit)
        for bit in range(HISTORY_CYCLES)
    )
    return (
        cycles.withColumn(
            "until", lead("cycle_no", 1, last_cycle + 1).over(station_window) - 1
        )
        .selectExpr(
            "station", "posexplode(sequence(cycle_no, until)) as (silence, cycle_no)"
        )
        .withColumn("reported", col("silence") == 0)
        .withColumns(
            {
                "history": history_mask,
                "first_report": F.min("cycle_no").over(station_window),
            }
        )
        .withColumns(
            {name: expr(expression) for name, expression in HISTORY_FEATURES.items()}
        )
        .drop("silence", "history")
    )
