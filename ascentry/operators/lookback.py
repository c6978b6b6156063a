"""Lookback windows and helpers for aggregating over several of them in one scan.

The windows overlap, and duplicating every level for each of its windows would triple the work.
However, windows can disagree on a day's rows only on their first and last days, so
``assign_window_masks`` tags each level with a bitmask of the windows that cover the same part of
its day. Metrics aggregate by date and mask, and ``explode_window_mask`` then expands the much
smaller result to one row per window.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    lit,
    posexplode,
    timestamp_micros,
    unix_date,
)

from ascentry.clock import DAY, MICROSECOND, as_utc, days_before, periods_since_epoch
from ascentry.functions.times import day_number, instant, utc_date

# Length of each standard window in days. `ytd` uses the day of year of the window end,
# so it starts on 31 December, at the same time of day as the end.
WINDOW_DAYS = {"7d": 7, "30d": 30, "3mo": 90, "6mo": 180, "ytd": None, "1yr": 365}
# A window mask must fit in a signed 64-bit integer.
MAX_WINDOWS = 63

DAY_MICROS = DAY // MICROSECOND


@dataclass(frozen=True)
class LookbackWindow:
    """A labelled time range. Both bounds are inclusive, and neither is truncated to midnight."""

    label: str
    start: datetime
    end: datetime

    @property
    def micros(self) -> range:
        """The window as a range of microseconds since the Unix epoch."""
        return range(periods_since_epoch(self.start), periods_since_epoch(self.end) + 1)

    def select(self, levels: DataFrame) -> DataFrame:
        """Return the rows within the window."""
        return filter_time_range(levels, self.start, self.end)


def build_lookback_window(end: datetime | str, label: str) -> LookbackWindow:
    """Build the standard window ``label`` ending at ``end``. Raises ``ValueError`` if it is unknown."""
    end = as_utc(end)
    if label not in WINDOW_DAYS:
        raise ValueError(
            f"unknown window label {label!r}; choose from {', '.join(WINDOW_DAYS)}"
        )
    return LookbackWindow(
        label, days_before(end, WINDOW_DAYS[label] or end.timetuple().tm_yday), end
    )


def build_lookback_windows(
    end: datetime | str, labels: Iterable[str] | None = None, days: int | None = None
) -> list[LookbackWindow]:
    """Build the named windows (default: all), plus an optional ``days``-day window such as ``14d``."""
    end = as_utc(end)
    windows = [
        build_lookback_window(end, label)
        for label in (WINDOW_DAYS if labels is None else labels)
    ]
    if days is not None:
        windows.append(LookbackWindow(f"{days}d", days_before(end, days), end))
    return list(dict.fromkeys(windows))


def span(windows: Sequence[LookbackWindow]) -> tuple[datetime, datetime]:
    """Return the earliest start and the latest end of the windows."""
    if not 1 <= len(windows) <= MAX_WINDOWS:
        raise ValueError(
            f"one scan serves 1 to {MAX_WINDOWS} windows, not {len(windows)}"
        )
    return min(w.start for w in windows), max(w.end for w in windows)


def filter_time_range(levels: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the rows with ``obs_time`` between ``start`` and ``end`` (inclusive, UTC)."""
    return levels.filter(col("obs_time").between(instant(start), instant(end)))


def filter_days(levels: DataFrame, days: Iterable[int]) -> DataFrame:
    """Return the rows whose ``obs_time`` falls on one of the given epoch days."""
    days_sql = ", ".join(map(str, days)) or "null"
    return (
        levels.withColumn("_day", day_number())
        .filter(f"_day in ({days_sql})")
        .drop("_day")
    )


def window_mask(windows: Sequence[LookbackWindow]) -> Column:
    """Return a bitmask of the windows that contain ``obs_time``."""
    bit_exprs = (
        f"if(unix_micros(obs_time) between {w.micros[0]} and {w.micros[-1]}, {1 << bit}L, 0L)"
        for bit, w in enumerate(windows)
    )
    return expr(" | ".join(bit_exprs))


def assign_window_masks(
    levels: DataFrame, windows: Sequence[LookbackWindow]
) -> DataFrame:
    """Filter to the rows in any window, and add ``date`` and a ``windows`` bitmask.

    The rows with a given date and mask are exactly those that each window in the mask contains on
    that date. Rows are duplicated only on days that some window covers partially.
    """
    in_span = filter_time_range(levels, *span(windows))
    boundaries = {bound for w in windows for bound in (w.micros.start, w.micros.stop)}
    midnights = {
        bound - bound % DAY_MICROS + offset
        for bound in boundaries
        for offset in (0, DAY_MICROS)
    }
    when_clauses = " ".join(
        f"when obs_time >= timestamp_micros({start_micros}) "
        f"then cast(array({', '.join(map(str, _get_masks_at(start_micros, windows)))}) as array<bigint>)"
        for start_micros in sorted(boundaries | midnights, reverse=True)
    )
    masks = expr(f"case {when_clauses} end")
    return in_span.select(
        "*", utc_date().alias("date"), explode(masks).alias("windows")
    )


def get_partial_days(windows: Sequence[LookbackWindow]) -> list[int]:
    """Return the epoch days that at least one window covers only partially."""
    boundaries = {bound for w in windows for bound in (w.micros.start, w.micros.stop)}
    return sorted({bound // DAY_MICROS for bound in boundaries if bound % DAY_MICROS})


def filter_full_days(daily: DataFrame, windows: Sequence[LookbackWindow]) -> DataFrame:
    """Keep the rows whose ``date`` is in a window and not in ``get_partial_days``, and add the mask."""
    first_day, last_day = (
        lit(periods_since_epoch(bound, DAY)) for bound in span(windows)
    )
    epoch_day = unix_date("date")
    return (
        daily.filter(
            col("date").between(*map(date_from_unix_date, (first_day, last_day)))
        )
        .filter(~epoch_day.isin(get_partial_days(windows)))
        .withColumn("obs_time", timestamp_micros(epoch_day * DAY_MICROS))
        .select(*daily.columns, window_mask(windows).alias("windows"))
        .filter("windows != 0")
    )


def explode_window_mask(df: DataFrame, windows: Sequence[LookbackWindow]) -> DataFrame:
    """Explode the ``windows`` bitmask into one row per window, identified by ``window_label``."""
    labels = posexplode(lit([w.label for w in windows])).alias("_bit", "window_label")
    return (
        df.select(labels, "*")
        .filter("getbit(windows, _bit) = 1")
        .drop("_bit", "windows")
    )


def assign_window_labels(df: DataFrame, windows: Sequence[LookbackWindow]) -> DataFrame:
    """Explode each row into one row per window that contains its ``obs_time``."""
    in_span = filter_time_range(df, *span(windows))
    return explode_window_mask(
        in_span.withColumn("windows", window_mask(windows)), windows
    )


def _get_masks_at(micros: int, windows: Sequence[LookbackWindow]) -> list[int]:
    """Group the windows containing ``micros`` into bitmasks by the part of that day they cover."""
    day_start = micros - micros % DAY_MICROS
    masks = defaultdict(int)
    for bit, window in enumerate(windows):
        if micros in (window_range := window.micros):
            masks[
                max(window_range.start, day_start),
                min(window_range.stop, day_start + DAY_MICROS),
            ] |= (
                1 << bit
            )
    return list(masks.values())
