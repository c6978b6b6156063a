"""Expressions for UTC dates, hours and launch cycles.

Spark's ``hour``, ``to_date`` and ``date_trunc`` depend on the session time zone. These expressions
use epoch arithmetic instead, which is both independent of the time zone and cheaper.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    format_string,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
    when,
)

from ascentry.clock import CYCLE, DAY, HOUR, MICROSECOND, periods_since_epoch
from ascentry.functions.text import extract_span

# Date and time separated by a space or T, with an optional Z or UTC offset of at most 18 hours.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:|Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"
# Character spans of the components of a matching timestamp string.
LOCAL_TIME = (1, 19)
OFFSET_SIGN = (20, 20)
OFFSET_HOURS = (21, 22)
OFFSET_MINUTES = (24, 25)


def instant(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal. Raises unless ``dt`` is in UTC."""
    return timestamp_micros(lit(periods_since_epoch(dt)))


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp, assuming UTC if it has no offset; null if malformed."""
    # Subtracting the offset manually is much cheaper than the time zone lookup in a cast.
    local_ts = extract_span(text, LOCAL_TIME).try_cast("timestamp_ntz")
    seconds = (local_ts - expr("timestamp_ntz '1970-01-01'")).cast("bigint")
    hours, minutes = (
        extract_span(text, s).cast("int") for s in (OFFSET_HOURS, OFFSET_MINUTES)
    )
    sign = extract_span(text, OFFSET_SIGN)
    abs_offset = hours * 3600 + minutes * 60
    offset = when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)
    return when(text.rlike(TIMESTAMP_PATTERN), timestamp_seconds(seconds - offset))


def micros_into_period(time: Column | str, period: timedelta) -> Column:
    """Return the microseconds elapsed since the start of the period containing ``time``."""
    return pmod(unix_micros(time), lit(period // MICROSECOND))


def floor_time(time: Column | str, period: timedelta) -> Column:
    """Truncate ``time`` to the start of its period."""
    return timestamp_micros(unix_micros(time) - micros_into_period(time, period))


def period_number(time: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing ``time``, counted from the Unix epoch."""
    start_micros = unix_micros(time) - micros_into_period(time, period)
    return call_function("div", start_micros, lit(period // MICROSECOND)).cast("int")


def day_number(time: Column | str = "obs_time") -> Column:
    """Return the UTC date as epoch days, which Python can represent even past the year 9999."""
    return period_number(time, DAY)


def utc_date(time: Column | str = "obs_time") -> Column:
    """Return the UTC date."""
    return date_from_unix_date(day_number(time))


def utc_hour(time: Column | str = "obs_time") -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return (micros_into_period(time, DAY) / (HOUR // MICROSECOND)).cast("int")


def utc_month(time: Column | str = "obs_time") -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(time), "month")


def format_month(month: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(to_date(month).cast("string"), "-", 2)


def format_minute(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in UTC."""
    minute = (micros_into_period(time, HOUR) / 60_000_000).cast("int")
    return format_string(
        "%s %02d:%02d", utc_date(time).cast("string"), utc_hour(time), minute
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of UTC calendar days from ``start`` to ``end``, as a double."""
    return (period_number(end, DAY) - period_number(start, DAY)).cast("double")


def is_synoptic(time: Column | str = "obs_time") -> Column:
    """Return whether the UTC hour is 0 or 12. Times are floored: 00:59 counts, 23:59 does not."""
    return micros_into_period(time, CYCLE) < HOUR // MICROSECOND


def cycle_number(time: Column | str = "obs_time") -> Column:
    """Return the cycle number, which increments every 12 hours; null outside the cycle hours."""
    return when(is_synoptic(time), period_number(time, CYCLE))


def cycle_start(number: Column) -> Column:
    """Return the start timestamp of the given cycle number."""
    return timestamp_micros(number.cast("bigint") * (CYCLE // MICROSECOND))


def cycle_bit(time: Column | str = "obs_time") -> Column:
    """Return 1 for the 00 cycle, 2 for the 12 cycle, else 0; ``bit_or`` gives a daily bitmask."""
    hour = utc_hour(time)
    return when(hour == 0, 1).when(hour == 12, 2).otherwise(0)
