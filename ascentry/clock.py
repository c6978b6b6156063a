"""Datetime helpers for job options. All datetimes are timezone-aware and in UTC."""

import re
from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
# Interval between consecutive launch cycles.
CYCLE = timedelta(hours=12)

MAX_LOOKBACK_DAYS = 36_500


def validate_utc(dt: datetime) -> datetime:
    """Return ``dt`` in UTC, or raise if it is naive or has a non-zero UTC offset."""
    if dt.utcoffset() != timedelta(0):
        raise ValueError(f"{dt.isoformat()} is not a timezone-aware UTC time")
    return dt.astimezone(UTC)


def validate_lookback_days(days: int) -> int:
    """Return ``days``, or raise if it is not between 1 and ``MAX_LOOKBACK_DAYS``."""
    if not 1 <= days <= MAX_LOOKBACK_DAYS:
        raise ValueError(
            f"a look-back of {days} days is outside 1..{MAX_LOOKBACK_DAYS}"
        )
    return days


def parse_stamp(stamp: str) -> datetime:
    """Parse a ``yyyyMMddHH`` string as a UTC datetime, or raise if it is invalid."""
    if not re.fullmatch(r"[0-9]{10}", stamp):
        raise ValueError(f"stamp {stamp!r} is not ten digits, yyyyMMddHH")
    try:
        return datetime.strptime(stamp, "%Y%m%d%H").replace(tzinfo=UTC)
    except ValueError:
        raise ValueError(f"stamp {stamp!r} names no real date and hour") from None


def as_utc(value: datetime | str) -> datetime:
    """Normalize a UTC datetime or a ``yyyyMMddHH`` string to a UTC datetime."""
    return parse_stamp(value) if isinstance(value, str) else validate_utc(value)


def days_before(end: datetime, days: int) -> datetime:
    """Return the start of a lookback of ``days`` days, at the same time of day as ``end``."""
    if validate_lookback_days(days) >= end.toordinal():
        raise ValueError(f"{days} days before {end.isoformat()} is before the year 1")
    return validate_utc(end) - days * DAY


def periods_since_epoch(dt: datetime, period: timedelta = MICROSECOND) -> int:
    """Return the index of the period containing ``dt``, counted from the Unix epoch."""
    return (validate_utc(dt) - EPOCH) // period


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def start_of_day(dt: datetime) -> datetime:
    """Truncate ``dt`` to the start of its UTC day."""
    return EPOCH + periods_since_epoch(dt, DAY) * DAY


def cycle_numbers(start: datetime, end: datetime) -> range:
    """Return the numbers of the cycles whose launch hour overlaps ``[start, end]``."""
    first_cycle = periods_since_epoch(start - HOUR, CYCLE) + 1
    return range(first_cycle, periods_since_epoch(end, CYCLE) + 1)
