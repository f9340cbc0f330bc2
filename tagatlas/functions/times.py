"""Timestamp arithmetic that is independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86_400
# Aggregation window duration, and the allowed lateness for a post.
WINDOW_SECONDS = 10
LATE_SECONDS = 10

_MICROS_PER_SECOND = 1_000_000


def floor_time(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length ``seconds``."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * _MICROS_PER_SECOND))
    )


def shift_time(instant: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("long") * _MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROS_PER_SECOND


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / DAY).cast("int"))


def to_epoch_hour(instant: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / HOUR)


def expand_epoch_hours(
    hours: Iterable[str], before: int = 0, after: int = 0
) -> list[str]:
    """Expand epoch-hour strings to also cover ``before`` seconds earlier and ``after`` later."""
    offsets = range(-before // HOUR, 1 - (-after // HOUR))
    return sorted({str(int(hour) + offset) for hour in hours for offset in offsets})


def is_late(allowed_seconds: float = LATE_SECONDS) -> Column:
    """Return whether a post was received more than ``allowed_seconds`` after its event time."""
    return seconds_between("ts", "received_at") > allowed_seconds
