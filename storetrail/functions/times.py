"""UTC date and time arithmetic. Durations are integer microseconds."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from storetrail.functions.numbers import floor_div

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

Instant = datetime | str

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"


def as_utc(instant: Instant) -> datetime:
    """Convert a datetime or ISO-8601 string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant)
    return (
        instant.astimezone(timezone.utc)
        if instant.tzinfo
        else instant.replace(tzinfo=timezone.utc)
    )


def epoch_micros(instant: Instant) -> int:
    """Convert ``instant`` to microseconds since the Unix epoch."""
    return (as_utc(instant) - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(instant: Instant, offset_micros: int = 0) -> Column:
    """Return a timestamp literal for ``instant`` plus ``offset_micros``."""
    return timestamp_micros(lit(epoch_micros(instant) + offset_micros))


def in_time_window(time_col: str, start: Instant, duration: int) -> Column:
    """Check whether ``time_col`` is in ``[start, start + duration)``, in a form that allows predicate pushdown."""
    return (col(time_col) >= timestamp_literal(start)) & (
        col(time_col) < timestamp_literal(start, duration)
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 instant to a microsecond-precision timestamp, returning null for any other input.

    A plain cast would also accept dates, times of day and timestamps without a time zone.
    """
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def periods_since(
    time_col: Column | str, duration: int, start: Instant = _EPOCH
) -> Column:
    """Return the number of whole periods of ``duration`` from ``start`` to ``time_col``."""
    return floor_div(unix_micros(time_col) - epoch_micros(start), duration)


def hour_start(time_col: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(periods_since(time_col, HOUR) * HOUR)


def utc_date(time_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(periods_since(time_col, DAY).cast("int"))


def hour_of_day(time_col: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(periods_since(time_col, HOUR), lit(24)).cast("int")


def hour_of_week(time_col: Column | str) -> Column:
    """Return the number of hours since Monday 00:00 UTC, 0 to 167."""
    return weekday(utc_date(time_col)) * 24 + hour_of_day(time_col)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
