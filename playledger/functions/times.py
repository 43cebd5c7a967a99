"""Play timestamp parsing and UTC date helpers, all independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

# The cast validates the date and time; this pattern rejects the looser formats the cast accepts.
TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?Z\z"

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def parse_play_time(played_at: Column) -> Column:
    """Parse ``played_at`` as a timestamp truncated to microseconds, or null if it is invalid.

    Valid values match ``YYYY-MM-DDTHH:MM:SS[.fraction]Z`` and represent a real date and time.
    """
    return when(played_at.rlike(TIMESTAMP_PATTERN), played_at.try_cast("timestamp"))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index, counted from the epoch, of the fixed-width bucket for ``timestamp``."""
    return floor(unix_seconds(timestamp) / width.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR), lit(24)).cast("int")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the ISO week containing ``day``."""
    return trunc(day, "week")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return unix_millis(timestamp_micros(unix_micros(end) - unix_micros(start)))


def gap_exceeds(start: Column | str, end: Column | str, threshold: timedelta) -> Column:
    """Return whether ``end`` is strictly more than ``threshold`` after ``start``."""
    return unix_micros(end) - unix_micros(start) > threshold // timedelta(
        microseconds=1
    )


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. A naive datetime is assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def midnight(day: date) -> datetime:
    """Return 00:00 UTC on ``day``."""
    return datetime.combine(day, time.min, UTC)


def start_of_week(timestamp: datetime) -> datetime:
    """Return Monday 00:00 UTC of the ISO week containing ``timestamp``."""
    day = as_utc(timestamp).date()
    return midnight(day - timedelta(days=day.weekday()))
