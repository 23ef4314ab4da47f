"""UTC helpers for Python datetimes.

PySpark interprets a naive `datetime` in the machine's local time zone. The jobs therefore pass
only timezone-aware values to Spark, and treat naive values as UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
MILLIS_PER_MINUTE = 60_000


def utc(moment: datetime | str) -> datetime:
    """Convert a `datetime` or ISO 8601 string to a timezone-aware UTC datetime."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds, as returned by Spark's `unix_micros`, to a UTC datetime."""
    return None if micros is None else EPOCH + micros * MICROSECOND


def to_micros(moment: datetime | None) -> int | None:
    """Convert a datetime to epoch microseconds, matching Spark's `unix_micros`."""
    return None if moment is None else (utc(moment) - EPOCH) // MICROSECOND
