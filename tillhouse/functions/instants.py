"""Timestamp and UTC date helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    lit,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a literal for ``timestamp``, which must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone, so it names no instant")
    return timestamp_micros(lit((timestamp - _EPOCH) // timedelta(microseconds=1)))


def from_micros(micros: int) -> datetime:
    """Convert a collected ``unix_micros`` value to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``timestamp_ntz``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("microsecond", unix_micros(timestamp), epoch)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_timestamp_ntz(timestamp).cast("date")


def ceil_to_utc_date(timestamp: Column) -> Column:
    """Return the first UTC date that starts at or after a timestamp."""
    return date_add(utc_date(timestamp_micros(unix_micros(timestamp) - 1)), 1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)
