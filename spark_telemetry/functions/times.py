"""Report times and time units.

Report times are handled as UTC microseconds since the epoch so that every
comparison and bucket computation is independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of one java.util.concurrent.TimeUnit in nanoseconds, by unit name.
NANOS_PER_UNIT = {
    "NANOSECONDS": 1,
    "MICROSECONDS": 1_000,
    "MILLISECONDS": 1_000_000,
    "SECONDS": 1_000_000_000,
    "MINUTES": 60_000_000_000,
    "HOURS": 3_600_000_000_000,
    "DAYS": 86_400_000_000_000,
}

# Units a rate can be expressed in, with their length in seconds.
SECONDS_PER_RATE_UNIT = {"SECONDS": 1, "MINUTES": 60, "HOURS": 3600, "DAYS": 86400}

DEFAULT_REPORT_TIME = "2026-11-03T00:00:00Z"


def to_micros(t) -> int:
    """Epoch microseconds of an ISO-8601 string, datetime or epoch-micros int."""
    if isinstance(t, int):
        return t
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def micros_lit(t) -> Column:
    """A TIMESTAMP literal for a report time."""
    return F.timestamp_micros(F.lit(to_micros(t)))


def micros(col) -> Column:
    """Epoch microseconds of a TIMESTAMP column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def utc_date(col) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(micros(col) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(col) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return (F.floor(micros(col) / F.lit(3_600_000_000)) % 24).cast("int")


def unit_name(unit: str, allowed) -> str:
    name = unit.strip().upper()
    if name not in allowed:
        raise ValueError(f"unknown time unit {unit!r}; expected one of {sorted(allowed)}")
    return name


def tick_grid(start, end, every_seconds: int) -> list[int]:
    """Epoch-micro ticks start, start+every, ... up to and including end."""
    first, last = to_micros(start), to_micros(end)
    step = every_seconds * 1_000_000
    return list(range(first, last + 1, step))
