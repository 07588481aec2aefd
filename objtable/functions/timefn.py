"""Time-zone independent truncation of timestamps to UTC days, hours and minutes.

Spark's ``to_date`` and ``date_trunc`` follow the session time zone; these
work on the instant itself, so results do not change with the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_trunc(ts: Column | str, unit: str) -> Column:
    """The instant truncated to the start of its UTC minute, hour or day."""
    step = _MICROS[unit]
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS["day"])).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(diff / F.lit(_MICROS["day"])).cast("long")


def plus_days(ts: Column | str, days: Column | int) -> Column:
    """The instant ``days`` whole days (of 24 hours) after ``ts``; null when either is null."""
    d = days if isinstance(days, Column) else F.lit(days)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + d.cast("long") * F.lit(_MICROS["day"]))


def instant(text: str) -> Column:
    """A UTC instant literal from ISO text such as '2026-04-01T00:00:00Z'."""
    return F.lit(text).cast("timestamp")
