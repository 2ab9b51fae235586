"""Time bucketing in UTC that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_ts(ts: str | Column, seconds: int) -> Column:
    """Truncate a timestamp to a whole multiple of ``seconds`` since the Unix epoch."""
    us = F.unix_micros(col_(ts))
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, step))


def utc_minute(ts: str | Column) -> Column:
    return floor_ts(ts, 60)


def utc_hour(ts: str | Column) -> Column:
    return floor_ts(ts, 3600)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(col_(ts))
    day = F.lit(86400 * MICROS_PER_SECOND)
    return F.date_from_unix_date(((us - F.pmod(us, day)) / day).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds with microsecond fraction, as DOUBLE."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(float(MICROS_PER_SECOND))
