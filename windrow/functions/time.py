"""Event-time helpers based on epoch milliseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_millis(duration: timedelta) -> int:
    """Convert ``duration`` to milliseconds, raising ``ValueError`` if precision would be lost."""
    millis, remainder = divmod(duration, timedelta(milliseconds=1))
    if remainder:
        raise ValueError(f"{duration} is not a whole number of milliseconds")
    return millis


def floor_to(ms: Column, step_ms: int) -> Column:
    """Round ``ms`` down to a multiple of ``step_ms``, including for timestamps before 1970."""
    return ms - F.pmod(ms, F.lit(step_ms))


def time_bucket(size: timedelta, ts: Column | str = "ts") -> Column:
    """Return the start of the epoch-aligned bucket of length ``size`` that contains ``ts``."""
    return floor_to(F.unix_millis(ts), to_millis(size))


def second_of_minute(ts: Column | str = "ts") -> Column:
    """Return the second of the UTC minute, from 0 to 59."""
    return F.pmod(F.unix_seconds(ts), F.lit(60))
