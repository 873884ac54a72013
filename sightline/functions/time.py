"""Epoch-millisecond arithmetic that does not depend on the session time zone.

Event times are stored as ``bigint`` epoch milliseconds. Days and windows are
computed with integer arithmetic, so a job gives the same answer whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.columns import DAY_MS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_ms(ts: Column | str, width_ms: int) -> Column:
    """Largest multiple of ``width_ms`` at or below the time (also for negative times)."""
    ts = _col(ts)
    return ts - F.pmod(ts, F.lit(width_ms))


def bucket_of(ts: Column | str, width_ms: int) -> Column:
    """Index of the ``width_ms`` wide bucket holding the time: ``floor(ts / width)``."""
    return (floor_ms(ts, width_ms) / F.lit(width_ms)).cast("long")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time (0 is 1970-01-01); null for null."""
    days = (floor_ms(ts, DAY_MS) / F.lit(DAY_MS)).try_cast("int")
    return F.date_from_unix_date(days)
