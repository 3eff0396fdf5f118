"""Wall-clock time arithmetic on ``TIMESTAMP_NTZ`` columns.

These expressions never pass through a session time zone, so a written time
such as ``2021-03-28 02:30`` keeps its value whatever the cluster's zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_hour(ts: Column | str) -> Column:
    """Start of the clock hour a time lies in (``:00:59`` and ``:30`` included)."""
    ts = col_of(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def epoch_micros(ts: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch(), col_of(ts))


def epoch_days(ts: Column | str) -> Column:
    return F.timestamp_diff("DAY", epoch(), col_of(ts))


def add_hours(ts: Column | str, hours: Column | str | int) -> Column:
    h = F.lit(hours) if isinstance(hours, int) else col_of(hours)
    return F.timestamp_add("HOUR", h, col_of(ts))


def hours_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("HOUR", col_of(start), col_of(end))
