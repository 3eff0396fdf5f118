"""Calendar parts and seasonal flags used as model features.

Calendar year is paired with the ISO 8601 week number, as the feature set
defines it: 30 December 2019 is week 1 of (calendar) year 2019. Day of week
counts Monday as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timecols import col_of

# Heating-season months: November to February.
HEATING_MONTHS = (11, 12, 1, 2)
# Rush hours inside the heating season.
RUSH_HOURS = (6, 7, 8, 20, 21, 22)
# Daytime hours, inclusive.
DAY_START, DAY_END = 10, 18


def calendar_columns(ts: Column | str, hour_name: str = "hour") -> dict[str, Column]:
    """year, month, day, hour, dayofyear, ISO week and weekday (Monday = 0)."""
    ts = col_of(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        hour_name: F.hour(ts),
        "dayofyear": F.dayofyear(ts),
        "week": F.weekofyear(ts),
        "dayofweek": F.weekday(ts),
    }


def season_columns(ts: Column | str) -> dict[str, Column]:
    """month_dummy, hour_dummy and day_dummy as 0/1 integers."""
    ts = col_of(ts)
    month, hour = F.month(ts), F.hour(ts)
    heating = month.isin(*HEATING_MONTHS)
    return {
        "month_dummy": heating.cast("int"),
        "hour_dummy": (heating & hour.isin(*RUSH_HOURS)).cast("int"),
        "day_dummy": hour.between(DAY_START, DAY_END).cast("int"),
    }
