"""Decoders for the packed, comma-separated fields of hourly weather reports.

A packed cell such as ``260,1,N,0030,1`` holds several parts. ``n(i)`` is part
``i``, trimmed, read as an integer when it is an optional sign and digits. A
part made only of nines (optional sign, two or more 9s) is the format's
missing-value marker. All decoders are native column expressions, so a whole
report table decodes in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timecols import col_of

SIGNED_INT = r"^[+-]?[0-9]+$"
DIGITS = r"^[0-9]+$"
NINES = r"^[+-]?9{2,}$"
# The eleven missing-value markers of the raw weather files; every one contains "99".
MISSING_MARKERS = ("99999", "99999.0", "99999.9", "9999", "999.9", "+99999", "+9999", "-9999",
                   "-9999.9", "99", "99999,9")
MARKER_SUBSTRING = "99"


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parts(cell: Column | str) -> Column:
    return F.split(col_of(cell), ",")


def part(cell: Column | str, i: int) -> Column:
    return strip_ws(F.get(parts(cell), i))


def not_missing(p: Column) -> Column:
    return ~p.rlike(NINES)


def n(cell: Column | str, i: int) -> Column:
    """Part ``i`` as an int: optional sign and digits, not all nines, else null."""
    p = part(cell, i)
    return F.when(p.rlike(SIGNED_INT) & not_missing(p), p.try_cast("int"))


def wind(cell: Column | str) -> tuple[Column, Column]:
    """(direction, speed): parts 0 and 3; both null when either is missing or
    the cell has fewer than four parts. Speed keeps its unit (0.1 m/s)."""
    d, s = n(cell, 0), n(cell, 3)
    ok = (F.size(parts(cell)) >= 4) & d.isNotNull() & s.isNotNull()
    return F.when(ok, d), F.when(ok, s)


def tenths(cell: Column | str) -> Column:
    """Signed part 0 in tenths (temperature, dew point, pressure) as a double."""
    return n(cell, 0) / F.lit(10.0)


def leading_digits(cell: Column | str) -> Column:
    """Part 0 if it is all digits (a sign gives null), as an int."""
    p = part(cell, 0)
    return F.when(p.rlike(DIGITS) & not_missing(p), p.try_cast("int"))


def first_digits_part(cell: Column | str) -> Column:
    """The first part at any position that is all digits after trimming, as a double."""
    trimmed = F.transform(parts(cell), strip_ws)
    first = F.get(F.filter(trimmed, lambda x: x.rlike(DIGITS)), 0)
    return F.when(not_missing(first), first.try_cast("double"))


def decoded_columns(wnd: str, tmp: str, slp: str, dew: str, ga1: str, cig: str,
                    vis: str) -> dict[str, Column]:
    wind_dir, wind_speed = wind(wnd)
    return {
        "wind_dir": wind_dir,
        "wind_speed": wind_speed,
        "temperature": tenths(tmp),
        "sea_level_pressure": tenths(slp),
        "dew_point": tenths(dew),
        "cloud_amount": leading_digits(ga1),
        "ceiling": leading_digits(cig),
        "visibility": first_digits_part(vis),
    }


def sentinel_free(c: Column | str, match: str = "substring") -> Column:
    """Null a text cell that carries a missing-value marker.

    ``substring``: any cell containing ``99`` (every marker does), which also
    erases valid values such as ``+0099,1``. ``field``: only cells equal to a
    marker, or whose decoded parts 0 or 3 are all nines.
    """
    c = col_of(c)
    if match == "substring":
        return F.when(~c.contains(MARKER_SUBSTRING), c)
    if match != "field":
        raise ValueError("match must be 'substring' or 'field'")
    # Most fields have no part 3, which must not count as a marker.
    marked = c.isin(*MISSING_MARKERS) | part(c, 0).rlike(NINES) | F.coalesce(part(c, 3).rlike(NINES), F.lit(False))
    return F.when(~marked, c)
