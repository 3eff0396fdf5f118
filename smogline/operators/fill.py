"""Gap filling and interpolation of ordered series.

All operators are built on :mod:`smogline.operators.ordered`, so none of them
needs a whole series in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import epoch_micros
from .ordered import interpolate_between, with_halo, with_known_neighbours

# Rows of an hourly grid per bucket of the ordered operators (30 days).
GRID_BUCKET_ROWS = 720
# Microseconds per bucket for raw, irregular times (one day).
RAW_BUCKET_MICROS = 86_400_000_000


def grid_bucket(pos: str = "pos", size: int = GRID_BUCKET_ROWS) -> Column:
    return F.floor(F.col(pos) / size)


def _drop_neighbours(df: DataFrame, prefix: str = "") -> DataFrame:
    return df.drop(*(f"{prefix}{c}" for c in ("prev_o", "prev_v", "next_o", "next_v")))


def fill_forward_backward(df: DataFrame, keys: Sequence[str], pos: str, value: str,
                          out: str | None = None) -> DataFrame:
    """Last known value forward; nulls before the first known value take it."""
    out = out or value
    d = with_known_neighbours(df, keys, pos, value, grid_bucket(pos))
    d = d.withColumn(out, F.coalesce(F.col(value), F.col("prev_v"), F.col("next_v")))
    return _drop_neighbours(d)


def fill_rolling_mean(df: DataFrame, keys: Sequence[str], pos: str, value: str | Sequence[str],
                      rows: int = 4, out: str | None = None,
                      bucket_rows: int = GRID_BUCKET_ROWS) -> DataFrame:
    """A null takes the mean of the known values among itself and the
    ``rows - 1`` preceding rows; fills never feed later fills.

    ``pos`` must be a dense 0-based row number per series. Several value
    columns share one halo exchange and one sort.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out or value] if isinstance(value, str) else values
    width = rows - 1
    d = with_halo(df, pos, width, bucket_rows)
    w = (Window.partitionBy(*keys, "_hb").orderBy(F.col(pos))
         .rowsBetween(-width, Window.currentRow))
    rolled = {f"_roll{i}": F.avg(F.col(v)).over(w) for i, v in enumerate(values)}
    d = d.withColumns(rolled).where(~F.col("_halo"))
    d = d.withColumns({o: F.coalesce(F.col(v), F.col(f"_roll{i}"))
                       for i, (v, o) in enumerate(zip(values, outs))})
    return d.drop(*rolled.keys(), "_hb", "_halo")


def interpolate_linear(df: DataFrame, keys: Sequence[str], pos: str, value: str,
                       out: str | None = None, edges: str = "nearest", rows: int = 0) -> DataFrame:
    """Linear in row position; ``edges='nearest'`` fills both ends with the
    nearest known value, ``'trailing'`` only the end (leading nulls stay)."""
    out = out or value
    d = with_known_neighbours(df, keys, pos, value, grid_bucket(pos), rows=rows)
    filled = F.coalesce(interpolate_between(pos, value), F.col("prev_v"))
    if edges == "nearest":
        filled = F.coalesce(filled, F.col("next_v"))
    return _drop_neighbours(d.withColumn(out, filled))


def interpolate_time(df: DataFrame, keys: Sequence[str], ts: str, value: str,
                     out: str | None = None,
                     bucket_micros: int = RAW_BUCKET_MICROS) -> DataFrame:
    """Linear in elapsed time. Leading nulls stay null; trailing nulls take the
    last known value. ``ts`` must be unique per series."""
    out = out or value
    d = df.withColumn("_t", epoch_micros(ts))
    d = with_known_neighbours(d, keys, "_t", value, F.floor(F.col("_t") / bucket_micros))
    filled = F.coalesce(interpolate_between("_t", value), F.col("prev_v"))
    return _drop_neighbours(d.withColumn(out, filled)).drop("_t")
