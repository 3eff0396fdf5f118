"""Hourly grids: one row per series and hour between a series' bounds.

Grid generation is split into chunks of ``chunk_hours`` that are spread over
tasks before the final explode, so a long series does not generate all its
rows inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import add_hours, hours_between
from .ordered import spread


def hourly_grid(bounds: DataFrame, keys: Sequence[str], start: str, end: str,
                name: str = "hour", chunk_hours: int = 720, rows: int = 0) -> DataFrame:
    """Rows ``start + k hours`` for k = 0.. while not after ``end``.

    ``start`` is not floored; ``end`` is included only if it lies on the grid.
    Output columns: keys, ``name``, ``pos`` (k) and ``grid_rows`` (rows in the
    series' grid). ``rows`` as in :func:`~smogline.operators.ordered.spread`.
    """
    keys = list(keys)
    b = (bounds.where(F.col(start).isNotNull() & F.col(end).isNotNull())
         .select(*keys, F.col(start).alias("_start"),
                 hours_between(start, end).alias("_last")))
    chunks = b.withColumn("_chunk", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("_last") / chunk_hours))))
    chunks = spread(chunks, *keys, "_chunk", rows=rows)
    lo = F.col("_chunk") * chunk_hours
    hi = F.least(lo + (chunk_hours - 1), F.col("_last"))
    hours = chunks.withColumn("pos", F.explode(F.sequence(lo, hi)))
    return hours.select(*keys, add_hours("_start", "pos").alias(name), "pos",
                       (F.col("_last") + 1).alias("grid_rows"))
