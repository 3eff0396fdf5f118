"""Ordered, per-series operators that stay parallel inside one long series.

A plain ``Window.partitionBy(series)`` sends a whole series to one task, and a
single monitor may hold a large share of all rows. Every ordered operator here
therefore partitions by ``(series, bucket)``, where the bucket is a coarse
slice of the ordering column, and stitches buckets together through a small
per-bucket summary:

* :func:`with_known_neighbours` - for each row, the nearest row at or before
  and at or after it whose value is known (fills and interpolation);
* :func:`with_positions` - dense 0-based row numbers per series;
* :func:`with_halo` - copies the last ``width`` rows of each bucket into the
  next one, so fixed-width frames such as ``rowsBetween(-3, 0)`` see across
  bucket edges.

The summaries hold one row per bucket, so their size is set by the series'
span divided by the bucket width, never by the row count of a hot series.
Keys are assumed non-null (every series key in the raw tables is).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
#: Parts of a series table for each shuffle partition of the session.
SERIES_PARTS = 4
#: Rows of a part where a long table needs more parts than that.
PART_ROWS = 500_000


def spread(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Shuffle rows by ``keys`` into many small parts, so that a task sorts few rows at a time.

    Hourly series compress so well that adaptive execution, which goes by the stored
    size, would merge their partitions into few large ones. Where the number of ``rows``
    is known, parts grow in number with the table instead of in size.
    """
    parts = SERIES_PARTS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, -(-rows // PART_ROWS)), *keys)


def spread_long(df: DataFrame, *keys: str, rows: int) -> DataFrame:
    """Rows to be grouped by ``keys``: as they are, unless the session's partitions would pass PART_ROWS each."""
    long = rows > PART_ROWS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(-(-rows // PART_ROWS), *keys) if long else df


def _known(order: str, value: str) -> Column:
    return F.when(F.col(value).isNotNull(),
                  F.struct(F.col(order).alias("o"), F.col(value).alias("v")))


def with_known_neighbours(df: DataFrame, keys: Sequence[str], order: str, value: str,
                          bucket: Column, prefix: str = "", rows: int = 0) -> DataFrame:
    """Add ``{prefix}prev_o/prev_v`` and ``{prefix}next_o/next_v``.

    ``prev`` is the last row at or before the current one (in ``order``, which
    must be unique per series) with a non-null ``value``; ``next`` the first at
    or after it. Both are null where no such row exists. ``rows`` as in :func:`spread`.
    """
    keys = list(keys)
    part = [*keys, BUCKET]
    d = spread(df.withColumn(BUCKET, bucket), *part, rows=rows)
    known = _known(order, value)
    up = (Window.partitionBy(*part).orderBy(F.col(order).asc())
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    down = (Window.partitionBy(*part).orderBy(F.col(order).desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = (d.withColumn("_pk", F.last(known, True).over(up))
         .withColumn("_nk", F.last(known, True).over(down)))

    summary = d.groupBy(*part).agg(F.max(known).alias("_last"), F.min(known).alias("_first"))
    before = (Window.partitionBy(*keys).orderBy(F.col(BUCKET).asc())
              .rowsBetween(Window.unboundedPreceding, -1))
    after = (Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*part, F.last("_last", True).over(before).alias("_cp"),
                             F.last("_first", True).over(after).alias("_cn"))

    out = d.join(summary, part, "inner")
    prev = F.coalesce(F.col("_pk"), F.col("_cp"))
    nxt = F.coalesce(F.col("_nk"), F.col("_cn"))
    return (out.withColumns({f"{prefix}prev_o": prev["o"], f"{prefix}prev_v": prev["v"],
                             f"{prefix}next_o": nxt["o"], f"{prefix}next_v": nxt["v"]})
            .drop("_pk", "_nk", "_cp", "_cn", BUCKET))


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   bucket: Column, name: str = "pos", rows: int = 0) -> DataFrame:
    """Add a dense 0-based row number per series following ``order``.

    ``order`` must be total within a series (add a tiebreak column) and
    ``bucket`` must be non-decreasing along it. ``rows`` as in :func:`spread_long`.
    """
    keys = list(keys)
    part = [*keys, BUCKET]
    d = spread_long(df.withColumn(BUCKET, bucket), *part, rows=rows)
    w = Window.partitionBy(*part).orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w) - 1)
    counts = d.groupBy(*part).agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = (Window.partitionBy(*keys).orderBy(F.col(BUCKET))
               .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(*part, F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))
                           .alias("_off"))
    return (d.join(counts, part, "inner")
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_rn", "_off", BUCKET))


def with_halo(df: DataFrame, pos: str, width: int, size: int) -> DataFrame:
    """Assign rows to buckets of ``size`` positions, copying each bucket's last
    ``width`` rows into the next bucket as halo rows.

    Adds ``_hb`` (bucket to partition by) and ``_halo`` (true on copies). A
    frame ``rowsBetween(-width, 0)`` over ``(series, _hb)`` ordered by ``pos``
    is then exact for every non-halo row; drop halo rows afterwards.
    """
    if width >= size:
        raise ValueError("halo width must be smaller than the bucket size")
    home = F.floor(F.col(pos) / size)
    targets = F.when(F.col(pos) % size >= size - width, F.array(home, home + 1)) \
        .otherwise(F.array(home))
    return (df.withColumn("_home", home)
            .withColumn("_hb", F.explode(targets))
            .withColumn("_halo", F.col("_hb") != F.col("_home"))
            .drop("_home"))


def interpolate_between(order: str, value: str, prefix: str = "") -> Column:
    """v0 + (v1 - v0)(o - o0)/(o1 - o0) between the known neighbours, else null."""
    o0, v0 = F.col(f"{prefix}prev_o"), F.col(f"{prefix}prev_v")
    o1, v1 = F.col(f"{prefix}next_o"), F.col(f"{prefix}next_v")
    line = v0 + (v1 - v0) * (F.col(order) - o0) / (o1 - o0)
    return F.when(F.col(value).isNotNull(), F.col(value)) \
        .when(o1 == o0, v0).otherwise(line)
