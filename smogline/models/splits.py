"""Train/test splits and ten-step sequence windows over the model frame.

* ``random_split``: rows ranked by a seeded hash of their key, so the choice
  depends only on the seed and the data, never on row order or partitioning;
  exactly ``ceil(fraction * n)`` rows go to test.
* ``ordered_split``: per monitor, the earliest ``floor(fraction * n)`` rows
  train. Positions come from the bucketed numbering, not a per-monitor window.
* ``sequence_windows``: each row with ``steps`` earlier rows in its part gets
  the features of those rows; halo rows carry the previous bucket's tail.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import epoch_days
from ..operators.ordered import spread_long, with_halo, with_positions
from ..operators.select import global_index

KEY = ["monitor_code", "hour"]
SERIES = ["monitor_code"]
WINDOW_STEPS = 10
# Rows per bucket for positional windows.
WINDOW_BUCKET_ROWS = 720
# Days of an hourly series per bucket while numbering rows.
POSITION_BUCKET_DAYS = 30


def random_split(frame: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                 key: Sequence[str] = KEY) -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction * n) 'test' rows, chosen by a seeded hash."""
    key = list(key)
    n = frame.count()
    n_test = math.ceil(test_fraction * n - 1e-9)
    h = frame.withColumn("_h", F.xxhash64(F.lit(seed), *key))
    ranked = global_index(h, [F.col("_h"), *(F.col(c) for c in key)], "_r", n)
    return ranked.withColumn("split", F.when(F.col("_r") < n_test, "test").otherwise("train")) \
        .drop("_h", "_r")


def ordered_positions(frame: DataFrame, order: str = "hour", rows: int = 0) -> DataFrame:
    bucket = F.floor(epoch_days(order) / POSITION_BUCKET_DAYS)
    return with_positions(frame, SERIES, [F.col(order)], bucket, "pos", rows)


def ordered_split(frame: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Add ``pos`` (0-based within the monitor) and ``split`` by time order."""
    d = ordered_positions(frame, rows=frame.count())
    counts = frame.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n"))
    # One row for each monitor: sent to all tasks, or a few of them would hold all rows of their monitors.
    d = d.join(F.broadcast(counts), SERIES)
    cut = F.floor(F.lit(fraction) * F.col("_n"))
    return d.withColumn("split", F.when(F.col("pos") < cut, "train").otherwise("test")) \
        .withColumn("_cut", cut.cast("bigint")).drop("_n")


def windows(rows: DataFrame, part: Sequence[str], pos: str, steps: int = WINDOW_STEPS,
            features: str = "features", total: int = 0) -> DataFrame:
    """One window per row with ``steps`` earlier rows in its part: ``steps``
    is the list of their feature arrays in order. With the ``total`` of rows, a
    long table is cut into more parts, not into larger ones."""
    part = list(part)
    d = spread_long(with_halo(rows, pos, steps, WINDOW_BUCKET_ROWS), *part, "_hb", rows=total)
    w = (Window.partitionBy(*part, "_hb").orderBy(F.col(pos))
         .rowsBetween(-steps, -1))
    d = d.withColumn("steps", F.collect_list(F.col(features)).over(w))
    return d.where(~F.col("_halo") & (F.col(pos) >= steps)).drop("_hb", "_halo")


def sequence_windows(frame: DataFrame) -> DataFrame:
    n = frame.count()
    return windows(ordered_positions(frame, rows=n), SERIES, "pos", total=n).select("monitor_code", "hour", "steps", "label")


def split_windows(split_frame: DataFrame, total: int = 0) -> DataFrame:
    """Windows cut separately inside each monitor's train and test rows; ``total`` as for :func:`windows`."""
    part_pos = F.when(F.col("split") == "train", F.col("pos")) \
        .otherwise(F.col("pos") - F.col("_cut"))
    d = split_frame.withColumn("_pp", part_pos)
    return windows(d, [*SERIES, "split"], "_pp", total=total) \
        .select("split", "monitor_code", "hour", "steps", "label")


def global_sequence_windows(frame: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Windows over one global (monitor_code, hour) order, split by a global cut."""
    n = frame.count()
    n_train = math.floor(fraction * n)
    d = global_index(frame, [F.col("monitor_code"), F.col("hour")], "_g", n)
    d = d.withColumn("split", F.when(F.col("_g") < n_train, "train").otherwise("test")) \
        .withColumn("_pp", F.when(F.col("_g") < n_train, F.col("_g"))
                    .otherwise(F.col("_g") - n_train))
    return windows(d, ["split"], "_pp", total=n).select("split", "monitor_code", "hour", "steps", "label")


def flatten_steps(steps: str = "steps") -> F.Column:
    return F.flatten(F.col(steps))
