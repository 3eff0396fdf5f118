"""Global order operators: numbering, dense codes, top rows, best candidate.

``global_index`` numbers rows 0..n-1 in a sort order without a single-partition
window: the range-partitioned sort is frozen with a reliable checkpoint, each
partition's row count gives its starting offset (a table with one row per
partition), and every row adds its position inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordered import PART_ROWS


def global_index(df: DataFrame, order: Sequence[str | Column], name: str = "idx", rows: int = 0) -> DataFrame:
    """Add ``name``: 0-based position in ``order`` (ties in an arbitrary but fixed order).

    With the number of ``rows``, a long table is sorted in more parts, not in larger ones.
    """
    long = rows > PART_ROWS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = ((df.repartitionByRange(-(-rows // PART_ROWS), *order).sortWithinPartitions(*order) if long
               else df.orderBy(*order))
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven size bound, so this window and the
    # broadcast below are cheap whatever the data size.
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                            .alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ranked.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def dense_codes(df: DataFrame, group: str, value: str, name: str = "code") -> DataFrame:
    """Distinct (group, value) pairs numbered 0..k-1 per group in value order.

    Values compare as binary strings, which is code-point order.
    """
    distinct = df.select(group, value).distinct()
    indexed = global_index(distinct, [F.col(group), F.col(value)], "_g")
    starts = indexed.groupBy(group).agg(F.min("_g").alias("_g0"))
    return (indexed.join(F.broadcast(starts), group)
            .withColumn(name, (F.col("_g") - F.col("_g0")).cast("int"))
            .drop("_g", "_g0"))


def top_rows(df: DataFrame, order: Sequence[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-n report, planned as TakeOrderedAndProject."""
    return df.orderBy(*order).limit(n)


def best_candidate(candidates: DataFrame, candidate: str, loss: str) -> DataFrame:
    """The candidate with the lowest non-null loss; the smallest candidate on a tie."""
    valid = candidates.where(F.col(loss).isNotNull() & ~F.isnan(F.col(loss)))
    best = valid.agg(F.min_by(F.struct(F.col(candidate), F.col(loss)),
                              F.struct(F.col(loss), F.col(candidate))).alias("b"))
    return best.where(F.col("b").isNotNull()).select(F.col(f"b.{candidate}").alias(candidate),
                                                     F.col(f"b.{loss}").alias(loss))
