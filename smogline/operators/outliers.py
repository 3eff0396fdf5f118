"""Interquartile outlier fences, outlier rows and box-plot numbers.

Quartiles use linear interpolation at position p(n-1) of the sorted values
(``percentile``). Exact percentiles keep one count per distinct value of a
group; for inputs where that is too much, ``approx=True`` switches to
``percentile_approx``, a bounded-memory sketch whose rank error is
1/accuracy of the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IQR_FACTOR = 1.5
APPROX_ACCURACY = 10_000


def _quantiles(value: str, probs: Sequence[float], approx: bool) -> Column:
    if approx:
        return F.percentile_approx(F.col(value), list(probs), APPROX_ACCURACY)
    return F.percentile(F.col(value), list(probs))


def fence_columns(q1: Column, q3: Column) -> dict[str, Column]:
    spread = q3 - q1
    return {"lower": q1 - IQR_FACTOR * spread, "upper": q3 + IQR_FACTOR * spread}


def iqr_fences(df: DataFrame, keys: Sequence[str], value: str, approx: bool = False) -> DataFrame:
    """Per group: n (non-null values), q1, q3, lower and upper fences.

    Groups whose values are all null keep a row with n = 0 and null fences.
    """
    keys = list(keys)
    agg = df.groupBy(*keys).agg(F.count(F.col(value)).alias("n"),
                                _quantiles(value, (0.25, 0.75), approx).alias("_q"))
    q1, q3 = F.col("_q")[0].cast("double"), F.col("_q")[1].cast("double")
    return (agg.withColumns({"q1": q1, "q3": q3})
            .withColumns(fence_columns(F.col("q1"), F.col("q3")))
            .select(*keys, "n", "q1", "q3", "lower", "upper"))


def outside_fences(value: Column, lower: Column, upper: Column) -> Column:
    """Strictly outside [lower, upper]; null values and values on a fence are not."""
    return (value < lower) | (value > upper)


def outlier_rows(df: DataFrame, fences: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    keys = list(keys)
    j = df.join(fences.select(*keys, "lower", "upper"), keys, "inner")
    return (j.where(outside_fences(F.col(value), F.col("lower"), F.col("upper")))
            .withColumn("side", F.when(F.col(value) < F.col("lower"), "low").otherwise("high")))


def boxplot_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside the fences) and outlier count."""
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull())
    q = (vals.groupBy(*keys).agg(F.percentile(F.col(value), [0.25, 0.5, 0.75]).alias("_q"))
         .select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3")))
    q = q.withColumns(fence_columns(F.col("q1"), F.col("q3")))
    v = F.col(value)
    j = vals.join(q, keys, "inner")
    return (j.groupBy(*keys, "q1", "median", "q3")
            .agg(F.min(F.when(v >= F.col("lower"), v)).alias("whisker_low"),
                 F.max(F.when(v <= F.col("upper"), v)).alias("whisker_high"),
                 F.count_if(outside_fences(v, F.col("lower"), F.col("upper")))
                 .alias("outliers")))
