"""Checks of jobs without a SQL statement: exact split sizes, bounded rank error
of approximate fences, and the approximate kNN's relation to the exact one."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogline.models import splits
from smogline.operators.outliers import iqr_fences
from smogline.plans import readings


def test_random_split_has_exact_test_size_and_is_repeatable(spark):
    rows = [("M%d" % (i % 3), dt.datetime(2022, 1, 1) + dt.timedelta(hours=i), float(i))
            for i in range(101)]
    frame = spark.createDataFrame(rows, "monitor_code string, hour timestamp_ntz, label double")
    a = splits.random_split(frame, 0.2, 11)
    b = splits.random_split(frame, 0.2, 11)
    assert a.where(F.col("split") == "test").count() == 21

    def pick(df):
        return sorted((r["monitor_code"], r["hour"]) for r in
                      df.where(F.col("split") == "test").collect())
    assert pick(a) == pick(b)


def test_approximate_fences_have_small_rank_error(spark, small):
    hourly = readings.readings_hourly(spark, small)
    approx = {r["monitor_code"]: r for r in
              iqr_fences(hourly, ["monitor_code"], "pm10", approx=True).collect()}
    values = {}
    for r in hourly.where(F.col("pm10").isNotNull()).collect():
        values.setdefault(r["monitor_code"], []).append(r["pm10"])
    for monitor, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, p in ((approx[monitor]["q1"], 0.25), (approx[monitor]["q3"], 0.75)):
            # q must sit at a rank near p * n; ties give it a range of ranks
            lo, hi = sum(v < q for v in vs), sum(v <= q for v in vs)
            tol = 1.0 / n + 1e-3
            assert lo / n - tol <= p <= hi / n + tol


@pytest.fixture(scope="module")
def points(spark):
    """600 rows of which a third are one and the same point, and 40 queries, three on that point."""
    rng = np.random.default_rng(5)
    start = dt.datetime(2022, 1, 1)

    def rows(name, x):
        return [(f"{name}{i % 3}", start + dt.timedelta(hours=i), p.tolist(), float(i % 17)) for i, p in enumerate(x)]

    x, q = rng.normal(size=(600, 4)), rng.normal(size=(40, 4))
    x[::3] = q[:3] = 0.5
    return rows("T", x), rows("Q", q)
