"""Joins by distance equal a comparison of all pairs, at the poles and across the date line too."""

import math
import random

import pytest

from smogline.operators.places import nearest_place
from smogline.plans import stations


def km(a, b):
    """The distance by the angle between two directions, another formula than the library's."""
    p, q = ([math.cos(math.radians(la)) * math.cos(math.radians(lo)), math.cos(math.radians(la)) *
             math.sin(math.radians(lo)), math.sin(math.radians(la))] for la, lo in (a, b))
    cross = [p[i - 2] * q[i - 1] - p[i - 1] * q[i - 2] for i in range(3)]
    return 6371 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(p, q)))


def test_nearest_place_equals_brute_force(spark):
    rng = random.Random(7)
    places = [(f"s{i:03}", math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(60)]
    places += [("north", 89.9, 10.0), ("east", 0.0, 179.99), ("twin b", 40.0, 20.0), ("twin a", 40.0, 20.0)]
    points = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(80)]
    points += [(89.9, -170.0), (0.0, -179.99), (40.0, 20.0), (0.0, 0.0), (0.0, 0.0), (-90.0, 0.0)]
    odd = [(None, 1.0), (float("nan"), 1.0)]
    schema = "latitude double, longitude double"
    got = nearest_place(spark.createDataFrame(points + odd, schema),
                        spark.createDataFrame(places, f"station string, {schema}"), "station").collect()
    assert len(got) == len(set(points))
    for row in got:
        best = min((round(km((row.latitude, row.longitude), p[1:]), 6), p[0]) for p in places)
        assert (pytest.approx(best[0], abs=1e-5), best[1]) == (row.km, row.station)


def test_no_places_at_all(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    none = spark.createDataFrame([], "station string, latitude double, longitude double")
    assert nearest_place(points, none, "station").count() == 0


def test_own_values_never_change_a_monitors_estimates(spark):
    monitors = spark.createDataFrame([("a", 50.0, 179.95), ("b", 50.0, -179.95), ("c", 50.0, -179.95), ("far", 0.0, 0.0)],
                                     "monitor_code string, latitude double, longitude double")

    def estimates(own):
        grid = spark.createDataFrame([("a", own), ("b", 10.0), ("c", 30.0), ("far", 5.0), ("unknown", 1.0)],
                                     "monitor_code string, pm10 double").selectExpr(
            "monitor_code", "timestamp_ntz '2022-01-01' AS hour", "pm10")
        return {r.monitor_code: (r.neighbours, r.estimate)
                for r in stations.estimate_from_neighbours(grid, monitors).collect()}

    first, second = estimates(1.0), estimates(None)
    assert first["a"] == second["a"] == (2, pytest.approx(20.0))
    assert first["far"] == first["unknown"] == (0, None)
    assert second["b"] == (1, 30.0)


def test_values_are_shuffled_once_however_many_neighbours_they_have(spark):
    monitors = spark.createDataFrame([("a", 50.0, 10.0), ("b", 50.0, 10.1), ("c", 50.0, 10.2)],
                                     "monitor_code string, latitude double, longitude double")
    grid = monitors.selectExpr("monitor_code", "timestamp_ntz '2022-01-01' + make_dt_interval(0, cast(longitude AS int)) AS hour",
                               "latitude AS pm10")
    plan = stations.estimate_from_neighbours(grid, monitors)._jdf.queryExecution().executedPlan().toString()
    by_hour = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "hour#" in line]
    assert len(by_hour) == 1
