"""Joins by distance on the earth, taken as a sphere.

Places are filed in cubic cells by their position in space, so that neither the
poles nor the date line are special: two places closer than a cell's side lie in
the same or in touching cells. A join then compares only places of such cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Cell sides tried in turn, in earth radii: from 25 km up to one that holds the whole earth.
SIDES = [4.0 ** k for k in range(-4, 2)]


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance of two places given in degrees; null if a coordinate is."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    across = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(
        F.sin(F.radians(other_longitude - longitude) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.when(across > 1, 1.0).otherwise(F.sqrt(across)))


def has_place() -> Column:
    """Whether ``latitude`` and ``longitude`` are both known; 0.0 is a valid coordinate."""
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude")]
    return known[0] & known[1]


def _cell(side: float) -> list[Column]:
    a, o = F.radians("latitude"), F.radians("longitude")
    return [F.floor(c / side) for c in (F.cos(a) * F.cos(o), F.cos(a) * F.sin(o), F.sin(a))]


def places_near(points: DataFrame, places: DataFrame, name: str, side: float) -> DataFrame:
    """Each point with the places in its own and all touching cells: ``name`` and ``km``.

    Holds every place within ``side`` earth radii of a point, and some farther ones.
    Both inputs have ``latitude`` and ``longitude``, without missing ones.
    """
    x, y, z = _cell(side)
    around = F.array(*(F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z"))
                       for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
    filed = places.select(F.struct(x.alias("x"), y.alias("y"), z.alias("z")).alias("_cell"), F.col(name),
                          F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude"))
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    return points.withColumn("_cell", F.explode(around)).join(filed, "_cell").withColumn("km", km) \
        .drop("_cell", "_latitude", "_longitude")


def nearest_place(points: DataFrame, places: DataFrame, name: str) -> DataFrame:
    """The nearest place of each distinct point: ``latitude, longitude, km`` and ``name``.

    On a tie the smaller name wins. Points without any place are left out. Small
    cells settle points with a place nearby; only the others go on to larger ones.
    """
    key = ["latitude", "longitude"]
    left, settled = points.where(has_place()).select(*key).distinct(), []
    places = places.where(has_place())
    for side in SIDES:
        nearest = places_near(left, places, name, side).groupBy(*key).agg(F.min(F.struct("km", name)).alias("_nearest"))
        # A place farther than the side may have a nearer one outside the touching cells.
        sure = nearest.where(F.col("_nearest.km") <= side * EARTH_KM)
        tried = left.join(sure, key, "left").checkpoint()
        settled.append(tried.where("_nearest is not null").select(*key, "_nearest.*"))
        left = tried.where("_nearest is null").select(*key)
        if left.isEmpty():
            break
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result
