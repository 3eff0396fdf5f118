"""Jobs that relate monitors to the places around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import spread
from ..operators.places import EARTH_KM, distance_km, has_place, nearest_place, places_near
from ..sources import tables
from ..sources.weather import accepted_reports
from . import readings

NEIGHBOUR_KM = 25.0
#: Neighbours closer than this weigh no more than one at this distance.
CLOSEST_KM = 0.1


def station_places(accepted: DataFrame) -> DataFrame:
    """Each weather station's most frequent coordinates; on a tie the smaller latitude, then longitude."""
    counts = accepted.groupBy("station", "latitude", "longitude").agg(F.count("*").alias("n"))
    place = F.min(F.struct((-F.col("n")).alias("n"), "latitude", "longitude")).alias("place")
    return counts.groupBy("station").agg(place).select("station", "place.latitude", "place.longitude")


def match_stations(monitors: DataFrame, places: DataFrame) -> DataFrame:
    """Every monitor's assigned and nearest weather station with their distances.

    Distances are null for a monitor without coordinates, and ``assigned_km`` also
    where the assigned station has no place.
    """
    nearest = nearest_place(monitors, places, "station").select(
        "latitude", "longitude", F.col("station").alias("nearest_station"), F.col("km").alias("nearest_km"))
    assigned = places.select(F.col("station").alias("weather_station"), F.col("latitude").alias("_latitude"),
                             F.col("longitude").alias("_longitude"))
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    return monitors.join(assigned, "weather_station", "left").join(nearest, ["latitude", "longitude"], "left").select(
        "monitor_code", F.col("weather_station").alias("assigned_station"), F.when(has_place(), km).alias("assigned_km"),
        "nearest_station", "nearest_km")


def estimate_from_neighbours(grid: DataFrame, monitors: DataFrame, within_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Each hour's PM10 of a monitor beside the mean of its neighbours, weighted by inverse squared distance."""
    placed = monitors.where(has_place()).select("monitor_code", "latitude", "longitude")
    others = placed.withColumnRenamed("monitor_code", "neighbour")
    pairs = places_near(placed, others, "neighbour", within_km / EARTH_KM).where(
        (F.col("km") <= within_km) & (F.col("monitor_code") != F.col("neighbour")))
    pairs = pairs.select("monitor_code", "neighbour", F.pow(F.greatest("km", F.lit(CLOSEST_KM)), -2).alias("weight"))
    # Rows of an hour meet in one task, which hands each value to the monitors around it:
    # a row is shuffled once, however many neighbours it has.
    around = pairs.groupBy(F.col("neighbour").alias("monitor_code")).agg(
        F.collect_list(F.struct(F.col("monitor_code").alias("to"), "weight")).alias("around"))
    own = F.array(F.struct(F.col("monitor_code").alias("to"), F.lit(None).cast("double").alias("weight")))
    others = F.when(F.col("pm10").isNotNull() & F.col("around").isNotNull(), F.concat(own, "around")).otherwise(own)
    handed = spread(grid.select("monitor_code", "hour", "pm10"), "hour").join(F.broadcast(around), "monitor_code", "left") \
        .select("hour", "pm10", F.explode(others).alias("_")).select("hour", "pm10", "_.*")
    is_own, value = F.col("weight").isNull(), F.when(F.col("weight").isNotNull(), F.col("pm10"))
    near = handed.groupBy(F.col("to").alias("monitor_code"), "hour").agg(
        F.count_if(is_own).alias("rows"), F.max(F.when(is_own, F.col("pm10"))).alias("pm10"),
        F.count("weight").alias("neighbours"), (F.sum(value * F.col("weight")) / F.sum("weight")).alias("mean"),
        F.min(value).alias("low"), F.max(value).alias("high")).where("rows > 0")
    # Rounding must not carry a mean of equal values beyond them.
    estimate = F.when(F.col("mean").isNotNull(), F.least(F.greatest("mean", "low"), "high"))
    return near.select("monitor_code", "hour", "pm10", "neighbours", estimate.alias("estimate"))


# ---------------------------------------------------------------- jobs on a folder

def nearest_weather_station(spark: SparkSession, folder: str) -> DataFrame:
    """Check each monitor's assigned weather station against the nearest one."""
    places = station_places(accepted_reports(tables.weather_reports(spark, folder))).checkpoint()
    return match_stations(tables.monitors(spark, folder), places)


def neighbour_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly PM10 as the monitors around each one suggest it, outages included."""
    grid = readings.monitor_hour_grid(spark, folder).select("monitor_code", "hour", "pm10").checkpoint()
    return estimate_from_neighbours(grid, tables.monitors(spark, folder))
