"""Forecast requests assembled from stored readings and weather reports.

A case looks back two days from the midnight that follows its monitor's latest
reading. Monitors of one weather station whose forecasts start on the same day
share their window, so histories are gathered once for each station and day, by
joins on the calendar day instead of on time ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.places import has_place
from ..session import scratch_path
from ..sources import tables
from ..sources.readings import current_readings
from ..sources.requests import write_request_documents
from ..sources.weather import accepted_reports

WINDOW_DAYS = 2
SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def next_day_cases(current: DataFrame, monitors: DataFrame, accepted: DataFrame) -> DataFrame:
    """One forecast case per monitor that has coordinates and a PM10 reading.

    ``stations`` lists the monitor and those that share its weather station, as far
    as they have readings in the window, each with its readings in time order.
    ``weather`` lists the distinct reports of that weather station in the window.
    """
    readings = current.where("pm10 is not null").select("monitor_code", "observed_at", "pm10")
    # A monitor without a weather station stands alone.
    group = F.struct("weather_station", F.when(F.col("weather_station").isNull(), F.col("monitor_code")).alias("alone"))
    members = monitors.select("monitor_code", "latitude", "longitude", "weather_station", F.to_json(group).alias("group"))
    latest = readings.groupBy("monitor_code").agg(F.max("observed_at").alias("latest"))
    cases = members.where(has_place()).join(latest, "monitor_code").withColumn(
        "start_day", F.date_add(F.to_date("latest"), 1)).drop("latest")
    days = cases.select("group", "weather_station", "start_day").distinct().withColumn(
        "day", F.explode(F.array(*(F.date_sub("start_day", n + 1) for n in range(WINDOW_DAYS)))))

    record = F.struct("observed_at", "pm10")
    histories = (readings.withColumn("day", F.to_date("observed_at")).join(members.drop("weather_station"), "monitor_code")
                 .join(days.drop("weather_station"), ["group", "day"])
                 .groupBy("group", "start_day", "monitor_code", "longitude", "latitude")
                 .agg(F.sort_array(F.collect_list(record)).alias("history")))
    history = F.transform("history", lambda r: F.struct(
        F.date_format(r["observed_at"], SECONDS).alias("timestamp"), r["pm10"].alias("pm10")))
    station = F.struct(F.col("monitor_code").alias("station_code"), "longitude", "latitude", history.alias("history"))
    stations = histories.groupBy("group", "start_day").agg(F.sort_array(F.collect_list(station)).alias("stations"))

    weather = (accepted.select(F.col("station").alias("weather_station"), F.to_date("ts").alias("day"), "date", "tmp", "wnd")
               .join(days.drop("group"), ["weather_station", "day"]).groupBy("weather_station", "start_day")
               .agg(F.sort_array(F.collect_set(F.struct("date", "tmp", "wnd"))).alias("weather")))
    target = F.struct("longitude", "latitude", F.date_format("start_day", SECONDS).alias("prediction_start_time"))
    none = F.array().cast("array<struct<date:string,tmp:string,wnd:string>>")
    return cases.join(stations, ["group", "start_day"]).join(weather, ["weather_station", "start_day"], "left").select(
        F.col("monitor_code").alias("case_id"), "stations", target.alias("target"),
        F.coalesce("weather", none).alias("weather"))


def store_requests(cases: DataFrame, root: str) -> DataFrame:
    """Write the cases as a table and, from it, as request documents under ``root``; return the table."""
    cases.write.parquet(f"{root}/cases")
    stored = cases.sparkSession.read.parquet(f"{root}/cases")
    write_request_documents(stored, f"{root}/documents")
    return stored


def build_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """A next-day forecast case for every monitor, also written as request documents."""
    cases = next_day_cases(current_readings(tables.pm_readings(spark, folder)), tables.monitors(spark, folder),
                           accepted_reports(tables.weather_reports(spark, folder)))
    return store_requests(cases, scratch_path(spark, "forecast_requests"))
