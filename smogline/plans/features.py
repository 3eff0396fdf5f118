"""Feature jobs: repaired readings paired with weather, correlations, model frame.

The model frame is one labelled row per monitor and hour with 18 features in
a fixed order (below); every model job starts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns, season_columns
from ..operators import profile
from ..operators.ordered import spread
from ..operators.select import dense_codes
from ..sources import tables
from ..sources import weather as ws
from ..sources.workbooks import workbook_readings
from . import readings as rplans
from . import weather as wplans
from .workbooks import combined_hourly

WEATHER_FEATURES = ["wind_dir", "wind_speed", "temperature", "sea_level_pressure",
                    "cloud_amount"]
# Model feature order.
FEATURES = ["year", "dayofyear", "hour_of_day", "week", "month", "dayofweek", "day",
            "month_dummy", "hour_dummy", "day_dummy", "station_code", "latitude", "longitude",
            "wind_dir", "wind_speed", "temperature", "sea_level_pressure", "cloud_amount"]
CORRELATED = ["pm10", *WEATHER_FEATURES]
HOURLY_REPORT_TYPE = "FM-15"


def monitor_stations(monitors: DataFrame) -> DataFrame:
    return (monitors.where(F.col("weather_station").isNotNull())
            .select("monitor_code", F.col("weather_station").alias("station")))


def pair_with_weather(repaired: DataFrame, monitors: DataFrame, decoded: DataFrame, rows: int = 0) -> DataFrame:
    """Inner join on the monitor's weather station and the exact hour."""
    r = repaired.join(F.broadcast(monitor_stations(monitors)), "monitor_code")
    d = decoded.select("station", F.col("ts").alias("hour"), "report_type", *WEATHER_FEATURES)
    return spread(r, "station", "hour", rows=rows).join(d, ["station", "hour"]).select(
        "monitor_code", "hour", "pm10", "station", "report_type", *WEATHER_FEATURES)


def monitor_codes(raw_readings: DataFrame) -> DataFrame:
    """station_code: dense code of each monitor_code seen in the readings."""
    codes = dense_codes(raw_readings.select(F.lit("m").alias("g"), "monitor_code"),
                        "g", "monitor_code", "station_code")
    return codes.select("monitor_code", "station_code")


def build_model_frame(pairs: DataFrame, monitors: DataFrame, codes: DataFrame, rows: int = 0) -> DataFrame:
    hourly = pairs.where(F.col("report_type") == HOURLY_REPORT_TYPE)
    agg = spread(hourly, "monitor_code", "hour", rows=rows).groupBy("monitor_code", "hour").agg(
        F.max("pm10").alias("label"), *(F.avg(c).alias(c) for c in WEATHER_FEATURES))
    dim = monitors.select("monitor_code", "latitude", "longitude")
    d = (agg.join(F.broadcast(dim), "monitor_code", "left")
         .join(F.broadcast(codes), "monitor_code", "left"))
    cal = calendar_columns("hour", hour_name="hour_of_day")
    d = d.withColumns(cal).withColumns(season_columns("hour"))
    features = F.array(*(F.col(c).cast("double") for c in FEATURES))
    complete = F.lit(True)
    for c in [*FEATURES, "label"]:
        complete = complete & F.col(c).isNotNull()
    return d.where(complete).select("monitor_code", "hour", features.alias("features"),
                                    F.col("label").cast("double").alias("label"))


# ---------------------------------------------------------------- jobs on a folder

def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    repaired = rplans.clean_readings(spark, folder)
    decoded = wplans.decode_reports(ws.accepted_reports(tables.weather_reports(spark, folder)))
    rows = rplans.series_hours(tables.pm_readings(spark, folder))
    return pair_with_weather(repaired, tables.monitors(spark, folder), decoded, rows)


def join_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each monitor's repaired hourly PM10 beside its weather station's decoded reports."""
    return _pairs(spark, folder)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations between hourly PM10 and decoded weather, all pairs."""
    return profile.correlation_matrix(_pairs(spark, folder), CORRELATED)


def target_correlation_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weather variables ranked by |r| with hourly PM10 (undefined last)."""
    m = correlation_matrix(spark, folder).where((F.col("a") == "pm10") & (F.col("b") != "pm10"))
    m = m.select(F.col("b").alias("feature"), "r", F.abs("r").alias("abs_r"))
    # At most one row per weather variable: a fixed, tiny input for this ranking.
    w = Window.orderBy(F.col("abs_r").desc_nulls_last(), F.col("feature"))
    return m.withColumn("rank", F.row_number().over(w).cast("int"))


def model_frame(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled 18-feature row per monitor and hour."""
    readings = tables.pm_readings(spark, folder)
    return build_model_frame(_pairs(spark, folder), tables.monitors(spark, folder), monitor_codes(readings),
                             rplans.series_hours(readings))


def training_frame(hourly: DataFrame, reports: DataFrame, monitors: DataFrame, codes: DataFrame) -> DataFrame:
    """One complete row per monitor and hour: the repaired label beside its 18 features.

    Weather comes from the imputed station table, so hours without a report have
    values too. Monitors without a weather station or coordinates have no rows.
    """
    weather = wplans.clean_hourly_weather(reports, required=WEATHER_FEATURES).select(
        "station", F.col("ts").alias("hour"), *WEATHER_FEATURES)
    hours = rplans.series_hours(hourly, "hour")
    rows = (rplans.repair_series(rplans.series_grid(hourly, hours), hours).join(monitor_stations(monitors), "monitor_code")
            .join(weather, ["station", "hour"])
            .join(monitors.select("monitor_code", "latitude", "longitude"), "monitor_code")
            .join(codes, "monitor_code"))
    rows = rows.withColumns(calendar_columns("hour", hour_name="hour_of_day")).withColumns(season_columns("hour"))
    return rows.select("monitor_code", "hour", F.col("pm10").alias("label"), *FEATURES).dropna()


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired feed and workbook readings with cleaned weather, per monitor and hour."""
    feed = rplans.readings_hourly(spark, folder)
    # Four steps start from these rows: bounds, grid, codes and the table's size.
    hourly = combined_hourly(workbook_readings(spark, folder), feed).checkpoint()
    return training_frame(hourly, ws.accepted_reports(tables.weather_reports(spark, folder)),
                          tables.monitors(spark, folder), monitor_codes(hourly))
