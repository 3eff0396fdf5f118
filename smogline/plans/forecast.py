"""Forecast jobs: validated request cases to hourly feature rows and predictions.

Cases are independent, so every step works per case (shuffling by
``(request_id, case_pos)`` at most) and in-row array functions replace
per-record Python loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import weather_codes as wc
from ..functions.calendar import calendar_columns, season_columns
from ..functions.timecols import add_hours
from ..operators.select import global_index
from ..sources import requests as rq
from ..sources import tables

KEY = rq.CASE_KEY
DEFAULT_HOURS = 24
DEFAULT_STATION_CODE = 1
FORECAST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm'Z'"
FORECAST_TYPE = T.ArrayType(T.StructType([T.StructField("timestamp", T.StringType()),
                                          T.StructField("pm10_pred", T.DoubleType())]))
PREDICTION_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("predictions", T.ArrayType(T.StructType([
        T.StructField("case_id", T.StringType()),
        T.StructField("forecast", FORECAST_TYPE)])))])
OBSERVED_WEATHER = ["wind_dir", "wind_speed", "temperature", "sea_level_pressure",
                    "cloud_amount"]


def check_hours(hours: int) -> int:
    if not isinstance(hours, int) or hours < 1:
        raise ValueError(f"hours must be a positive integer, got {hours!r}")
    return hours


# ---------------------------------------------------------------- DataFrame steps

def observation_defaults(latest: DataFrame) -> DataFrame:
    """The latest record's weather values and coordinates, 0.0 where absent."""
    cols = [*OBSERVED_WEATHER, "latitude", "longitude"]
    return latest.select(*KEY, *(F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols))


def horizon(validated: DataFrame, hours: int = DEFAULT_HOURS) -> DataFrame:
    """One row per valid case and h = 0..hours-1 at start + h hours."""
    check_hours(hours)
    valid = validated.where(F.col("error").isNull())
    h = valid.select(*KEY, "case_id", "start_ts",
                     F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("h"))
    return h.select(*KEY, "case_id", "h", add_hours("start_ts", "h").alias("ts"))


def format_instant(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, FORECAST_TIME_FORMAT)


def latest_weather_entry(weather: Column) -> Column:
    """The entry with the greatest date text (null dates lowest, later entries
    win ties), folded inside the row."""
    entry_type = rq.WEATHER_TYPE.elementType

    def pick(acc: Column, x: Column) -> Column:
        return (F.when(acc.isNull(), x).when(x["date"].isNull(), acc)
                .when(acc["date"].isNull(), x).when(x["date"] >= acc["date"], x).otherwise(acc))

    return F.aggregate(F.coalesce(weather, F.array()), F.lit(None).cast(entry_type), pick)


def case_fallbacks(requests: DataFrame) -> DataFrame:
    """Per case: target coordinates and weather decoded from its latest entry."""
    w = latest_weather_entry(F.col("weather"))
    wind_dir, wind_speed = wc.wind(w["wnd"])
    return requests.select(*KEY,
                           F.col("target.latitude").alias("t_latitude"),
                           F.col("target.longitude").alias("t_longitude"),
                           wind_dir.cast("double").alias("w_wind_dir"),
                           wind_speed.cast("double").alias("w_wind_speed"),
                           wc.tenths(w["tmp"]).alias("w_temperature"))


def feature_rows(hours_df: DataFrame, latest: DataFrame, fallbacks: DataFrame,
                 station_code: int = DEFAULT_STATION_CODE) -> DataFrame:
    """The 18 model features per case and forecast hour."""
    per_case = latest.join(fallbacks, KEY, "left")
    zero = F.lit(0.0)
    case_cols = per_case.select(
        *KEY,
        F.coalesce("latitude", "t_latitude", zero).alias("latitude"),
        F.coalesce("longitude", "t_longitude", zero).alias("longitude"),
        F.coalesce("wind_dir", "w_wind_dir", zero).alias("wind_dir"),
        F.coalesce("wind_speed", "w_wind_speed", zero).alias("wind_speed"),
        F.coalesce("temperature", "w_temperature", zero).alias("temperature"),
        F.coalesce("sea_level_pressure", zero).alias("sea_level_pressure"),
        F.coalesce("cloud_amount", zero).alias("cloud_amount"))
    d = hours_df.join(case_cols, KEY, "inner")
    cal = calendar_columns("ts")
    flags = season_columns("ts")
    return d.select(*KEY, "h", cal["year"].alias("year"), cal["dayofyear"].alias("dayofyear"),
                    cal["hour"].alias("hour"), cal["week"].alias("week"),
                    cal["month"].alias("month"), cal["dayofweek"].alias("dayofweek"),
                    cal["day"].alias("day"), flags["month_dummy"].alias("month_dummy"),
                    flags["hour_dummy"].alias("hour_dummy"), flags["day_dummy"].alias("day_dummy"),
                    F.lit(station_code).cast("int").alias("station_code"),
                    "latitude", "longitude", "wind_dir", "wind_speed", "temperature",
                    "sea_level_pressure", "cloud_amount")


def nest(predictions: DataFrame) -> DataFrame:
    """Per case, the (timestamp, pm10_pred) list ordered by h, and the case's
    0-based rank in input order."""
    g = predictions.groupBy(*KEY, "case_id").agg(
        F.array_sort(F.collect_list(F.struct("h", "timestamp", "pm10_pred"))).alias("_f"))
    g = g.withColumn("forecast", F.transform("_f", lambda x: F.struct(
        x["timestamp"].alias("timestamp"), x["pm10_pred"].alias("pm10_pred")))).drop("_f")
    return global_index(g, [F.col("request_id"), F.col("case_pos")], "seq") \
        .select(*KEY, "case_id", "seq", "forecast")


def write_prediction_documents(nested: DataFrame, path: str) -> None:
    """One JSON line per request: {"request_id", "predictions": [cases in case_pos order]}.

    Null fields are written, not omitted.
    """
    docs = nested.groupBy("request_id").agg(F.array_sort(F.collect_list(
        F.struct("case_pos", "case_id", "forecast"))).alias("_c"))
    docs = docs.select("request_id", F.transform("_c", lambda c: F.struct(
        c["case_id"].alias("case_id"), c["forecast"].alias("forecast"))).alias("predictions"))
    docs.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_prediction_documents(spark: SparkSession, path: str) -> DataFrame:
    docs = spark.read.schema(PREDICTION_DOCUMENT_SCHEMA).json(path)
    return docs.select("request_id", F.posexplode("predictions").alias("position", "p")) \
        .select("request_id", F.col("position").cast("int").alias("position"),
                F.col("p.case_id").alias("case_id"), F.col("p.forecast").alias("forecast"))


# ---------------------------------------------------------------- jobs on a folder

def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return tables.forecast_requests(spark, folder)


def flatten_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every station's history records of each case, in one flat list."""
    return rq.flatten_history(_requests(spark, folder))


def latest_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's most recent history record across all its stations."""
    return rq.latest_observation(rq.flatten_history(_requests(spark, folder)))


def observation_defaults_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weather values and coordinates from each case's latest record, 0.0 if absent."""
    return observation_defaults(latest_observation(spark, folder))


def validate_cases(spark: SparkSession, folder: str) -> DataFrame:
    """First failing rule per case, or its parsed start time."""
    return rq.validate_cases(_requests(spark, folder))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """History timestamps read as wall-clock time, unreadable ones flagged."""
    return rq.parse_record_times(rq.flatten_history(_requests(spark, folder)))


def case_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stations per case and history records per station."""
    return rq.station_counts(_requests(spark, folder))


def forecast_horizon(spark: SparkSession, folder: str, hours: int = DEFAULT_HOURS) -> DataFrame:
    """Hourly forecast instants of each valid case."""
    check_hours(hours)
    return horizon(validate_cases(spark, folder), hours)


def format_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast instants as minute-precision text with a literal Z."""
    return forecast_horizon(spark, folder).select(*KEY, "h", format_instant("ts")
                                                  .alias("timestamp"))


def forecast_features(spark: SparkSession, folder: str,
                      station_code: int = DEFAULT_STATION_CODE) -> DataFrame:
    """The 18 model features for each valid case and forecast hour."""
    req = _requests(spark, folder)
    hours_df = horizon(rq.validate_cases(req))
    latest = rq.latest_observation(rq.flatten_history(req))
    return feature_rows(hours_df, latest, case_fallbacks(req), station_code)


def _stand_in_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted forecast rows with the latest observed PM10 as the prediction."""
    req = _requests(spark, folder)
    fmt = horizon(rq.validate_cases(req)).select(*KEY, "case_id", "h",
                                                  format_instant("ts").alias("timestamp"))
    latest = rq.latest_observation(rq.flatten_history(req)).select(*KEY, "pm10")
    return fmt.join(latest, KEY, "left").select(
        *KEY, "case_id", "h", "timestamp",
        F.coalesce(F.col("pm10"), F.lit(0.0)).alias("pm10_pred"))


def nest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid case's hourly predictions as one ordered list."""
    return nest(_stand_in_predictions(spark, folder))
