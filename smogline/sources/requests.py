"""Forecast requests: nested cases to flat rows, validation, time parsing.

A request holds cases; a case holds stations, each with an unsorted history
of records, a target with the start time, and optional weather entries.
Array positions are captured while exploding so that every later step has a
total order (input order) to rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CASE_KEY = ["request_id", "case_pos"]
RECORD_FIELDS = ["pm10", "latitude", "longitude", "wind_dir", "wind_speed", "temperature",
                 "sea_level_pressure", "cloud_amount"]

HISTORY_TYPE = T.ArrayType(T.StructType(
    [T.StructField("timestamp", T.StringType())] +
    [T.StructField(f, T.DoubleType()) for f in RECORD_FIELDS]))
STATION_TYPE = T.StructType([
    T.StructField("station_code", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("history", HISTORY_TYPE)])
TARGET_TYPE = T.StructType([
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("prediction_start_time", T.StringType())])
WEATHER_TYPE = T.ArrayType(T.StructType([T.StructField(f, T.StringType())
                                         for f in ("date", "tmp", "wnd")]))
CASE_TYPE = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("stations", T.ArrayType(STATION_TYPE)),
    T.StructField("target", TARGET_TYPE),
    T.StructField("weather", WEATHER_TYPE)])
# One request document as delivered: {"cases": [...]}.
REQUEST_DOCUMENT_SCHEMA = T.StructType([T.StructField("cases", T.ArrayType(CASE_TYPE))])

# Between two documents of a file. Inside one, a comma must stand between "}" and "{".
DOCUMENT_BREAK = r"(?<=\})\s*\n\s*(?=\{)"

# Start times: yyyy-MM-dd, optionally 'T' or one space and HH:mm, HH:mm:ss or
# HH:mm:ss.f{1,6}, then optionally 'Z' or a signed HH:mm offset.
START_TIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}"
              r"(?::[0-9]{2}(?:\.[0-9]{1,6})?)?))?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
# History times: yyyy-MM-dd, optionally 'T' or one space and HH:mm:ss with
# optional fraction digits (those after the sixth are cut off on parsing), then optionally 'Z' or a signed HH:mm offset.
RECORD_TIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}"
               r"(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}:[0-9]{2})?\z")

MISSING_TARGET = "missing_target"
INVALID_START_TIME = "invalid_start_time"
MISSING_COORDINATES = "missing_coordinates"
EMPTY_HISTORY = "empty_history"


def wall_clock(text: Column, pattern: str) -> Column:
    """Written wall-clock time of ``text`` matching ``pattern``; zone suffix
    ignored, a bare date meaning midnight; null if it names no real instant."""
    date = F.regexp_extract(text, pattern, 1)
    time = F.regexp_replace(F.regexp_extract(text, pattern, 2), r"(\.[0-9]{6})[0-9]+", "$1")
    stamp = F.when(time == "", date).otherwise(F.concat_ws(" ", date, time))
    return F.when(text.rlike(pattern), stamp.try_cast("timestamp_ntz"))


def read_request_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read request documents ``{"cases": [...]}`` into one row per case, keeping positions.

    A file holds one document, indented or not, or several that each start on a
    line of their own. ``request_id`` is the file's path and the document's number
    in it. A document that cannot be read, or has no ``cases``, fails the run.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.posexplode(F.split("value", DOCUMENT_BREAK)).alias("number", "text"))
    parsed = F.from_json("text", REQUEST_DOCUMENT_SCHEMA, {"mode": "FAILFAST"})["cases"]
    docs = files.select(F.concat_ws("#", "file", "number").alias("request_id"), F.coalesce(
        parsed, F.raise_error(F.concat(F.lit("no forecast cases in "), "file")).cast(T.ArrayType(CASE_TYPE))).alias("cases"))
    return docs.select("request_id", F.posexplode("cases").alias("case_pos", "c")) \
        .select("request_id", "case_pos", "c.*")


def write_request_documents(cases: DataFrame, path: str) -> None:
    """Write each case as a request document of its own, one a line, for :func:`read_request_documents`."""
    case = F.struct("case_id", "stations", "target", "weather")
    cases.select(F.to_json(F.struct(F.array(case).alias("cases")))).write.text(path)


def flatten_history(requests: DataFrame) -> DataFrame:
    """One row per history record of every station of every case."""
    st = requests.select(*CASE_KEY, F.posexplode("stations").alias("station_pos", "s"))
    rec = st.select(*CASE_KEY, "station_pos", F.col("s.station_code").alias("station_code"),
                    F.posexplode("s.history").alias("history_pos", "r"))
    return rec.select(*CASE_KEY, "station_pos", "history_pos", "station_code",
                      F.col("r.timestamp").alias("timestamp"),
                      *(F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS))


def latest_observation(records: DataFrame) -> DataFrame:
    """Per case, the record with the greatest timestamp text (null lowest);
    ties go to the greater (station_pos, history_pos)."""
    rec = F.struct("station_pos", "history_pos", "timestamp", *RECORD_FIELDS)
    order = F.struct("timestamp", "station_pos", "history_pos")
    return (records.groupBy(*CASE_KEY).agg(F.max_by(rec, order).alias("r"))
            .select(*CASE_KEY, "r.*"))


def station_counts(requests: DataFrame) -> DataFrame:
    """One row per station entry, or one row with null station_pos for a case
    without stations."""
    st = requests.select(*CASE_KEY, F.coalesce(F.size("stations"), F.lit(0)).alias("n_stations"),
                         F.posexplode_outer("stations").alias("station_pos", "s"))
    return st.select(*CASE_KEY, "station_pos", F.col("s.station_code").alias("station_code"),
                     F.col("n_stations").cast("int").alias("n_stations"),
                     F.coalesce(F.size("s.history"), F.lit(0)).cast("int").alias("n_history"))


def validate_cases(requests: DataFrame) -> DataFrame:
    """The first failing check per case, or null and the parsed start time."""
    start = F.col("target.prediction_start_time")
    parsed = wall_clock(start, START_TIME)
    has_history = F.exists(F.coalesce(F.col("stations"), F.array()),
                           lambda s: F.coalesce(F.size(s["history"]), F.lit(0)) > 0)
    error = (F.when(F.col("target").isNull() | start.isNull(), F.lit(MISSING_TARGET))
             .when(parsed.isNull(), F.lit(INVALID_START_TIME))
             .when(F.col("target.latitude").isNull() | F.col("target.longitude").isNull(),
                   F.lit(MISSING_COORDINATES))
             .when(~has_history, F.lit(EMPTY_HISTORY)))
    return requests.select(*CASE_KEY, "case_id",
                           F.when(F.col("target").isNotNull() & start.isNotNull(), parsed)
                           .alias("start_ts"),
                           error.alias("error"))


def first_failure(validated: DataFrame):
    """The first failing case by (request_id, case_pos), or None."""
    bad = validated.where(F.col("error").isNotNull()).agg(
        F.min_by(F.struct(*CASE_KEY, "case_id", "error"), F.struct(*CASE_KEY)).alias("b")
    ).collect()[0]["b"]
    return bad


def require_valid(validated: DataFrame) -> None:
    """Strict mode: fail naming the first bad case, before anything is written."""
    bad = first_failure(validated)
    if bad is not None:
        raise ValueError(f"invalid forecast case request_id={bad['request_id']!r} "
                         f"case_pos={bad['case_pos']} case_id={bad['case_id']!r}: {bad['error']}")


def parse_record_times(records: DataFrame) -> DataFrame:
    ts = wall_clock(F.col("timestamp"), RECORD_TIME)
    return records.select(*CASE_KEY, "station_pos", "history_pos", "timestamp",
                          ts.alias("ts"), ts.isNotNull().alias("ok"))


def require_readable_times(parsed: DataFrame) -> None:
    bad = parsed.where(~F.col("ok")).agg(F.min(F.struct(*CASE_KEY, "station_pos", "history_pos",
                                                         "timestamp")).alias("b")).collect()[0]["b"]
    if bad is not None:
        raise ValueError(f"unreadable history timestamp {bad['timestamp']!r} at "
                         f"request_id={bad['request_id']!r} case_pos={bad['case_pos']} "
                         f"station_pos={bad['station_pos']} history_pos={bad['history_pos']}")
