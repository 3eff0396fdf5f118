"""Weather jobs: accepted reports, hourly grids, decoding, imputation, coverage.

Per-station work partitions by ``(station, time bucket)`` or by fine-grained
imputation groups such as ``(station, ISO week, hour)``; no job puts a whole
station's history in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import weather_codes as wc
from ..functions.calendar import calendar_columns, season_columns
from ..functions.timecols import add_hours, hours_between
from ..operators import fill, profile
from ..operators.grid import hourly_grid
from ..operators.select import dense_codes, global_index
from ..session import scratch_path
from ..sources import tables
from ..sources import weather as ws

GRID_REPORT_COLUMNS = ["report_type", "wnd", "cig", "vis", "tmp", "dew", "slp", "ga1"]
HOURLY_REPORT_TYPE = "FM-15"
DECODED = ["wind_dir", "wind_speed", "temperature", "sea_level_pressure", "dew_point",
           "cloud_amount", "ceiling", "visibility"]


# ---------------------------------------------------------------- DataFrame steps

def station_grid(accepted: DataFrame, columns: Sequence[str] = GRID_REPORT_COLUMNS) -> DataFrame:
    """Each station's hourly grid from its first report (not floored) to its
    last, left-matched to reports at exactly equal times."""
    bounds = accepted.groupBy("station").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = hourly_grid(bounds, ["station"], "lo", "hi", name="ts")
    return grid.join(accepted.select("station", "ts", *columns), ["station", "ts"], "left")


def station_coverage(accepted: DataFrame) -> DataFrame:
    """Grid coverage per station, computed from the reports alone.

    A report lies on its station's grid when its time is a whole number of
    hours after the first report; the grid itself is never materialized.
    """
    first = accepted.groupBy("station").agg(F.min("ts").alias("first_ts"),
                                             F.max("ts").alias("_hi"))
    first = first.withColumn("grid_hours", hours_between("first_ts", "_hi") + 1)
    j = accepted.select("station", "ts").join(first, "station")
    on_grid = j.where(F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("ts"))
                      % F.lit(3_600_000_000) == 0)
    per_instant = on_grid.groupBy("station", "ts").agg(F.count(F.lit(1)).alias("_c"))
    matched = per_instant.groupBy("station").agg(
        F.count(F.lit(1)).alias("matched_hours"), F.sum("_c").alias("_rows"))
    out = first.join(matched, "station", "left")
    matched_hours = F.coalesce(F.col("matched_hours"), F.lit(0)).cast("bigint")
    return out.select(
        "station", "first_ts",
        add_hours("first_ts", F.col("grid_hours") - 1).alias("last_ts"),
        F.col("grid_hours").cast("bigint").alias("grid_hours"),
        matched_hours.alias("matched_hours"),
        (F.coalesce(F.col("_rows"), F.lit(0)) - matched_hours).cast("bigint").alias("extra_rows"),
        (100.0 * (F.col("grid_hours") - matched_hours) / F.col("grid_hours")).alias("missing_pct"))


def decode_reports(accepted: DataFrame) -> DataFrame:
    cols = wc.decoded_columns("wnd", "tmp", "slp", "dew", "ga1", "cig", "vis")
    return accepted.select("station", "ts", "report_type", *(c.alias(k) for k, c in cols.items()))


def null_sentinel_cells(raw: DataFrame, match: str = "substring") -> DataFrame:
    """Null marker-carrying text cells of every string column but the keys."""
    out = []
    for f in raw.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType) and f.name.upper() not in ws.KEY_COLUMNS:
            out.append(wc.sentinel_free(c, match).alias(f.name))
        else:
            out.append(c)
    return raw.select(*out)


def impute_modes(accepted: DataFrame, columns: Sequence[str] = ws.OPTIONAL_GROUPS) -> DataFrame:
    """Null cells take their (station, ISO week, hour) group's most frequent
    value; ties take the smallest in code-point order."""
    d = accepted.withColumns({"_w": F.weekofyear("ts"), "_h": F.hour("ts")})
    w = Window.partitionBy("station", "_w", "_h")
    return d.select("station", "ts", *(F.coalesce(F.col(c), F.mode(c, True).over(w)).alias(c)
                                       for c in columns))


def label_codes(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Dense codes of each column's distinct values, null as the text 'nan'."""
    stacked = None
    for c in columns:
        part = raw.select(F.lit(c).alias("column"),
                          F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return dense_codes(stacked, "column", "value").select("column", "value", "code")


def dedupe_reports(raw: DataFrame) -> DataFrame:
    """Identical rows collapse into one with a copy count (map-side partial counts)."""
    g = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return g.select("STATION", "DATE", "REPORT_TYPE", "WND", "TMP", "SLP", "REM", "copies")


def one_report_per_hour(accepted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each station's report of a clock hour: a regular hourly one if there is any, then the earliest."""
    report = F.struct(*columns)
    order = F.struct(F.col("report_type") != HOURLY_REPORT_TYPE, F.col("ts"), report)
    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz")
    return accepted.groupBy("station", hour.alias("hour")).agg(F.min_by(report, order).alias("r")).select(
        "station", F.col("hour").alias("ts"), "r.*")


def clean_hourly_weather(accepted: DataFrame, match: str = "field",
                         required: Sequence[str] = ()) -> DataFrame:
    """Raw reports to a complete, imputed hourly table per weather station.

    Steps: one report per station and clock hour, on a grid without gaps; marker cells nulled
    (``field`` match by default, ``substring`` to reproduce the original
    notebook); packed groups imputed as text by (station, ISO week, hour)
    mode *before* decoding; decoded values imputed by (station, year, week,
    hour) then (station, day of year, hour) means, then by the mean of the
    last four grid rows, then of the station, then of all stations. A column
    without a single value is dropped (failing for a required one); calendar
    parts and season flags are added.
    """
    packed = ["wnd", "cig", "vis", "tmp", "dew", "slp", "ga1"]
    columns = ["report_type", *packed]
    grid = station_grid(one_report_per_hour(accepted, columns), columns)
    cleaned = grid.select("station", "ts", "pos", "report_type",
                          *(wc.sentinel_free(F.col(c), match).alias(c) for c in packed))
    d = cleaned.withColumns({"_w": F.weekofyear("ts"), "_h": F.hour("ts"), "_y": F.year("ts"),
                             "_d": F.dayofyear("ts")})
    mode_w = Window.partitionBy("station", "_w", "_h")
    d = d.withColumns({c: F.coalesce(F.col(c), F.mode(c, True).over(mode_w)) for c in packed})
    dec = wc.decoded_columns("wnd", "tmp", "slp", "dew", "ga1", "cig", "vis")
    d = d.withColumns({k: c.cast("double") for k, c in dec.items()})
    l1 = Window.partitionBy("station", "_y", "_w", "_h")
    d = d.withColumns({k: F.coalesce(F.col(k), F.avg(k).over(l1)) for k in DECODED})
    l2 = Window.partitionBy("station", "_d", "_h")
    d = d.withColumns({k: F.coalesce(F.col(k), F.avg(k).over(l2)) for k in DECODED})
    d = d.select("station", "ts", "pos", *DECODED)
    d = fill.fill_rolling_mean(d, ["station"], "pos", DECODED)
    means = d.groupBy("station").agg(*(F.avg(k).alias(f"_{k}") for k in DECODED)).persist()
    overall = means.agg(*(F.avg(f"_{k}").alias(k) for k in DECODED)).first()
    d = d.join(means, "station").select("station", "ts", *(
        F.coalesce(k, f"_{k}", F.lit(overall[k]).cast("double")).alias(k) for k in DECODED))
    completeness = profile.column_completeness(d.select(*DECODED))
    profile.required_columns_kept(completeness, required)
    kept = [r["column"] for r in completeness.where("kept").collect()]
    out = d.select("station", "ts", *kept)
    out = out.withColumns(calendar_columns("ts")).withColumns(season_columns("ts"))
    return out


# ---------------------------------------------------------------- jobs on a folder

def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return ws.accepted_reports(tables.weather_reports(spark, folder))


def weather_load(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted report rows with lower-case columns and parsed ``ts``; the rejected ones are written aside."""
    weather_rejects(spark, folder).write.parquet(scratch_path(spark, "weather_rejects"))
    return _accepted(spark, folder)


def weather_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows whose DATE cannot be read."""
    return ws.rejected_reports(tables.weather_reports(spark, folder))


def select_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric columns of the accepted reports."""
    accepted = _accepted(spark, folder)
    return accepted.select(*profile.numeric_columns(accepted))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per column of the raw reports."""
    return profile.null_counts(tables.weather_reports(spark, folder))


def drop_incomplete_columns(spark: SparkSession, folder: str,
                            required: Sequence[str] = ()) -> DataFrame:
    """Which report columns survive 'drop any column with a missing value'."""
    completeness = profile.column_completeness(tables.weather_reports(spark, folder))
    profile.required_columns_kept(completeness, required)
    return completeness


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Dense codes of weather station and report type values."""
    return label_codes(tables.weather_reports(spark, folder), ["STATION", "REPORT_TYPE"])


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports with marker-carrying text cells nulled (substring rule)."""
    return null_sentinel_cells(tables.weather_reports(spark, folder), "substring")


def decode_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric wind, temperature, pressure, dew point, cloud, ceiling, visibility."""
    return decode_reports(_accepted(spark, folder))


def weather_hour_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's reports aligned to an hourly grid from its first report."""
    return station_grid(_accepted(spark, folder)).select("station", "ts", *GRID_REPORT_COLUMNS)


def weather_station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How completely each station's reports fill its hourly grid."""
    return station_coverage(_accepted(spark, folder))


def weather_report_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Reports delivered more than once, collapsed with their copy count."""
    return dedupe_reports(tables.weather_reports(spark, folder))


def impute_group_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Optional weather groups filled with their seasonal-hour mode."""
    return impute_modes(_accepted(spark, folder))


def sort_and_index(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted reports numbered 0..n-1 in time order."""
    acc = _accepted(spark, folder).select("station", "ts")
    return global_index(acc, [F.col("ts")], "idx").select("idx", "station", "ts")


def clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Complete, imputed hourly weather per station with calendar features."""
    return clean_hourly_weather(_accepted(spark, folder))
