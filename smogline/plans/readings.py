"""Readings jobs: from raw deliveries to repaired hourly PM10 series.

The chain is ``current readings -> hourly means -> hourly grid -> repair``.
Each step is a DataFrame function; the ``(spark, folder)`` functions at the
bottom read the raw tables from ``folder`` and return one result each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns, season_columns
from ..functions.timecols import add_hours, floor_hour, hours_between
from ..operators import fill, outliers, profile
from ..operators.grid import hourly_grid
from ..operators.ordered import spread, spread_long, with_known_neighbours
from ..session import scratch_path, stored_once
from ..sources import readings as src
from ..sources import tables

SERIES = ["monitor_code"]
#: Daily mean PM10 in ug/m3 that may be exceeded on so many days a year.
DAILY_LIMIT = 50.0
DAYS_ALLOWED = 35
#: A mean must exceed the limit by more than rounding.
LIMIT_TOLERANCE = 1e-6


# ---------------------------------------------------------------- DataFrame steps

def hourly_readings(current: DataFrame, rows: int = 0) -> DataFrame:
    """One row per monitor and clock hour holding at least one current reading; ``rows`` as for current_readings."""
    return (spread_long(current.withColumn("hour", floor_hour("observed_at")), "monitor_code", "hour", rows=rows)
            .groupBy("monitor_code", "hour")
            .agg(F.avg("pm10").alias("pm10"), F.count(F.lit(1)).alias("n_readings"),
                 F.count("pm10").alias("n_values")))


def series_hours(readings: DataFrame, time: str = "observed_at") -> int:
    """Hours from each monitor's first to last reading, all monitors together: the rows of their hourly grid."""
    spans = readings.groupBy("monitor_code").agg(hours_between(F.min(time), F.max(time)).alias("hours"))
    return spans.agg(F.sum(F.col("hours") + 1)).first()[0] or 0


def series_grid(hourly: DataFrame, rows: int = 0) -> DataFrame:
    """Every hour from each monitor's first to last hour, gaps as null rows.

    Adds ``pos`` (hours since the monitor's first hour), ``grid_rows`` and ``present``.
    With :func:`series_hours` as ``rows``, a long table is cut into more parts.
    """
    bounds = hourly.groupBy("monitor_code").agg(F.min("hour").alias("lo"),
                                                 F.max("hour").alias("hi"))
    grid = hourly_grid(bounds, SERIES, "lo", "hi", name="hour", rows=rows)
    j = spread(grid, "monitor_code", "hour", rows=rows).join(hourly.select("monitor_code", "hour", "pm10", "n_readings"),
                  ["monitor_code", "hour"], "left")
    return j.withColumn("present", F.col("n_readings").isNotNull()).drop("n_readings")


def hour_grid(hourly: DataFrame, rows: int = 0) -> DataFrame:
    """The :func:`series_grid` with ``gap_hours``, the length of the null run a null row is in."""
    j = with_known_neighbours(series_grid(hourly, rows), SERIES, "pos", "pm10", fill.grid_bucket("pos"), rows=rows)
    start = F.coalesce(F.col("prev_o") + 1, F.lit(0))
    end = F.coalesce(F.col("next_o") - 1, F.col("grid_rows") - 1)
    return (j.withColumn("gap_hours", F.when(F.col("pm10").isNull(), end - start + 1)
                         .otherwise(F.lit(0)).cast("bigint"))
            .drop("prev_o", "prev_v", "next_o", "next_v"))


def repair_series(grid: DataFrame, rows: int = 0) -> DataFrame:
    """Fill, mask outliers against fences of the filled series, fill again.

    1. nulls between known values: linear in elapsed time (a complete hourly
       grid makes that linear in position); leading nulls stay, trailing
       nulls take the last value;
    2. fences on the filled values;
    3. values strictly outside the fences become null;
    4. remaining nulls: linear in position, both edges from the nearest value.
    """
    g = grid.select("monitor_code", "hour", "pos", F.col("pm10").alias("pm10_raw"))
    step1 = stored_once(fill.interpolate_linear(g, SERIES, "pos", "pm10_raw", out="_filled",
                                                edges="trailing", rows=rows))
    fences = outliers.iqr_fences(step1, SERIES, "_filled")
    # One row for each monitor: sent to all tasks, or a few of them would hold all hours of their monitors.
    masked = (step1.join(F.broadcast(fences.select("monitor_code", "lower", "upper")), SERIES, "inner")
              .withColumn("masked", F.coalesce(outliers.outside_fences(
                  F.col("_filled"), F.col("lower"), F.col("upper")), F.lit(False)))
              .withColumn("_kept", F.when(~F.col("masked"), F.col("_filled"))))
    step4 = fill.interpolate_linear(masked, SERIES, "pos", "_kept", out="pm10", rows=rows)
    return step4.select("monitor_code", "hour", "pm10_raw", "pm10", "masked")


def impute_seasonal_means(grid: DataFrame) -> DataFrame:
    """Level 1: mean of the same monitor, calendar year, ISO week and hour.
    Level 2: mean of the same monitor, day of year and hour, over level-1 values."""
    cal = calendar_columns("hour", hour_name="_h")
    d = grid.select("monitor_code", "hour", "pm10", cal["year"].alias("_y"),
                    cal["week"].alias("_w"), cal["_h"].alias("_h"), cal["dayofyear"].alias("_d"))
    l1 = F.avg("pm10").over(Window.partitionBy("monitor_code", "_y", "_w", "_h"))
    d = d.withColumn("_p1", F.coalesce(F.col("pm10"), l1))
    l2 = F.avg("_p1").over(Window.partitionBy("monitor_code", "_d", "_h"))
    level = (F.when(F.col("pm10").isNotNull(), 0).when(F.col("_p1").isNotNull(), 1)
             .when(l2.isNotNull(), 2))
    return d.select("monitor_code", "hour", F.coalesce(F.col("_p1"), l2).alias("pm10"),
                    level.cast("int").alias("filled_level"))


def gap_runs(grid: DataFrame) -> DataFrame:
    """One row per maximal run of null hours, with the values around it."""
    j = with_known_neighbours(grid.select("monitor_code", "hour", "pos", "grid_rows", "pm10"),
                              SERIES, "pos", "pm10", fill.grid_bucket("pos"))
    start = F.coalesce(F.col("prev_o") + 1, F.lit(0))
    end = F.coalesce(F.col("next_o") - 1, F.col("grid_rows") - 1)
    firsts = j.where(F.col("pm10").isNull() & (F.col("pos") == start))
    hours = (end - start + 1).cast("bigint")
    return firsts.select("monitor_code", F.col("hour").alias("gap_start"),
                         add_hours("hour", hours - 1).alias("gap_end"), hours.alias("hours"),
                         F.col("prev_v").alias("before"), F.col("next_v").alias("after"))


def outlier_report(repaired: DataFrame) -> DataFrame:
    """Outlier count and share per monitor before and after repair, fresh fences each."""
    stages = repaired.select("monitor_code", F.explode(F.array(
        F.struct(F.lit("before").alias("stage"), F.col("pm10_raw").alias("v")),
        F.struct(F.lit("after").alias("stage"), F.col("pm10").alias("v")))).alias("s")) \
        .select("monitor_code", "s.stage", "s.v")
    keys = ["monitor_code", "stage"]
    fences = outliers.iqr_fences(stages, keys, "v")
    j = stages.join(fences.select(*keys, "lower", "upper"), keys, "inner")
    agg = j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(outliers.outside_fences(F.col("v"), F.col("lower"), F.col("upper")))
        .alias("outliers"))
    return agg.withColumn("percent", 100.0 * F.col("outliers") / F.col("rows"))


def late_readings(current: DataFrame) -> DataFrame:
    lateness = F.timestamp_diff("SECOND", F.col("observed_at"), F.col("loaded_at"))
    return (current.withColumn("_late", lateness).groupBy("monitor_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("_late") > 3600).alias("late_1h"),
        F.count_if(F.col("_late") > 86400).alias("late_1d"),
        F.count_if(F.col("_late") > 604800).alias("late_7d"),
        F.max("_late").cast("bigint").alias("max_lateness_s"),
        F.count_if(F.col("versions") > 1).alias("corrected")))


def readings_profile(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("rows"),
                   F.lit(len(raw.columns)).cast("int").alias("columns"),
                   F.count_distinct("monitor_code").alias("monitors"),
                   F.min("observed_at").alias("first_ts"),
                   F.max("observed_at").alias("last_ts"),
                   F.count_if(F.col("observed_at").isNull()).alias("null_ts"))


# ---------------------------------------------------------------- jobs on a folder

def _current(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.pm_readings(spark, folder)
    return src.current_readings(raw, raw.count())


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_readings(_current(spark, folder), tables.pm_readings(spark, folder).count())


def _grid(spark: SparkSession, folder: str) -> DataFrame:
    return hour_grid(_hourly(spark, folder), series_hours(tables.pm_readings(spark, folder)))


def readings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each reading with the time span in which it was current."""
    return src.reading_versions(tables.pm_readings(spark, folder))


def readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings: one value per monitor and time, corrections applied.

    Written as a store of their own, with the rejected deliveries beside them.
    """
    raw = tables.pm_readings(spark, folder)
    store = src.ingest_readings(spark, raw, scratch_path(spark, "readings"))
    return store.current() if store.stored() is not None else src.current_readings(raw)


def readings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries ingestion sets aside, with the reason."""
    return src.quarantined_readings(tables.pm_readings(spark, folder))


def readings_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Mean PM10 per monitor and clock hour."""
    return _hourly(spark, folder).select("monitor_code", "hour", "pm10", "n_readings",
                                         "n_values")


def daily_exceedances(hourly: DataFrame, limit: float = DAILY_LIMIT, allowance: int = DAYS_ALLOWED) -> DataFrame:
    """Days per monitor and year whose mean PM10 exceeds ``limit``, and whether there are too many."""
    day = hourly.where("pm10 is not null").groupBy("monitor_code", F.to_date("hour").alias("day")).agg(
        F.avg("pm10").alias("mean"), F.count(F.lit(1)).alias("hours"))
    return day.groupBy("monitor_code", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("hours").alias("hours"),
        F.count_if(F.col("mean") > limit + LIMIT_TOLERANCE).alias("exceedance_days"),
        F.avg("mean").alias("annual_mean"), F.max("mean").alias("max_daily_mean")).withColumn(
        "over_allowance", F.col("exceedance_days") > allowance)


def exceedance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Days above the daily PM10 limit per monitor and year."""
    return daily_exceedances(_hourly(spark, folder))


def monitor_hour_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each monitor's complete hourly grid with explicit gap rows."""
    return _grid(spark, folder).select("monitor_code", "hour", "pm10", "present", "gap_hours")


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired hourly PM10 per monitor."""
    rows = series_hours(tables.pm_readings(spark, folder))
    return repair_series(series_grid(stored_once(_hourly(spark, folder)), rows), rows)


def stored_clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired hourly PM10, written with its before/after outlier report and read back."""
    out = scratch_path(spark, "clean_readings")
    clean_readings(spark, folder).write.parquet(f"{out}/series")
    series = spark.read.parquet(f"{out}/series")
    outlier_report(series).write.parquet(f"{out}/outlier_report")
    return series


def fill_forward_backward(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly series with gaps carried forward, leading gaps filled backward."""
    g = _grid(spark, folder)
    return fill.fill_forward_backward(g, SERIES, "pos", "pm10") \
        .select("monitor_code", "hour", "pm10")


def fill_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly series with gaps filled by the mean of the last four grid rows."""
    g = _grid(spark, folder)
    return fill.fill_rolling_mean(g, SERIES, "pos", "pm10").select("monitor_code", "hour", "pm10")


def interpolate_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly series interpolated by row position, both edges from the nearest value."""
    g = _grid(spark, folder)
    return fill.interpolate_linear(g, SERIES, "pos", "pm10").select("monitor_code", "hour", "pm10")


def interpolate_time(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings with missing PM10 interpolated in elapsed time."""
    cur = _current(spark, folder).select("monitor_code", "observed_at", "pm10")
    return fill.interpolate_time(cur, SERIES, "observed_at", "pm10") \
        .select("monitor_code", "observed_at", "pm10")


def impute_group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly grid with gaps filled by seasonal means (two levels)."""
    return impute_seasonal_means(_grid(spark, folder))


def monitor_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outages: runs of consecutive hours without a PM10 value."""
    return gap_runs(_grid(spark, folder))


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Per-monitor interquartile fences on hourly PM10."""
    return outliers.iqr_fences(_hourly(spark, folder), SERIES, "pm10")


def iqr_fences_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per-monitor fences from approximate quartiles (bounded memory per group)."""
    return outliers.iqr_fences(_hourly(spark, folder), SERIES, "pm10", approx=True)


def outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly values strictly outside their monitor's fences."""
    hourly = _hourly(spark, folder)
    fences = outliers.iqr_fences(hourly, SERIES, "pm10")
    return outliers.outlier_rows(hourly, fences, SERIES, "pm10") \
        .select("monitor_code", "hour", "pm10", "lower", "upper", "side")


def outlier_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers per monitor before and after repair."""
    return outlier_report(clean_readings(spark, folder))


def boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers behind a per-monitor box plot of hourly PM10."""
    return outliers.boxplot_stats(_hourly(spark, folder), SERIES, "pm10")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of every current reading."""
    cur = _current(spark, folder)
    return cur.select("monitor_code", "observed_at",
                      *(c.alias(n) for n, c in calendar_columns("observed_at").items()))


def season_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Heating-season, rush-hour and daytime flags of every current reading."""
    cur = _current(spark, folder)
    return cur.select("monitor_code", "observed_at",
                      *(c.alias(n) for n, c in season_columns("observed_at").items()))


def head_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first n current readings in time order (a top-n, not a sample)."""
    return (_current(spark, folder).orderBy("observed_at", "monitor_code").limit(n)
            .select("monitor_code", "observed_at", "pm10", "pm25"))


def late_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late current readings arrived, per monitor."""
    return late_readings(_current(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, width and time span of the raw readings."""
    return readings_profile(tables.pm_readings(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of raw PM10 and PM2.5."""
    return profile.describe_numeric(tables.pm_readings(spark, folder), ["pm10", "pm25"])


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact moments, approximate quartiles of raw PM10 and PM2.5."""
    return profile.describe_numeric(tables.pm_readings(spark, folder), ["pm10", "pm25"],
                                    approx=True)


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating an earlier row, by whole row and by measurement key."""
    raw = tables.pm_readings(spark, folder)
    return profile.duplicate_counts(raw, {"row": raw.columns,
                                          "monitor_time": ["monitor_code", "observed_at"]})


def station_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Alias and coordinates of every monitor that delivers readings."""
    counts = tables.pm_readings(spark, folder).groupBy("monitor_code") \
        .agg(F.count(F.lit(1)).alias("readings"))
    alias = F.lower(F.regexp_replace(F.col("short_name"), r"^\s+|\s+$", ""))
    dim = tables.monitors(spark, folder).select(
        "monitor_code", F.when(alias != "", alias).alias("alias"), "latitude", "longitude")
    return counts.join(dim, "monitor_code", "left") \
        .select("monitor_code", "alias", "latitude", "longitude", "readings")



def merge_into_store(spark: SparkSession, raw: DataFrame, root: str,
                     cutoff=None) -> src.ReadingsStore:
    """Build the stored table from deliveries before ``cutoff``, then upsert the rest.

    ``cutoff`` is a ``loaded_at`` instant; by default the latest one within 2022.
    """
    cutoff = src.default_cutoff(raw) if cutoff is None else cutoff
    before, after = src.split_by_cutoff(raw, cutoff)
    store = src.ReadingsStore(spark, root)
    store.merge_batch(before, "existing")
    store.merge_batch(after, f"loaded-from-{str(cutoff).replace(' ', 'T')}")
    return store


def readings_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The current table after upserting the newest deliveries into a stored one."""
    store = merge_into_store(spark, tables.pm_readings(spark, folder),
                             scratch_path(spark, "readings_store"))
    return store.current()
