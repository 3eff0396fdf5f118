"""Hourly weather reports: load, parse report times, reject unreadable rows.

Reports arrive as CSV rows with upper-case column names. Loading renames every
column to lower case, keeps every value as delivered (text keeps its spaces and
case) and adds ``ts``, the parsed ``DATE``. A ``DATE`` is accepted only when it
is exactly ``yyyy-MM-ddTHH:mm:ss`` and names a real date and time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of the raw report files.
REPORT_COLUMNS = ["STATION", "DATE", "SOURCE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME",
                  "REPORT_TYPE", "CALL_SIGN", "QUALITY_CONTROL", "WND", "CIG", "VIS", "TMP",
                  "DEW", "SLP", "GA1", "MA1", "AA1", "OC1", "MW1", "KA1", "REM"]
NUMERIC_COLUMNS = {"SOURCE", "LATITUDE", "LONGITUDE", "ELEVATION"}
KEY_COLUMNS = {"STATION", "DATE"}
OPTIONAL_GROUPS = ["ga1", "ma1", "aa1", "oc1", "mw1", "ka1"]

REPORT_SCHEMA = T.StructType([
    T.StructField(c, T.DoubleType() if c in NUMERIC_COLUMNS else T.StringType(), True)
    for c in REPORT_COLUMNS])

#: How report files are written, for batch and streaming readers alike.
CSV_OPTIONS = {"header": True, "enforceSchema": False, "quote": '"', "escape": '"', "nullValue": "\u0000",
               "emptyValue": "", "mode": "FAILFAST"}

ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
UNREADABLE_DATE = "unreadable_date"


def parse_report_time(date: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` naming a real instant, else null."""
    return F.when(date.rlike(ISO_SECONDS), date.try_cast("timestamp_ntz"))


def _with_ts(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_ts", parse_report_time(F.col("DATE")))


def accepted_reports(raw: DataFrame) -> DataFrame:
    """Accepted rows, every column lower-cased, plus ``ts``; repeats kept."""
    d = _with_ts(raw).where(F.col("_ts").isNotNull())
    rest = [F.col(c).alias(c.lower()) for c in raw.columns if c not in ("STATION", "DATE")]
    return d.select(F.col("STATION").alias("station"), F.col("_ts").alias("ts"),
                    F.col("DATE").alias("date"), *rest)


def rejected_reports(raw: DataFrame) -> DataFrame:
    """Rows whose DATE cannot be read, as delivered, with the reason."""
    return (_with_ts(raw).where(F.col("_ts").isNull()).drop("_ts")
            .withColumn("reason", F.lit(UNREADABLE_DATE)))


def require_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Keep the paths that exist; fail when none does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for p in paths:
        jp = jvm.org.apache.hadoop.fs.Path(p)
        fs = jp.getFileSystem(conf)
        statuses = fs.globStatus(jp)
        if statuses is not None and len(statuses) > 0:
            found.append(p)
    if not found:
        raise FileNotFoundError(f"no weather report file found among {paths}")
    return found


def read_report_csv(spark: SparkSession, paths: str | list[str],
                    schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """Read report CSV files with a header and a declared schema.

    Text fields are double-quoted with quotes doubled inside; an empty quoted
    field is empty text and an empty unquoted field is null. The files must all
    have the schema's columns in its order; ``load_reports`` takes others.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .csv(paths))


def load_reports(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Load yearly report files (missing years skipped, none found fails):
    returns (accepted rows, rejected rows).

    Columns go by their header, whatever their order in a file; one that a file
    lacks is null there. Columns beyond the usual ones follow them as text, in the
    order of their names.
    """
    parts = []
    for path in require_files(spark, paths):
        header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
        fields = {f.name: f for f in REPORT_SCHEMA.fields}
        parts.append(read_report_csv(spark, path, T.StructType(
            [fields.get(c, T.StructField(c, T.StringType())) for c in header])))
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    raw = raw.select(*(F.col(c) if c in raw.columns else F.lit(None).cast(REPORT_SCHEMA[c].dataType).alias(c)
                       for c in REPORT_COLUMNS), *sorted(set(raw.columns) - set(REPORT_COLUMNS)))
    return accepted_reports(raw), rejected_reports(raw)
