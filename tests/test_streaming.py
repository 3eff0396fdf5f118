"""Streaming jobs on delivery files the tests write: restarts neither lose nor
repeat a batch, corrections replace values, and the watermarked job emits each
hour once, dropping rows that arrive after the hour is final."""

import datetime as dt
import os

from smogline.plans import readings_sql
from smogline.sources.readings import current_readings
from smogline.streaming.readings import run_closed_hours, run_upsert_stream
from smogline.testing import assert_same_rows, run_duckdb, spark_rows

SCHEMA = ("monitor_code string, observed_at timestamp_ntz, pm10 double, pm25 double, "
          "batch_id string, loaded_at timestamp_ntz, delivery_seq bigint")


def t(day, hour, minute=0):
    return dt.datetime(2022, 3, day, hour, minute)


def _land(spark, source, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_upsert_stream_survives_restart(spark, scratch):
    source = os.path.join(scratch, "src")
    first = [("M1", t(1, 0), 10.0, 5.0, "b1", t(1, 1), 1),
             ("M1", t(1, 0), 10.0, 5.0, "b1", t(1, 1), 1),        # re-delivered copy
             ("M2", t(1, 0), float("nan"), None, "b1", t(1, 1), 2),
             ("M2", None, 3.0, None, "b1", t(1, 1), 3)]            # no observation time
    second = [("M1", t(1, 0), 12.0, 6.0, "b2", t(2, 1), 4),        # correction
              ("M1", t(1, 0, 30), 20.0, None, "b2", t(20, 1), 5)]  # weeks late
    _land(spark, source, first)
    root, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    run_upsert_stream(spark, source, spark.createDataFrame([], SCHEMA).schema, root, ckpt, True)
    _land(spark, source, second)
    store, hourly = run_upsert_stream(spark, source, spark.createDataFrame([], SCHEMA).schema,
                                      root, ckpt, True)
    all_rows = spark.createDataFrame(first + second, SCHEMA)
    assert_same_rows(spark_rows(store.current()), spark_rows(current_readings(all_rows)))
    got = {(r["monitor_code"], r["hour"]): (r["pm10"], r["n_readings"], r["n_values"])
           for r in hourly.read().collect()}
    assert got == {("M1", t(1, 0)): (16.0, 2, 2), ("M2", t(1, 0)): (None, 1, 0)}
    assert store.quarantine().count() == 1


def test_hours_close_once(spark, scratch):
    source = os.path.join(scratch, "src")
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, source, [("M1", t(1, 0, 10), 10.0, None, "b", t(1, 1), 1),
                          ("M1", t(1, 0, 20), 30.0, None, "b", t(1, 1), 2)])
    _land(spark, source, [("M1", t(1, 0, 10), 20.0, None, "b", t(1, 2), 3)])   # correction
    _land(spark, source, [("M1", t(1, 9), 1.0, None, "b", t(1, 10), 4)])       # closes hour 0
    _land(spark, source, [("M1", t(1, 0, 40), 99.0, None, "b", t(1, 11), 5)])  # too late
    _land(spark, source, [("M1", t(2, 9), 1.0, None, "b", t(2, 10), 6)])       # closes hour 9
    hours = run_closed_hours(spark, source, schema, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), 2, 1)
    got = {r["hour"]: (r["pm10"], r["n_readings"]) for r in hours.read(input_ended=True).collect()}
    assert got == {t(1, 0): (25.0, 2), t(1, 9): (1.0, 1)}
    # A row loaded together with the last one could still count, so hour 9 isn't final yet.
    assert [r["hour"] for r in hours.read().collect()] == [t(1, 0)]


def test_closed_hours_do_not_depend_on_batches(spark, scratch, small):
    raw = spark.read.parquet(os.path.join(small, "pm_readings.parquet"))
    rows = raw.where("observed_at < timestamp_ntz '2019-03-01'").orderBy("loaded_at", "delivery_seq").collect()
    schema = spark.createDataFrame([], SCHEMA).schema
    names = schema.names
    rows = [tuple(r[c] for c in names) for r in rows]
    all_rows = os.path.join(scratch, "pm_readings.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(all_rows)
    want = run_duckdb(readings_sql.CLOSED_HOURS_SQL, scratch)
    for name, sizes in (("one", [len(rows)]), ("many", [len(rows) // 7] * 7 + [len(rows)])):
        source, start = os.path.join(scratch, name), 0
        for number, size in enumerate(sizes):
            if rows[start:start + size]:
                _land(spark, source, rows[start:start + size])
            start += size
            if number in (2, len(sizes) - 1):  # a stop and a restart in between
                hours = run_closed_hours(spark, source, schema, f"{source}-out", f"{source}-ckpt", 6, 1)
        assert_same_rows(spark_rows(hours.read(input_ended=True)), want)
