"""Long tables are cut into more parts, not into larger ones, and no task gets all rows of a monitor."""

import datetime as dt

import pytest

from smogline.models import splits
from smogline.operators import ordered, select
from smogline.plans import readings
from smogline.sources import readings as deliveries
from smogline.streaming.readings import ClosedHours

START = dt.datetime(2022, 1, 1)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def frame(spark):
    # Made-up labels of two monitors.
    rows = [(m, START + dt.timedelta(hours=i), float(i % 7)) for m in "ab" for i in range(2000)]
    return spark.createDataFrame(rows, "monitor_code string, hour timestamp_ntz, label double")


@pytest.fixture()
def small_parts(monkeypatch):
    for module in (ordered, select):
        monkeypatch.setattr(module, "PART_ROWS", 100)


def test_repair_sends_fences_to_the_hours_and_not_hours_to_the_fences(spark, frame):
    hourly = frame.selectExpr("monitor_code", "hour", "label pm10", "1L n_readings")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        repaired = readings.repair_series(readings.series_grid(hourly))
        text = plan(repaired)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [monitor_code" in text
    assert repaired.count() == 4000


def test_hourly_grids_are_made_by_many_tasks(frame):
    hourly = frame.selectExpr("monitor_code", "hour", "label pm10", "1L n_readings")
    assert "REPARTITION_BY_NUM" in plan(readings.series_grid(hourly)).split("Generate explode(sequence(")[1]


def test_long_frames_are_split_in_more_parts(frame, small_parts):
    rows = splits.ordered_split(frame)
    assert "hashpartitioning(monitor_code#" in plan(rows) and ", 40), REPARTITION_BY_NUM" in plan(rows)
    assert "BroadcastHashJoin [monitor_code" in plan(rows)
    assert sorted(rows.where("split = 'train'").groupBy("monitor_code").count().collect()) == [("a", 1600), ("b", 1600)]


def test_long_frames_are_numbered_and_windowed_in_more_parts(frame, small_parts):
    numbered = select.global_index(frame, ["hour", "monitor_code"], "i", 4000)
    got = [(r.hour, r.monitor_code) for r in numbered.orderBy("i").collect()]
    assert got == sorted(got) and [r.i for r in numbered.orderBy("i").collect()] == list(range(4000))
    windows = splits.sequence_windows(frame.selectExpr("*", "array(label) features"))
    assert ", 40), REPARTITION_BY_NUM" in plan(windows)
    assert windows.count() == 2 * 1990


def test_deliveries_are_grouped_once_in_a_merge(spark):
    # Made-up deliveries: a reading, its copy and its correction.
    rows = [("a", START, v, None, "b", START, s) for v, s in ((1.0, 1), (1.0, 1), (2.0, 2))]
    raw = spark.createDataFrame(rows, "monitor_code string, observed_at timestamp_ntz, pm10 double, pm25 double, "
                                      "batch_id string, loaded_at timestamp_ntz, delivery_seq long")
    merged = deliveries._merge_states(deliveries._batch_state(raw))
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
    assert [(r.cur.pm10, r.seqs) for r in merged.collect()] == [(2.0, [1, 2])]


def test_closing_times_are_sent_to_the_readings(spark, scratch):
    # Made-up deliveries of one monitor.
    rows = spark.createDataFrame([("a", START, 1.0, START)], "monitor_code string, observed_at timestamp_ntz, pm10 double, "
                                 "loaded_at timestamp_ntz")
    loads = rows.selectExpr("observed_at hour", "loaded_at first_load", "loaded_at last_load")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        text = plan(ClosedHours(spark, scratch)._counted(rows, loads))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text
