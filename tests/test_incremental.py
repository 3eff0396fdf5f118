"""Laws of the upserting readings store: a merge of new deliveries equals a full
reload, merging a batch twice changes nothing, and batch order does not matter."""

import os

import pytest
from pyspark.sql import functions as F

from smogline.plans.readings import merge_into_store
from smogline.sources.readings import ConcurrentMergeError, ReadingsStore, current_readings, readings_at, reading_versions
from smogline.sources.tables import pm_readings
from smogline.testing import assert_same_rows, spark_rows


def _rows(df):
    return spark_rows(df.select("monitor_code", "observed_at", "pm10", "pm25", "loaded_at",
                                "delivery_seq", "versions"))


def test_merge_equals_full_reload_on_odd_rows(spark, odd, scratch):
    raw = pm_readings(spark, odd)
    store = merge_into_store(spark, raw, os.path.join(scratch, "store"))
    assert_same_rows(_rows(store.current()), _rows(current_readings(raw)))
    assert store.quarantine().count() == raw.where(F.col("observed_at").isNull()) \
        .select("delivery_seq").distinct().count()


def test_merge_twice_and_in_any_order(spark, small, scratch):
    raw = pm_readings(spark, small)
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    forward = ReadingsStore(spark, os.path.join(scratch, "forward"))
    backward = ReadingsStore(spark, os.path.join(scratch, "backward"))
    for i, part in enumerate(parts):
        assert forward.merge_batch(part, f"b{i}")
    assert not forward.merge_batch(parts[0], "b0")
    for i, part in reversed(list(enumerate(parts))):
        backward.merge_batch(part, f"b{i}")
    # merging the same rows again under a new batch name changes nothing either
    backward.merge_batch(parts[1], "b1-again")
    want = _rows(current_readings(raw))
    assert_same_rows(_rows(forward.current()), want)
    assert_same_rows(_rows(backward.current()), want)


def test_a_stopped_merge_leaves_the_stored_table(spark, small, scratch, monkeypatch):
    raw = pm_readings(spark, small)
    first, second = raw.randomSplit([1.0, 1.0], seed=7)
    store = ReadingsStore(spark, os.path.join(scratch, "store"))
    store.merge_batch(first, "first")
    before = _rows(store.current())
    # Stop after the new version is written but before the batch is recorded.
    monkeypatch.setattr(store, "_record", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.merge_batch(second, "second")
    monkeypatch.undo()
    assert_same_rows(_rows(store.current()), before)
    # Another batch must wait, or it would replace what the stopped one had read.
    with pytest.raises(ConcurrentMergeError, match="second"):
        ReadingsStore(spark, store.root).merge_batch(first, "third")
    assert store.merge_batch(second, "second")
    assert_same_rows(_rows(store.current()), _rows(current_readings(raw)))


def test_versions_rebuild_any_past_state(spark, odd):
    raw = pm_readings(spark, odd)
    versions = reading_versions(raw).persist()
    columns = ["monitor_code", "observed_at", "pm10", "pm25", "delivery_seq"]
    assert_same_rows(spark_rows(versions.where("valid_to is null").select(*columns)),
                     spark_rows(current_readings(raw).select(*columns)))
    loads = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    for moment in (loads[0], loads[len(loads) // 2], loads[-1]):
        known = current_readings(raw.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp_ntz")))
        assert_same_rows(spark_rows(readings_at(versions, moment).select(*columns)), spark_rows(known.select(*columns)))
