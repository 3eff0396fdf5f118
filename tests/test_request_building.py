"""Built forecast requests are valid and read back from their documents unchanged."""

import datetime as dt
import os

from pyspark.sql import functions as F

from smogline.plans.request_building import next_day_cases, store_requests
from smogline.sources.requests import read_request_documents, validate_cases


def t(day, hour=0):
    return dt.datetime(2022, 3, day, hour)


def test_cases_are_valid_and_survive_their_documents(spark, scratch):
    current = spark.createDataFrame(
        [("a", t(5), 1.0), ("a", t(3, 23), 2.0), ("a", t(4), 3.0), ("b", t(4, 5), 4.0), ("b", t(5, 6), None),
         ("no place", t(5, 1), 5.0), ("alone", t(5, 2), 6.0), ("also alone", t(5, 2), 7.0), ("unknown", t(5), 8.0)],
        "monitor_code string, observed_at timestamp_ntz, pm10 double")
    monitors = spark.createDataFrame(
        [("a", 1.0, 0.0, "W"), ("b", 2.0, 3.0, "W"), ("no place", None, 3.0, "W"), ("alone", 4.0, 4.0, None),
         ("also alone", 4.0, 4.0, None), ("silent", 5.0, 5.0, "W")],
        "monitor_code string, latitude double, longitude double, weather_station string")
    reports = spark.createDataFrame(
        [("W", t(4), "d4", "t", "w"), ("W", t(4), "d4", "t", "w"), ("W", t(3, 23), "d3", "t", "w"), ("W", t(6), "d6", "t", "w")],
        "station string, ts timestamp_ntz, date string, tmp string, wnd string")
    stored = store_requests(next_day_cases(current, monitors, reports), scratch + "/out")
    cases = {r.case_id: r for r in stored.collect()}
    assert set(cases) == {"a", "b", "alone", "also alone"}
    # The latest reading of "a" is a midnight, so its forecast starts a day later.
    assert cases["a"].target.prediction_start_time == "2022-03-06T00:00:00"
    assert [(s.station_code, [h.pm10 for h in s.history]) for s in cases["a"].stations] == [
        ("a", [3.0, 1.0]), ("b", [4.0]), ("no place", [5.0])]
    assert [w.date for w in cases["a"].weather] == ["d4"]
    assert [w.date for w in cases["b"].weather] == ["d3", "d4"]
    assert [s.station_code for s in cases["alone"].stations] == ["alone"] and cases["alone"].weather == []

    back = read_request_documents(spark, os.path.join(scratch, "out", "documents"))
    assert validate_cases(back).where("error is null").count() == back.count() == 4
    history = F.transform("stations", lambda s: F.struct(
        s["station_code"], s["longitude"], s["latitude"],
        F.transform(s["history"], lambda h: F.struct(h["timestamp"], h["pm10"]))))
    written, read = (f.select("case_id", F.to_json(F.struct(history, "target", "weather"))).collect() for f in (stored, back))
    assert dict(written) == dict(read)
