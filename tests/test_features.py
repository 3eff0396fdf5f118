"""Long hourly tables are handled in many small parts."""

from smogline.operators import ordered
from smogline.operators.ordered import SERIES_PARTS
from smogline.plans import features, readings
from smogline.sources.readings import current_readings


def test_readings_meet_weather_in_small_parts(spark):
    hour = "timestamp_ntz '2022-01-01' + make_dt_interval(0, cast(id AS int)) AS"
    repaired = spark.range(500).selectExpr("'a' AS monitor_code", f"{hour} hour", "1.0D AS pm10")
    monitors = spark.createDataFrame([("a", "s")], "monitor_code string, weather_station string")
    weather = ", ".join(f"2.0D AS {c}" for c in features.WEATHER_FEATURES)
    decoded = spark.sql(f"SELECT 's' AS station, {hour} ts, 'FM-15' AS report_type, {weather} FROM range(500)")
    pairs = features.pair_with_weather(repaired, monitors, decoded)
    assert pairs.count() == 500
    assert pairs.rdd.getNumPartitions() == SERIES_PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_long_tables_are_grouped_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(ordered, "PART_ROWS", 10)
    raw = spark.range(500).selectExpr(
        "concat('m', id % 2) AS monitor_code", "timestamp_ntz '2022-01-01' + make_dt_interval(0, 0, cast(id AS int) * 30) AS observed_at",
        "1.0D AS pm10", "2.0D AS pm25", "timestamp_ntz '2023-01-01' AS loaded_at", "id AS delivery_seq")
    current = current_readings(raw, 500)
    hourly = readings.hourly_readings(current, 500)
    hours = readings.series_hours(raw)
    assert [t.rdd.getNumPartitions() for t in (current, hourly)] == [50, 50]
    assert current.count() == hourly.count() == hours == 500
    assert ordered.spread(hourly, "hour", rows=hours).rdd.getNumPartitions() == 50
    assert readings.repair_series(readings.hour_grid(hourly, hours), hours).where("pm10 = 1").count() == 500
