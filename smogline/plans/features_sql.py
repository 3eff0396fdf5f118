"""Reference SQL (DuckDB dialect) for the feature jobs in :mod:`smogline.plans.features`."""

from .readings_sql import CLEAN_READINGS_SQL
from .weather_sql import ACCEPTED_CTE, DECODED_SELECT

PAIRS_CTE = "repaired AS (" + CLEAN_READINGS_SQL + "),\n" + ACCEPTED_CTE + f""",
decoded AS (SELECT station, ts, report_type, {DECODED_SELECT} FROM accepted),
pairs AS (
  SELECT r.monitor_code, r.hour, r.pm10, m.weather_station AS station, d.report_type,
         d.wind_dir, d.wind_speed, d.temperature, d.sea_level_pressure, d.cloud_amount
  FROM repaired r
  JOIN monitors m ON m.monitor_code = r.monitor_code AND m.weather_station IS NOT NULL
  JOIN decoded d ON d.station = m.weather_station AND d.ts = r.hour)"""

JOIN_WEATHER_SQL = "WITH " + PAIRS_CTE + "\nSELECT * FROM pairs"

_VARS = ["pm10", "wind_dir", "wind_speed", "temperature", "sea_level_pressure", "cloud_amount"]


def _pair(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    n = f"count(*) FILTER (WHERE {both})"
    if a == b:
        r = f"CASE WHEN {n} >= 2 AND var_pop({a}) > 0 THEN 1.0 END"
    else:
        r = (f"CASE WHEN {n} >= 2 AND var_pop({a}) FILTER (WHERE {both}) > 0 "
             f"AND var_pop({b}) FILTER (WHERE {both}) > 0 "
             f"THEN corr({a}, {b}) FILTER (WHERE {both}) END")
    return f"SELECT '{a}' AS a, '{b}' AS b, {n} AS n, {r} AS r FROM pairs"


CORRELATION_MATRIX_SQL = "WITH " + PAIRS_CTE + ",\ncm AS (" + "\nUNION ALL\n".join(
    _pair(a, b) for a in _VARS for b in _VARS) + ")\nSELECT * FROM cm"

TARGET_CORRELATION_RANK_SQL = "WITH " + PAIRS_CTE + ",\ncm AS (" + "\nUNION ALL\n".join(
    _pair("pm10", b) for b in _VARS if b != "pm10") + """)
SELECT b AS feature, r, abs(r) AS abs_r,
       CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, b) AS INTEGER) AS rank
FROM cm"""

MODEL_FRAME_CTE = PAIRS_CTE + """,
codes AS (SELECT monitor_code, CAST(dense_rank() OVER (ORDER BY monitor_code) - 1 AS INTEGER)
                 AS station_code FROM (SELECT DISTINCT monitor_code FROM pm_readings)),
agg AS (
  SELECT monitor_code, hour, max(pm10) AS label, avg(wind_dir) AS wind_dir,
         avg(wind_speed) AS wind_speed, avg(temperature) AS temperature,
         avg(sea_level_pressure) AS sea_level_pressure, avg(cloud_amount) AS cloud_amount
  FROM pairs WHERE report_type = 'FM-15' GROUP BY ALL),
mf AS (
  SELECT a.monitor_code, a.hour,
         [year(a.hour), dayofyear(a.hour), hour(a.hour), week(a.hour), month(a.hour),
          isodow(a.hour) - 1, day(a.hour),
          CAST(month(a.hour) IN (11, 12, 1, 2) AS INTEGER),
          CAST(month(a.hour) IN (11, 12, 1, 2) AND hour(a.hour) IN (6, 7, 8, 20, 21, 22) AS INTEGER),
          CAST(hour(a.hour) BETWEEN 10 AND 18 AS INTEGER),
          c.station_code, m.latitude, m.longitude, a.wind_dir, a.wind_speed, a.temperature,
          a.sea_level_pressure, a.cloud_amount]::DOUBLE[] AS features,
         CAST(a.label AS DOUBLE) AS label
  FROM agg a LEFT JOIN monitors m USING (monitor_code) LEFT JOIN codes c USING (monitor_code)
  WHERE a.label IS NOT NULL AND c.station_code IS NOT NULL AND m.latitude IS NOT NULL
    AND m.longitude IS NOT NULL AND a.wind_dir IS NOT NULL AND a.wind_speed IS NOT NULL
    AND a.temperature IS NOT NULL AND a.sea_level_pressure IS NOT NULL
    AND a.cloud_amount IS NOT NULL)"""

MODEL_FRAME_SQL = "WITH " + MODEL_FRAME_CTE + "\nSELECT * FROM mf"
