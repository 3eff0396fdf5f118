"""SQL statement of the forecast cases built from stored tables, by time ranges."""

from .readings_sql import CURRENT_READINGS_CTE
from .weather_sql import ACCEPTED_CTE

FORECAST_REQUESTS_SQL = "WITH " + CURRENT_READINGS_CTE + "," + ACCEPTED_CTE + """,
known AS (SELECT monitor_code, observed_at, pm10 FROM current_readings WHERE pm10 IS NOT NULL),
cases AS (
  SELECT m.monitor_code, any_value(m.latitude) AS latitude, any_value(m.longitude) AS longitude,
         any_value(m.weather_station) AS weather_station,
         CAST(date_trunc('day', max(observed_at)) AS TIMESTAMP) + INTERVAL 1 DAY AS start
  FROM monitors m JOIN known k ON k.monitor_code = m.monitor_code
  WHERE m.latitude IS NOT NULL AND m.longitude IS NOT NULL GROUP BY m.monitor_code),
histories AS (
  SELECT c.monitor_code AS case_id, m.monitor_code AS station_code, m.longitude, m.latitude,
         list({'timestamp': strftime(k.observed_at, '%Y-%m-%dT%H:%M:%S'), 'pm10': k.pm10} ORDER BY k.observed_at) AS history
  FROM cases c JOIN monitors m ON m.monitor_code = c.monitor_code OR m.weather_station = c.weather_station
  JOIN known k ON k.monitor_code = m.monitor_code
  WHERE k.observed_at >= c.start - INTERVAL 48 HOUR AND k.observed_at < c.start GROUP BY ALL),
stations AS (
  SELECT case_id, list({'station_code': station_code, 'longitude': longitude, 'latitude': latitude, 'history': history}
                       ORDER BY station_code) AS stations
  FROM histories GROUP BY case_id),
reports AS (
  SELECT DISTINCT c.monitor_code AS case_id, a.date, a.tmp, a.wnd
  FROM cases c JOIN accepted a ON a.station = c.weather_station
  WHERE a.ts >= c.start - INTERVAL 48 HOUR AND a.ts < c.start),
weather AS (
  SELECT case_id, list({'date': date, 'tmp': tmp, 'wnd': wnd} ORDER BY date, tmp, wnd) AS weather
  FROM reports GROUP BY case_id)
SELECT c.monitor_code AS case_id, s.stations,
       {'longitude': c.longitude, 'latitude': c.latitude,
        'prediction_start_time': strftime(c.start, '%Y-%m-%dT%H:%M:%S')} AS target,
       coalesce(w.weather, []) AS weather
FROM cases c JOIN stations s ON s.case_id = c.monitor_code LEFT JOIN weather w ON w.case_id = c.monitor_code"""
