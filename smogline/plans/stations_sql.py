"""SQL statements of the results of the jobs in ``stations``, comparing all pairs of places."""

from .readings_sql import GRID_CTE
from .weather_sql import ACCEPTED_CTE


def _km(a: str, b: str) -> str:
    return (f"2 * 6371 * asin(least(1, sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + "
            f"cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * "
            f"pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))")


NEAREST_WEATHER_STATION_SQL = "WITH " + ACCEPTED_CTE + f""",
places AS (
  SELECT station, latitude, longitude FROM accepted GROUP BY station, latitude, longitude
  QUALIFY row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, latitude, longitude) = 1),
pairs AS (SELECT m.monitor_code, p.station, {_km("m", "p")} AS km FROM monitors m, places p
          WHERE m.latitude IS NOT NULL AND m.longitude IS NOT NULL),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY monitor_code ORDER BY km, station) = 1)
SELECT m.monitor_code, m.weather_station AS assigned_station, a.km AS assigned_km,
       n.station AS nearest_station, n.km AS nearest_km
FROM monitors m LEFT JOIN pairs a ON a.monitor_code = m.monitor_code AND a.station = m.weather_station
LEFT JOIN nearest n ON n.monitor_code = m.monitor_code"""

NEIGHBOUR_ESTIMATES_SQL = "WITH " + GRID_CTE + f""",
pairs AS (
  SELECT a.monitor_code, b.monitor_code AS neighbour, {_km("a", "b")} AS km FROM monitors a, monitors b
  WHERE a.monitor_code <> b.monitor_code),
near AS (
  SELECT p.monitor_code, g.hour, count(*) AS neighbours,
         sum(g.pm10 / pow(greatest(km, 0.1), 2)) / sum(1 / pow(greatest(km, 0.1), 2)) AS estimate
  FROM pairs p JOIN grid g ON g.monitor_code = p.neighbour AND g.pm10 IS NOT NULL
  WHERE km <= 25 GROUP BY ALL)
SELECT g.monitor_code, g.hour, g.pm10, coalesce(n.neighbours, 0) AS neighbours, n.estimate
FROM grid g LEFT JOIN near n ON n.monitor_code = g.monitor_code AND n.hour = g.hour"""
