"""Reference SQL of the forecast replay, but for the model's own errors."""

from .readings_sql import HOURLY_READINGS_SQL

BASELINE_ERRORS_SQL = f"""
WITH measured AS (SELECT monitor_code, hour, pm10 FROM ({HOURLY_READINGS_SQL}) WHERE pm10 IS NOT NULL),
midnights AS (SELECT DISTINCT monitor_code, date_trunc('day', hour) + INTERVAL 1 DAY AS origin FROM measured),
origins AS (
    SELECT o.monitor_code, o.origin, arg_max(m.pm10, m.hour) AS baseline
    FROM midnights o JOIN measured m ON m.monitor_code = o.monitor_code
        AND m.hour >= o.origin - INTERVAL 24 HOUR AND m.hour < o.origin
    WHERE o.origin >= TIMESTAMP '2023-01-01' GROUP BY ALL),
ahead AS (SELECT unnest(range(24))::INT AS h)
SELECT a.h, count(m.pm10) AS n, avg(abs(m.pm10 - o.baseline)) AS baseline_mae,
    sqrt(avg((m.pm10 - o.baseline) ** 2)) AS baseline_rmse
FROM ahead a LEFT JOIN origins o ON true
LEFT JOIN measured m ON m.monitor_code = o.monitor_code AND m.hour = o.origin + to_hours(a.h)
GROUP BY a.h
"""
