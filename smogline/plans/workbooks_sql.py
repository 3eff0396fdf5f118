"""Reference SQL (DuckDB dialect) for the workbook jobs of
:mod:`smogline.plans.workbooks`, over views named after the raw tables."""

from .readings_sql import CURRENT_READINGS_CTE, HOURLY_CTE

WORKBOOK_CTE = """
workbook_rows AS (
  SELECT s.workbook, s.sheet_row, u.sheet_column, m.monitor_code, s.DateTime AS ts,
         CASE WHEN isnan(u.pm10) THEN NULL ELSE u.pm10 END AS pm10
  FROM sheet_rows s,
       LATERAL (SELECT unnest(['s1','s2','s3','s4','s5','s6']) AS sheet_column,
                       unnest([s.s1, s.s2, s.s3, s.s4, s.s5, s.s6]) AS pm10) u
  JOIN monitors m ON m.workbook = s.workbook AND m.sheet_column = u.sheet_column
  WHERE s.DateTime IS NOT NULL
)"""

WORKBOOK_READINGS_SQL = "WITH " + WORKBOOK_CTE + """
SELECT * FROM workbook_rows"""

UNION_BY_NAME_SQL = "WITH " + WORKBOOK_CTE + "," + CURRENT_READINGS_CTE + """
SELECT 'workbook' AS source, monitor_code, ts AS observed_at, pm10, CAST(NULL AS DOUBLE) AS pm25,
       workbook, sheet_row, CAST(NULL AS BIGINT) AS delivery_seq
FROM workbook_rows
UNION ALL
SELECT 'feed', monitor_code, observed_at, pm10, pm25, NULL, NULL, delivery_seq
FROM current_readings"""

SOURCE_RECONCILE_SQL = "WITH " + WORKBOOK_CTE + "," + HOURLY_CTE + """,
wb AS (SELECT monitor_code, ts AS hour, avg(pm10) AS workbook_pm10 FROM workbook_rows GROUP BY ALL)
SELECT coalesce(wb.monitor_code, f.monitor_code) AS monitor_code,
       coalesce(wb.hour, f.hour) AS hour, wb.workbook_pm10, f.pm10 AS feed_pm10,
       CASE WHEN f.monitor_code IS NULL THEN 'workbook_only'
            WHEN wb.monitor_code IS NULL THEN 'feed_only'
            WHEN wb.workbook_pm10 IS NULL OR f.pm10 IS NULL THEN 'missing_value'
            WHEN abs(wb.workbook_pm10 - f.pm10)
                 <= 1e-6 * greatest(1, abs(wb.workbook_pm10), abs(f.pm10)) THEN 'match'
            ELSE 'differ' END AS status
FROM wb FULL OUTER JOIN readings_hourly f
  ON wb.monitor_code = f.monitor_code AND wb.hour = f.hour"""
