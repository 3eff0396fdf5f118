"""Reference SQL (DuckDB dialect) for the readings jobs.

Each constant states, over views named after the raw tables, what the job of
the same name in :mod:`smogline.plans.readings` returns. They are written
the direct way - whole-series windows, no bucketing - so they double as an
independent statement of the semantics for tests.
"""

CURRENT_READINGS_CTE = """
current_readings AS (
  SELECT r.monitor_code, r.observed_at, r.pm10, r.pm25, r.loaded_at, r.delivery_seq, v.versions
  FROM (
    SELECT monitor_code, observed_at,
           CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
           CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25,
           loaded_at, delivery_seq,
           row_number() OVER (PARTITION BY monitor_code, observed_at
                              ORDER BY loaded_at DESC, delivery_seq DESC) AS rn
    FROM pm_readings WHERE observed_at IS NOT NULL) r
  JOIN (SELECT monitor_code, observed_at, count(DISTINCT delivery_seq) AS versions
        FROM pm_readings WHERE observed_at IS NOT NULL GROUP BY ALL) v
    USING (monitor_code, observed_at)
  WHERE r.rn = 1
)"""

HOURLY_CTE = CURRENT_READINGS_CTE + """,
readings_hourly AS (
  SELECT monitor_code, date_trunc('hour', observed_at) AS hour, avg(pm10) AS pm10,
         count(*) AS n_readings, count(pm10) AS n_values
  FROM current_readings GROUP BY ALL
)"""

GRID_CTE = HOURLY_CTE + """,
grid_hours AS (
  SELECT b.monitor_code, g.hour,
         CAST(date_diff('hour', b.lo, g.hour) AS BIGINT) AS pos
  FROM (SELECT monitor_code, min(hour) AS lo, max(hour) AS hi FROM readings_hourly GROUP BY ALL) b,
       LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS hour) g
),
grid AS (
  SELECT g.monitor_code, g.hour, g.pos, h.pm10, h.n_readings IS NOT NULL AS present
  FROM grid_hours g LEFT JOIN readings_hourly h USING (monitor_code, hour)
)"""

CURRENT_READINGS_SQL = "WITH " + CURRENT_READINGS_CTE + """
SELECT * FROM current_readings"""

QUARANTINED_READINGS_SQL = """
SELECT delivery_seq, min(monitor_code) AS monitor_code, min(batch_id) AS batch_id,
       min(loaded_at) AS loaded_at, 'missing_observed_at' AS reason
FROM pm_readings WHERE observed_at IS NULL GROUP BY delivery_seq"""

HOURLY_READINGS_SQL = "WITH " + HOURLY_CTE + """
SELECT * FROM readings_hourly"""

MONITOR_HOUR_GRID_SQL = "WITH " + GRID_CTE + """,
islands AS (
  SELECT *, sum(CASE WHEN pm10 IS NOT NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY monitor_code ORDER BY pos) AS grp
  FROM grid)
SELECT monitor_code, hour, pm10, present,
       CAST(CASE WHEN pm10 IS NULL THEN
         sum(CASE WHEN pm10 IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY monitor_code, grp)
       ELSE 0 END AS BIGINT) AS gap_hours
FROM islands"""


def _neighbours(src: str, value: str, order: str = "pos") -> str:
    """SELECT adding nearest known order/value before and after each row."""
    up = f"PARTITION BY monitor_code ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    down = f"PARTITION BY monitor_code ORDER BY {order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    known_o = f"CASE WHEN {value} IS NOT NULL THEN {order} END"
    return f"""SELECT *,
      last_value({known_o} IGNORE NULLS) OVER ({up}) AS po,
      last_value({value} IGNORE NULLS) OVER ({up}) AS pv,
      first_value({known_o} IGNORE NULLS) OVER ({down}) AS no,
      first_value({value} IGNORE NULLS) OVER ({down}) AS nv
    FROM {src}"""


def _line(value: str, order: str = "pos") -> str:
    return f"pv + (nv - pv) * ({order} - po) / (no - po)"


CLEAN_READINGS_SQL = "WITH " + GRID_CTE + f""",
s1 AS ({_neighbours("(SELECT monitor_code, hour, pos, pm10 AS pm10_raw FROM grid)", "pm10_raw")}),
f1 AS (
  SELECT monitor_code, hour, pos, pm10_raw,
         CASE WHEN pm10_raw IS NOT NULL THEN pm10_raw
              WHEN no IS NOT NULL AND po IS NOT NULL THEN {_line("pm10_raw")}
              ELSE pv END AS filled
  FROM s1),
fences AS (
  SELECT monitor_code, quantile_cont(filled, 0.25) AS q1, quantile_cont(filled, 0.75) AS q3
  FROM f1 GROUP BY ALL),
m AS (
  SELECT f1.*, coalesce(filled < q1 - 1.5 * (q3 - q1) OR filled > q3 + 1.5 * (q3 - q1), false)
         AS masked
  FROM f1 JOIN fences USING (monitor_code)),
k AS (SELECT *, CASE WHEN NOT masked THEN filled END AS kept FROM m),
s2 AS ({_neighbours("k", "kept")})
SELECT monitor_code, hour, pm10_raw,
       CASE WHEN kept IS NOT NULL THEN kept
            WHEN no IS NOT NULL AND po IS NOT NULL THEN {_line("kept")}
            ELSE coalesce(pv, nv) END AS pm10,
       masked
FROM s2"""

FILL_FORWARD_BACKWARD_SQL = "WITH " + GRID_CTE + f""",
s AS ({_neighbours("grid", "pm10")})
SELECT monitor_code, hour, coalesce(pm10, pv, nv) AS pm10 FROM s"""

FILL_ROLLING_MEAN_SQL = "WITH " + GRID_CTE + """
SELECT monitor_code, hour,
       coalesce(pm10, avg(pm10) OVER (PARTITION BY monitor_code ORDER BY pos
                                      ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)) AS pm10
FROM grid"""

INTERPOLATE_LINEAR_SQL = "WITH " + GRID_CTE + f""",
s AS ({_neighbours("grid", "pm10")})
SELECT monitor_code, hour,
       CASE WHEN pm10 IS NOT NULL THEN pm10
            WHEN no IS NOT NULL AND po IS NOT NULL THEN {_line("pm10")}
            ELSE coalesce(pv, nv) END AS pm10
FROM s"""

INTERPOLATE_TIME_SQL = "WITH " + CURRENT_READINGS_CTE + f""",
c AS (SELECT monitor_code, observed_at, pm10, epoch_us(observed_at) AS t FROM current_readings),
s AS ({_neighbours("c", "pm10", "t")})
SELECT monitor_code, observed_at,
       CASE WHEN pm10 IS NOT NULL THEN pm10
            WHEN no IS NOT NULL AND po IS NOT NULL THEN {_line("pm10", "t")}
            ELSE pv END AS pm10
FROM s"""

IMPUTE_GROUP_MEAN_SQL = "WITH " + GRID_CTE + """,
c AS (SELECT monitor_code, hour, pm10, year(hour) AS y, week(hour) AS w, hour(hour) AS h,
             dayofyear(hour) AS d FROM grid),
l1 AS (SELECT *, coalesce(pm10, avg(pm10) OVER (PARTITION BY monitor_code, y, w, h)) AS p1 FROM c),
l2 AS (SELECT *, avg(p1) OVER (PARTITION BY monitor_code, d, h) AS m2 FROM l1)
SELECT monitor_code, hour, coalesce(p1, m2) AS pm10,
       CAST(CASE WHEN pm10 IS NOT NULL THEN 0 WHEN p1 IS NOT NULL THEN 1
                 WHEN m2 IS NOT NULL THEN 2 END AS INTEGER) AS filled_level
FROM l2"""

MONITOR_GAP_REPORT_SQL = "WITH " + GRID_CTE + """,
islands AS (
  SELECT *, sum(CASE WHEN pm10 IS NOT NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY monitor_code ORDER BY pos) AS grp,
         lag(pm10) OVER (PARTITION BY monitor_code ORDER BY pos) AS before_v,
         lag(pos) OVER (PARTITION BY monitor_code ORDER BY pos) AS before_pos
  FROM grid),
runs AS (
  SELECT monitor_code, grp, min(hour) AS gap_start, max(hour) AS gap_end,
         CAST(count(*) AS BIGINT) AS hours, max(pos) AS last_pos
  FROM islands WHERE pm10 IS NULL GROUP BY ALL),
b AS (SELECT monitor_code, grp, max(pm10) AS before FROM islands
      WHERE pm10 IS NOT NULL GROUP BY ALL)
SELECT r.monitor_code, r.gap_start, r.gap_end, r.hours, b.before, g.pm10 AS after
FROM runs r
LEFT JOIN b ON b.monitor_code = r.monitor_code AND b.grp = r.grp
LEFT JOIN grid g ON g.monitor_code = r.monitor_code AND g.pos = r.last_pos + 1"""

IQR_FENCES_SQL = "WITH " + HOURLY_CTE + """,
q AS (SELECT monitor_code, count(pm10) AS n, quantile_cont(pm10, 0.25) AS q1,
             quantile_cont(pm10, 0.75) AS q3 FROM readings_hourly GROUP BY ALL)
SELECT monitor_code, n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM q"""

OUTLIER_ROWS_SQL = "WITH " + HOURLY_CTE + """,
q AS (SELECT monitor_code, quantile_cont(pm10, 0.25) AS q1, quantile_cont(pm10, 0.75) AS q3
      FROM readings_hourly GROUP BY ALL),
f AS (SELECT monitor_code, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT h.monitor_code, h.hour, h.pm10, f.lower, f.upper,
       CASE WHEN h.pm10 < f.lower THEN 'low' ELSE 'high' END AS side
FROM readings_hourly h JOIN f USING (monitor_code)
WHERE h.pm10 < f.lower OR h.pm10 > f.upper"""

OUTLIER_REPORT_SQL = "WITH repaired AS (" + CLEAN_READINGS_SQL + """),
stages AS (
  SELECT monitor_code, 'before' AS stage, pm10_raw AS v FROM repaired
  UNION ALL SELECT monitor_code, 'after' AS stage, pm10 AS v FROM repaired),
q AS (SELECT monitor_code, stage, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM stages GROUP BY ALL)
SELECT s.monitor_code, s.stage, count(*) AS rows,
       count(*) FILTER (WHERE s.v < q.q1 - 1.5 * (q.q3 - q.q1) OR s.v > q.q3 + 1.5 * (q.q3 - q.q1))
         AS outliers,
       100.0 * count(*) FILTER (WHERE s.v < q.q1 - 1.5 * (q.q3 - q.q1)
                                  OR s.v > q.q3 + 1.5 * (q.q3 - q.q1)) / count(*) AS percent
FROM stages s JOIN q USING (monitor_code, stage)
GROUP BY ALL"""

BOXPLOT_STATS_SQL = "WITH " + HOURLY_CTE + """,
v AS (SELECT monitor_code, pm10 FROM readings_hourly WHERE pm10 IS NOT NULL),
q AS (SELECT monitor_code, quantile_cont(pm10, 0.25) AS q1, quantile_cont(pm10, 0.5) AS median,
             quantile_cont(pm10, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT v.monitor_code, q.q1, q.median, q.q3,
       min(v.pm10) FILTER (WHERE v.pm10 >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.pm10) FILTER (WHERE v.pm10 <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.pm10 < q.q1 - 1.5 * (q.q3 - q.q1)
                          OR v.pm10 > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM v JOIN q USING (monitor_code)
GROUP BY ALL"""

CALENDAR_FEATURES_SQL = "WITH " + CURRENT_READINGS_CTE + """
SELECT monitor_code, observed_at, CAST(year(observed_at) AS INTEGER) AS year,
       CAST(month(observed_at) AS INTEGER) AS month, CAST(day(observed_at) AS INTEGER) AS day,
       CAST(hour(observed_at) AS INTEGER) AS hour,
       CAST(dayofyear(observed_at) AS INTEGER) AS dayofyear,
       CAST(week(observed_at) AS INTEGER) AS week,
       CAST(isodow(observed_at) - 1 AS INTEGER) AS dayofweek
FROM current_readings"""

SEASON_FLAGS_SQL = "WITH " + CURRENT_READINGS_CTE + """
SELECT monitor_code, observed_at,
       CAST(month(observed_at) IN (11, 12, 1, 2) AS INTEGER) AS month_dummy,
       CAST(month(observed_at) IN (11, 12, 1, 2) AND hour(observed_at) IN (6, 7, 8, 20, 21, 22)
            AS INTEGER) AS hour_dummy,
       CAST(hour(observed_at) BETWEEN 10 AND 18 AS INTEGER) AS day_dummy
FROM current_readings"""

HEAD_ROWS_SQL = "WITH " + CURRENT_READINGS_CTE + """
SELECT monitor_code, observed_at, pm10, pm25 FROM current_readings
ORDER BY observed_at, monitor_code LIMIT 5"""

LATE_READINGS_SQL = "WITH " + CURRENT_READINGS_CTE + """,
l AS (SELECT *, date_diff('second', observed_at, loaded_at) AS late FROM current_readings)
SELECT monitor_code, count(*) AS readings, count(*) FILTER (WHERE late > 3600) AS late_1h,
       count(*) FILTER (WHERE late > 86400) AS late_1d,
       count(*) FILTER (WHERE late > 604800) AS late_7d,
       CAST(max(late) AS BIGINT) AS max_lateness_s,
       count(*) FILTER (WHERE versions > 1) AS corrected
FROM l GROUP BY ALL"""

TABLE_PROFILE_SQL = """
SELECT count(*) AS rows, 7 AS columns, count(DISTINCT monitor_code) AS monitors,
       min(observed_at) AS first_ts, max(observed_at) AS last_ts,
       count(*) FILTER (WHERE observed_at IS NULL) AS null_ts
FROM pm_readings"""

DESCRIBE_NUMERIC_SQL = """
WITH v AS (
  SELECT 'pm10' AS "column", CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS x FROM pm_readings
  UNION ALL
  SELECT 'pm25', CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END FROM pm_readings)
SELECT "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY "column"
"""

DUPLICATE_COUNTS_SQL = """
SELECT 'row' AS key, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pm_readings)) AS duplicates
FROM pm_readings
UNION ALL
SELECT 'monitor_time', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT monitor_code, observed_at FROM pm_readings))
FROM pm_readings"""

STATION_LOOKUP_SQL = """
WITH c AS (SELECT monitor_code, count(*) AS readings FROM pm_readings GROUP BY ALL)
SELECT c.monitor_code,
       nullif(lower(regexp_replace(m.short_name, '^\\s+|\\s+$', '', 'g')), '') AS alias,
       m.latitude, m.longitude, c.readings
FROM c LEFT JOIN monitors m USING (monitor_code)"""

EXCEEDANCE_REPORT_SQL = f"""
WITH hourly AS ({HOURLY_READINGS_SQL}),
days AS (
  SELECT monitor_code, CAST(hour AS DATE) AS day, avg(pm10) AS mean, count(*) AS hours
  FROM hourly WHERE pm10 IS NOT NULL GROUP BY ALL
)
SELECT monitor_code, year(day) AS year, count(*) AS days, sum(hours) AS hours,
       count(*) FILTER (WHERE mean > 50.000001) AS exceedance_days, avg(mean) AS annual_mean,
       max(mean) AS max_daily_mean, count(*) FILTER (WHERE mean > 50.000001) > 35 AS over_allowance
FROM days GROUP BY monitor_code, year(day)
"""

CLOSED_HOURS_SQL = """
WITH delivered AS (
  SELECT *, date_trunc('hour', observed_at) AS hour FROM pm_readings WHERE observed_at IS NOT NULL
),
loads AS (SELECT hour, min(loaded_at) AS first_load FROM delivered GROUP BY hour),
closings AS (
  SELECT hour, min(first_load) OVER (
    ORDER BY hour RANGE BETWEEN INTERVAL 7 HOUR FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
  FROM loads
),
latest AS (
  SELECT monitor_code, hour, CASE WHEN NOT isnan(pm10) THEN pm10 END AS pm10,
         row_number() OVER (PARTITION BY monitor_code, observed_at ORDER BY loaded_at DESC, delivery_seq DESC) AS place
  FROM delivered JOIN closings USING (hour) WHERE loaded_at <= closed_at
)
SELECT monitor_code, hour, avg(pm10) AS pm10, count(*) AS n_readings, count(pm10) AS n_values
FROM latest WHERE place = 1 GROUP BY monitor_code, hour
"""

READINGS_HISTORY_SQL = """
WITH versions AS (
  SELECT DISTINCT monitor_code, observed_at, delivery_seq, loaded_at,
         CASE WHEN NOT isnan(pm10) THEN pm10 END AS pm10, CASE WHEN NOT isnan(pm25) THEN pm25 END AS pm25
  FROM pm_readings WHERE observed_at IS NOT NULL
)
SELECT monitor_code, observed_at, CAST(row_number() OVER reading AS INTEGER) AS version, pm10, pm25, delivery_seq,
       loaded_at AS valid_from, lead(loaded_at) OVER reading AS valid_to
FROM versions WINDOW reading AS (PARTITION BY monitor_code, observed_at ORDER BY loaded_at, delivery_seq)
"""
