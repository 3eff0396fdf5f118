"""Reference SQL (DuckDB dialect) for the weather jobs in :mod:`smogline.plans.weather`."""

from ..sources.weather import NUMERIC_COLUMNS, REPORT_COLUMNS

_LOWER = ", ".join(f"{c} AS {c.lower()}" for c in REPORT_COLUMNS if c not in ("STATION", "DATE"))

ACCEPTED_CTE = f"""
accepted AS (
  SELECT STATION AS station, try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS ts, DATE AS date, {_LOWER}
  FROM weather_reports
  WHERE regexp_full_match(DATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
)"""

WEATHER_LOAD_SQL = "WITH " + ACCEPTED_CTE + "\nSELECT * FROM accepted"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in NUMERIC_COLUMNS else f"({c} IS NULL)"


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {i} AS position, count(*) FILTER (WHERE {_missing(c)}) AS nulls "
    f"FROM weather_reports" for i, c in enumerate(REPORT_COLUMNS))

DROP_INCOMPLETE_COLUMNS_SQL = f"""
SELECT "column", position, nulls, nulls = 0 AS kept FROM ({NULL_COUNTS_SQL})"""

LABEL_ENCODE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", v AS value,
       CAST(dense_rank() OVER (ORDER BY v) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT coalesce({c}, 'nan') AS v FROM weather_reports)"""
    for c in ("STATION", "REPORT_TYPE"))

NULL_SENTINELS_SQL = "SELECT " + ", ".join(
    c if c in NUMERIC_COLUMNS or c in ("STATION", "DATE")
    else f"CASE WHEN contains({c}, '99') THEN NULL ELSE {c} END AS {c}"
    for c in REPORT_COLUMNS) + " FROM weather_reports"


def _part(c: str, i: int) -> str:
    return f"regexp_replace(string_split({c}, ',')[{i + 1}], '^\\s+|\\s+$', '', 'g')"


def _n(c: str, i: int) -> str:
    p = _part(c, i)
    return (f"(CASE WHEN regexp_full_match({p}, '[+-]?[0-9]+') "
            f"AND NOT regexp_full_match({p}, '[+-]?9{{2,}}') THEN TRY_CAST({p} AS INTEGER) END)")


def _digits(c: str) -> str:
    p = _part(c, 0)
    return (f"(CASE WHEN regexp_full_match({p}, '[0-9]+') "
            f"AND NOT regexp_full_match({p}, '[+-]?9{{2,}}') THEN TRY_CAST({p} AS INTEGER) END)")


_WIND_OK = f"(len(string_split(wnd, ',')) >= 4 AND {_n('wnd', 0)} IS NOT NULL AND {_n('wnd', 3)} IS NOT NULL)"
_VIS = ("list_filter(list_transform(string_split(vis, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),"
        " lambda x: regexp_full_match(x, '[0-9]+'))[1]")

DECODED_SELECT = f"""
  CASE WHEN {_WIND_OK} THEN {_n('wnd', 0)} END AS wind_dir,
  CASE WHEN {_WIND_OK} THEN {_n('wnd', 3)} END AS wind_speed,
  {_n('tmp', 0)} / 10.0 AS temperature,
  {_n('slp', 0)} / 10.0 AS sea_level_pressure,
  {_n('dew', 0)} / 10.0 AS dew_point,
  {_digits('ga1')} AS cloud_amount,
  {_digits('cig')} AS ceiling,
  CASE WHEN NOT regexp_full_match({_VIS}, '[+-]?9{{2,}}') THEN TRY_CAST({_VIS} AS DOUBLE) END
    AS visibility"""

DECODE_WEATHER_SQL = "WITH " + ACCEPTED_CTE + f"""
SELECT station, ts, report_type, {DECODED_SELECT}
FROM accepted"""

GRID_CTE = ACCEPTED_CTE + """,
bounds AS (SELECT station, min(ts) AS lo, max(ts) AS hi FROM accepted GROUP BY ALL),
grid_ts AS (SELECT b.station, g.ts FROM bounds b,
            LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS ts) g),
grid AS (
  SELECT g.station, g.ts, a.report_type, a.wnd, a.cig, a.vis, a.tmp, a.dew, a.slp, a.ga1,
         a.station IS NOT NULL AS hit
  FROM grid_ts g LEFT JOIN accepted a ON a.station = g.station AND a.ts = g.ts)"""

WEATHER_HOUR_GRID_SQL = "WITH " + GRID_CTE + """
SELECT station, ts, report_type, wnd, cig, vis, tmp, dew, slp, ga1 FROM grid"""

WEATHER_STATION_COVERAGE_SQL = "WITH " + GRID_CTE + """
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS grid_hours,
       count(DISTINCT ts) FILTER (WHERE hit) AS matched_hours,
       count(*) - count(DISTINCT ts) AS extra_rows,
       100.0 * (count(DISTINCT ts) - count(DISTINCT ts) FILTER (WHERE hit)) / count(DISTINCT ts)
         AS missing_pct
FROM grid GROUP BY ALL"""

WEATHER_REPORT_DEDUPE_SQL = f"""
SELECT STATION, DATE, REPORT_TYPE, WND, TMP, SLP, REM, copies FROM (
  SELECT {", ".join(REPORT_COLUMNS)}, count(*) AS copies FROM weather_reports GROUP BY ALL)"""

_GROUPS = ["ga1", "ma1", "aa1", "oc1", "mw1", "ka1"]


def _mode_cte(c: str) -> str:
    return f"""m_{c} AS (
  SELECT station, w, h, {c} AS m FROM (
    SELECT station, w, h, {c},
           row_number() OVER (PARTITION BY station, w, h ORDER BY count(*) DESC, {c}) AS rn
    FROM acc WHERE {c} IS NOT NULL GROUP BY station, w, h, {c}) WHERE rn = 1)"""


IMPUTE_GROUP_MODE_SQL = "WITH " + ACCEPTED_CTE + """,
acc AS (SELECT *, week(ts) AS w, hour(ts) AS h FROM accepted),
""" + ",\n".join(_mode_cte(c) for c in _GROUPS) + """
SELECT a.station, a.ts, """ + ", ".join(f"coalesce(a.{c}, m_{c}.m) AS {c}" for c in _GROUPS) + """
FROM acc a """ + " ".join(
    f"LEFT JOIN m_{c} ON m_{c}.station = a.station AND m_{c}.w = a.w AND m_{c}.h = a.h"
    for c in _GROUPS)

SELECT_NUMERIC_SQL = f"SELECT source, latitude, longitude, elevation FROM ({WEATHER_LOAD_SQL})"
