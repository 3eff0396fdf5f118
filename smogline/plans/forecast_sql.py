"""Reference SQL (DuckDB dialect) for the forecast jobs in :mod:`smogline.plans.forecast`."""

from ..sources.requests import RECORD_FIELDS, RECORD_TIME, START_TIME

_FIELDS = ", ".join(f"r.{f} AS {f}" for f in RECORD_FIELDS)

FLAT_CTE = f"""
st AS (
  SELECT request_id, case_pos, generate_subscripts(stations, 1) - 1 AS station_pos,
         unnest(stations) AS s
  FROM forecast_requests),
rec AS (
  SELECT request_id, case_pos, station_pos, s.station_code AS station_code,
         generate_subscripts(s.history, 1) - 1 AS history_pos, unnest(s.history) AS r
  FROM st),
flat AS (
  SELECT request_id, case_pos, CAST(station_pos AS INTEGER) AS station_pos,
         CAST(history_pos AS INTEGER) AS history_pos, station_code, r.timestamp AS timestamp,
         {_FIELDS}
  FROM rec)"""

FLATTEN_HISTORY_SQL = "WITH " + FLAT_CTE + "\nSELECT * FROM flat"

LATEST_CTE = FLAT_CTE + """,
latest AS (
  SELECT * EXCLUDE (rn, station_code) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, case_pos
              ORDER BY timestamp DESC NULLS LAST, station_pos DESC, history_pos DESC) AS rn
    FROM flat) WHERE rn = 1)"""

LATEST_OBSERVATION_SQL = "WITH " + LATEST_CTE + "\nSELECT * FROM latest"

OBSERVATION_DEFAULTS_SQL = "WITH " + LATEST_CTE + """
SELECT request_id, case_pos, coalesce(wind_dir, 0.0) AS wind_dir,
       coalesce(wind_speed, 0.0) AS wind_speed, coalesce(temperature, 0.0) AS temperature,
       coalesce(sea_level_pressure, 0.0) AS sea_level_pressure,
       coalesce(cloud_amount, 0.0) AS cloud_amount, coalesce(latitude, 0.0) AS latitude,
       coalesce(longitude, 0.0) AS longitude
FROM latest"""


def _wall_clock(text: str, pattern: str) -> str:
    date = f"regexp_extract({text}, '{pattern}', 1)"
    time = f"regexp_extract({text}, '{pattern}', 2)"
    stamp = f"CASE WHEN {time} = '' THEN {date} ELSE {date} || ' ' || {time} END"
    return (f"(CASE WHEN regexp_matches({text}, '{pattern}') AND "
            f"(({time}) = '' OR CAST(substr({time}, 1, 2) AS INTEGER) < 24) "
            f"THEN TRY_CAST({stamp} AS TIMESTAMP) END)")


_START = "target.prediction_start_time"
_PARSED = _wall_clock(_START, START_TIME)
_HAS_HISTORY = ("len(list_filter(coalesce(stations, []), "
                "lambda s: coalesce(len(s.history), 0) > 0)) > 0")

VALIDATED_CTE = f"""
validated AS (
  SELECT request_id, case_pos, case_id,
         CASE WHEN target IS NOT NULL AND {_START} IS NOT NULL THEN {_PARSED} END AS start_ts,
         CASE WHEN target IS NULL OR {_START} IS NULL THEN 'missing_target'
              WHEN {_PARSED} IS NULL THEN 'invalid_start_time'
              WHEN target.latitude IS NULL OR target.longitude IS NULL THEN 'missing_coordinates'
              WHEN NOT ({_HAS_HISTORY}) THEN 'empty_history' END AS error
  FROM forecast_requests)"""

VALIDATE_CASES_SQL = "WITH " + VALIDATED_CTE + "\nSELECT * FROM validated"

_TS = _wall_clock("timestamp", RECORD_TIME)
PARSE_TIMESTAMPS_SQL = "WITH " + FLAT_CTE + f"""
SELECT request_id, case_pos, station_pos, history_pos, timestamp, {_TS} AS ts,
       {_TS} IS NOT NULL AS ok
FROM flat"""

CASE_COUNTS_SQL = """
SELECT request_id, case_pos, CAST(NULL AS INTEGER) AS station_pos,
       CAST(NULL AS VARCHAR) AS station_code, 0 AS n_stations, 0 AS n_history
FROM forecast_requests WHERE coalesce(len(stations), 0) = 0
UNION ALL
SELECT request_id, case_pos, CAST(station_pos AS INTEGER), s.station_code,
       CAST(n AS INTEGER), CAST(coalesce(len(s.history), 0) AS INTEGER)
FROM (SELECT request_id, case_pos, len(stations) AS n,
             generate_subscripts(stations, 1) - 1 AS station_pos, unnest(stations) AS s
      FROM forecast_requests)"""

HORIZON_CTE = VALIDATED_CTE + """,
horizon AS (
  SELECT request_id, case_pos, case_id, CAST(h AS INTEGER) AS h,
         start_ts + h * INTERVAL 1 HOUR AS ts
  FROM validated, range(0, 24) t(h)
  WHERE error IS NULL)"""

FORECAST_HORIZON_SQL = "WITH " + HORIZON_CTE + "\nSELECT * FROM horizon"

FORMAT_FORECAST_SQL = "WITH " + HORIZON_CTE + """
SELECT request_id, case_pos, h, strftime(ts, '%Y-%m-%dT%H:%MZ') AS timestamp FROM horizon"""


def _n(c: str, i: int) -> str:
    p = f"regexp_replace(string_split({c}, ',')[{i + 1}], '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({p}, '[+-]?[0-9]+') "
            f"AND NOT regexp_full_match({p}, '[+-]?9{{2,}}') THEN TRY_CAST({p} AS INTEGER) END)")


_WIND_OK = f"(len(string_split(wnd, ',')) >= 4 AND {_n('wnd', 0)} IS NOT NULL AND {_n('wnd', 3)} IS NOT NULL)"

FORECAST_FEATURES_SQL = "WITH " + LATEST_CTE + "," + HORIZON_CTE + f""",
wx AS (
  SELECT request_id, case_pos, w.date AS date, w.tmp AS tmp, w.wnd AS wnd, pos FROM (
    SELECT request_id, case_pos, generate_subscripts(weather, 1) AS pos, unnest(weather) AS w
    FROM forecast_requests)),
wlatest AS (
  SELECT request_id, case_pos,
         CASE WHEN {_WIND_OK} THEN CAST({_n('wnd', 0)} AS DOUBLE) END AS w_wind_dir,
         CASE WHEN {_WIND_OK} THEN CAST({_n('wnd', 3)} AS DOUBLE) END AS w_wind_speed,
         {_n('tmp', 0)} / 10.0 AS w_temperature
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id, case_pos
                  ORDER BY date DESC NULLS LAST, pos DESC) AS rn FROM wx) WHERE rn = 1),
per_case AS (
  SELECT l.request_id, l.case_pos,
         coalesce(l.latitude, f.target.latitude, 0.0) AS latitude,
         coalesce(l.longitude, f.target.longitude, 0.0) AS longitude,
         coalesce(l.wind_dir, w.w_wind_dir, 0.0) AS wind_dir,
         coalesce(l.wind_speed, w.w_wind_speed, 0.0) AS wind_speed,
         coalesce(l.temperature, w.w_temperature, 0.0) AS temperature,
         coalesce(l.sea_level_pressure, 0.0) AS sea_level_pressure,
         coalesce(l.cloud_amount, 0.0) AS cloud_amount
  FROM latest l
  JOIN forecast_requests f USING (request_id, case_pos)
  LEFT JOIN wlatest w USING (request_id, case_pos))
SELECT h.request_id, h.case_pos, h.h,
       CAST(year(h.ts) AS INTEGER) AS year, CAST(dayofyear(h.ts) AS INTEGER) AS dayofyear,
       CAST(hour(h.ts) AS INTEGER) AS hour, CAST(week(h.ts) AS INTEGER) AS week,
       CAST(month(h.ts) AS INTEGER) AS month, CAST(isodow(h.ts) - 1 AS INTEGER) AS dayofweek,
       CAST(day(h.ts) AS INTEGER) AS day,
       CAST(month(h.ts) IN (11, 12, 1, 2) AS INTEGER) AS month_dummy,
       CAST(month(h.ts) IN (11, 12, 1, 2) AND hour(h.ts) IN (6, 7, 8, 20, 21, 22) AS INTEGER)
         AS hour_dummy,
       CAST(hour(h.ts) BETWEEN 10 AND 18 AS INTEGER) AS day_dummy,
       1 AS station_code, p.latitude, p.longitude, p.wind_dir, p.wind_speed, p.temperature,
       p.sea_level_pressure, p.cloud_amount
FROM horizon h JOIN per_case p USING (request_id, case_pos)"""

NEST_FORECASTS_SQL = "WITH " + LATEST_CTE + "," + HORIZON_CTE + """,
preds AS (
  SELECT h.request_id, h.case_pos, h.case_id, h.h, strftime(h.ts, '%Y-%m-%dT%H:%MZ') AS timestamp,
         coalesce(l.pm10, 0.0) AS pm10_pred
  FROM horizon h LEFT JOIN latest l USING (request_id, case_pos)),
nested AS (
  SELECT request_id, case_pos, case_id,
         list({'timestamp': timestamp, 'pm10_pred': pm10_pred} ORDER BY h) AS forecast
  FROM preds GROUP BY ALL)
SELECT request_id, case_pos, case_id,
       row_number() OVER (ORDER BY request_id, case_pos) - 1 AS seq, forecast
FROM nested"""

# Prediction documents read back: one row per case, 0-based position within its request.
FORECAST_JSON_SINK_SQL = """
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY case_pos) - 1 AS INTEGER)
         AS position,
       case_id, forecast
FROM (""" + NEST_FORECASTS_SQL + ") n"
