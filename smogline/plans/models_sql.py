"""Reference SQL (DuckDB dialect) for the model jobs in :mod:`smogline.plans.models`.

Every statement starts from the model frame statement, so each one states a
job end to end over the raw tables.
"""

from .features_sql import MODEL_FRAME_CTE

N_FEATURES = 18

# Per monitor, rows in time order: pos is 0-based, the first floor(0.8 n) train.
ORDERED_SPLIT_CTE = MODEL_FRAME_CTE + """,
sp AS (
  SELECT *, row_number() OVER (PARTITION BY monitor_code ORDER BY hour) - 1 AS pos,
         count(*) OVER (PARTITION BY monitor_code) AS n_rows
  FROM mf),
osplit AS (
  SELECT monitor_code, hour, features, label, pos, n_rows,
         CASE WHEN pos < floor(0.8 * n_rows) THEN 'train' ELSE 'test' END AS split
  FROM sp)"""

ORDERED_SPLIT_SQL = "WITH " + ORDERED_SPLIT_CTE + \
    "\nSELECT monitor_code, hour, CAST(pos AS BIGINT) AS pos, split FROM osplit"


def _long(src: str, extra: str = "") -> str:
    """One row per (row, feature position i) of ``src``."""
    return (f"SELECT monitor_code, hour, label{extra}, unnest(features) AS x, "
            f"unnest(range(1, {N_FEATURES + 1})) AS i FROM {src}")


def _scaled(long_src: str, stats: str, offset: str, scale: str, extra: str = "") -> str:
    """Rebuild the feature arrays of ``long_src`` scaled by the statistics per position."""
    return (f"SELECT monitor_code, hour, label{extra}, list(CASE WHEN {scale} = 0 THEN 0.0 "
            f"ELSE (x - {offset}) / {scale} END ORDER BY i) AS features "
            f"FROM ({long_src}) JOIN {stats} USING (i) GROUP BY ALL")


STANDARD_SCALE_SQL = "WITH " + MODEL_FRAME_CTE + f""",
lng AS ({_long("mf")}),
st AS (SELECT i, avg(x) AS m, stddev_pop(x) AS s FROM lng GROUP BY i),
lst AS (SELECT avg(label) AS m, stddev_pop(label) AS s FROM mf),
sc AS ({_scaled("SELECT * FROM lng", "st", "m", "s")})
SELECT monitor_code, hour, features,
       CASE WHEN lst.s = 0 THEN 0.0 ELSE (label - lst.m) / lst.s END AS label
FROM sc, lst"""

MINMAX_SCALE_SQL = "WITH " + MODEL_FRAME_CTE + f""",
lng AS ({_long("mf")}),
st AS (SELECT i, min(x) AS lo, max(x) - min(x) AS w FROM lng GROUP BY i),
lst AS (SELECT min(label) AS lo, max(label) - min(label) AS w FROM mf),
sc AS ({_scaled("SELECT * FROM lng", "st", "lo", "w")})
SELECT monitor_code, hour, features,
       CASE WHEN lst.w = 0 THEN 0.0 ELSE (label - lst.lo) / lst.w END AS label
FROM sc, lst"""

MODEL_STORE_SQL = "WITH " + MODEL_FRAME_CTE + f""",
lng AS ({_long("mf")})
SELECT 'feature_' || CAST(i - 1 AS VARCHAR) AS "column", avg(x) AS mean,
       stddev_pop(x) AS deviation FROM lng GROUP BY i
UNION ALL
SELECT 'label', avg(label), stddev_pop(label) FROM mf"""

SEQUENCE_WINDOWS_SQL = "WITH " + MODEL_FRAME_CTE + """,
w AS (
  SELECT monitor_code, hour, label,
         row_number() OVER (PARTITION BY monitor_code ORDER BY hour) - 1 AS pos,
         list(features) OVER (PARTITION BY monitor_code ORDER BY hour
                              ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS steps
  FROM mf)
SELECT monitor_code, hour, steps, label FROM w WHERE pos >= 10"""

SEQUENCE_WINDOWS_GLOBAL_SQL = "WITH " + MODEL_FRAME_CTE + """,
g AS (SELECT *, row_number() OVER (ORDER BY monitor_code, hour) - 1 AS gpos,
             count(*) OVER () AS n_all FROM mf),
p AS (SELECT *, CASE WHEN gpos < floor(0.8 * n_all) THEN 'train' ELSE 'test' END AS split FROM g),
w AS (
  SELECT split, monitor_code, hour, label,
         row_number() OVER (PARTITION BY split ORDER BY gpos) - 1 AS ppos,
         list(features) OVER (PARTITION BY split ORDER BY gpos
                              ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS steps
  FROM p)
SELECT split, monitor_code, hour, steps, label FROM w WHERE ppos >= 10"""


def _knn_cte(pool: str, queries: str, k: int) -> str:
    """Top ``k`` of each query row among the pool rows, features standardized with
    statistics of the pool; ties by (monitor_code, hour)."""
    return f"""
pool_long AS ({_long(pool)}),
st AS (SELECT i, avg(x) AS m, stddev_pop(x) AS s FROM pool_long GROUP BY i),
pool_sc AS ({_scaled("SELECT * FROM pool_long", "st", "m", "s")}),
q_sc AS ({_scaled(_long(queries), "st", "m", "s")}),
qt AS (
  SELECT q.monitor_code AS qm, q.hour AS qh, q.label AS ql, t.monitor_code AS tm,
         t.hour AS th, t.label AS tl, list_distance(q.features, t.features) AS d
  FROM q_sc q JOIN pool_sc t ON TRUE),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY qm, qh ORDER BY d, tm, th) AS rk
  FROM qt QUALIFY rk <= {k})"""


def _weighted(group: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE d = 0) > 0 "
            f"THEN avg(tl) FILTER (WHERE d = 0) "
            f"ELSE sum(tl / d) FILTER (WHERE d > 0) / sum(1.0 / d) FILTER (WHERE d > 0) END")


KNN_ROWS_CTE = ORDERED_SPLIT_CTE + """,
tr AS (SELECT * FROM osplit WHERE split = 'train'),
te AS (SELECT * FROM osplit WHERE split = 'test'),""" + _knn_cte("tr", "te", 5) + f""",
knn AS (
  SELECT qm AS monitor_code, qh AS hour, ql AS label, {_weighted("qm, qh")} AS prediction,
         min(d) AS nearest_d
  FROM ranked GROUP BY qm, qh, ql)"""

KNN_REGRESS_SQL = "WITH " + KNN_ROWS_CTE + "\nSELECT * FROM knn"

KNN_SWEEP_CTE = ORDERED_SPLIT_CTE + """,
trs AS (SELECT *, floor(0.8 * floor(0.8 * n_rows)) AS inner_cut FROM osplit WHERE split = 'train'),
pool AS (SELECT * FROM trs WHERE pos < inner_cut),
val AS (SELECT * FROM trs WHERE pos >= inner_cut),""" + _knn_cte("pool", "val", 20) + """,
run AS (
  SELECT qm, qh, ql, rk AS k,
         sum(CASE WHEN d = 0 THEN 1 ELSE 0 END) OVER w AS z,
         sum(CASE WHEN d = 0 THEN tl ELSE 0 END) OVER w AS zs,
         sum(CASE WHEN d > 0 THEN tl / d ELSE 0 END) OVER w AS num,
         sum(CASE WHEN d > 0 THEN 1.0 / d ELSE 0 END) OVER w AS den
  FROM ranked
  WINDOW w AS (PARTITION BY qm, qh ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pred AS (SELECT qm, qh, ql, k, CASE WHEN z > 0 THEN zs / z ELSE num / den END AS p FROM run),
ml AS (SELECT avg(label) AS m FROM val),
per_k AS (
  SELECT CAST(k AS INTEGER) AS k, avg((ql - p) * (ql - p)) AS mse,
         sum((ql - p) * (ql - p)) AS sse, sum((ql - ml.m) * (ql - ml.m)) AS sst
  FROM pred, ml GROUP BY k),
sweep AS (
  SELECT k, mse, CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2,
         k = (SELECT arg_min(k, (mse, k)) FROM per_k) AS best
  FROM per_k)"""

KNN_SWEEP_SQL = "WITH " + KNN_SWEEP_CTE + "\nSELECT * FROM sweep"

BEST_BY_METRIC_SQL = "WITH " + KNN_SWEEP_CTE + """
SELECT k, mse FROM sweep WHERE mse IS NOT NULL ORDER BY mse, k LIMIT 1"""

REGRESSION_METRICS_SQL = "WITH " + KNN_ROWS_CTE + """,
means AS (SELECT monitor_code, avg(label) AS prediction FROM osplit WHERE split = 'train'
          GROUP BY monitor_code),
scored AS (
  SELECT 'knn' AS model, label, prediction FROM knn
  UNION ALL
  SELECT 'mean', t.label, m.prediction FROM osplit t LEFT JOIN means m USING (monitor_code)
  WHERE t.split = 'test'),
ok AS (SELECT * FROM scored WHERE label IS NOT NULL AND prediction IS NOT NULL),
mm AS (SELECT model, avg(label) AS ml FROM ok GROUP BY model)
SELECT model, count(*) AS n, avg(abs(label - prediction)) AS mae,
       avg((label - prediction) * (label - prediction)) AS mse,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       CASE WHEN sum((label - ml) * (label - ml)) > 0
            THEN 1 - sum((label - prediction) * (label - prediction))
                     / sum((label - ml) * (label - ml)) END AS r2
FROM ok JOIN mm USING (model) GROUP BY model"""

ACTUAL_VS_PREDICTED_SQL = "WITH " + KNN_ROWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY hour, monitor_code) - 1 AS INTEGER) AS idx,
       monitor_code, hour, label, prediction
FROM knn ORDER BY hour, monitor_code LIMIT 100"""
