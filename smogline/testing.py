"""Helpers for checking a Spark result against a SQL statement of it.

``run_duckdb`` registers Parquet tables of a folder as DuckDB views under their
own names and runs a statement; ``assert_same_rows`` compares two results as
multisets of rows, with a relative tolerance on floating-point values.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from collections.abc import Iterable

import numpy as np

from .sources.tables import TABLES


def run_duckdb(sql: str, folder: str, tables: Iterable[str] = TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        if f == 0.0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row: tuple):
    return tuple((v is None, repr(_norm(v, 4)) if not isinstance(v, str) else v) for v in row)


def assert_same_rows(left: tuple[list[str], list], right: tuple[list[str], list],
                     digits: int = 9, ignore_columns: Iterable[str] = ()) -> None:
    """Equal as multisets of rows, matching columns by name; floats compared to
    ``digits`` significant digits, and where rounding lands on a digit boundary,
    pairwise after sorting with a relative tolerance of ``10**-digits``."""
    lnames, lrows = left
    rnames, rrows = right
    skip = set(ignore_columns)
    cols = [c for c in lnames if c not in skip]
    missing = [c for c in cols if c not in rnames]
    if missing:
        raise AssertionError(f"columns missing on the right: {missing}")
    li = [lnames.index(c) for c in cols]
    ri = [rnames.index(c) for c in cols]
    lc = Counter(tuple(_norm(r[i], digits) for i in li) for r in lrows)
    rc = Counter(tuple(_norm(r[i], digits) for i in ri) for r in rrows)
    if lc == rc:
        return
    if len(lrows) == len(rrows):
        full = 17
        ls = sorted((tuple(_norm(r[i], full) for i in li) for r in lrows), key=_sort_key)
        rs = sorted((tuple(_norm(r[i], full) for i in ri) for r in rrows), key=_sort_key)
        if all(_close(a, b, 10.0 ** -digits) for a, b in zip(ls, rs)):
            return
    only_l = list((lc - rc).elements())[:5]
    only_r = list((rc - lc).elements())[:5]
    raise AssertionError(
        f"rows differ ({sum(lc.values())} vs {sum(rc.values())}); columns {cols}\n"
        f"only left: {only_l}\nonly right: {only_r}")
