"""Checking a job's result against a plain-SQL statement of it.

Used by the test suite: the SQL runs in DuckDB over the same Parquet tables,
and both results are compared as multisets of normalised rows.  Only small
test inputs pass through here.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    try:
        import numpy as np
        if isinstance(v, np.ndarray):
            v = v.tolist()
        elif isinstance(v, np.generic):
            v = v.item()
    except ImportError:
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duckdb_connection(base: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{base}/{f}')")
    return con


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, dict) and set(v.keys()) == {"key", "value"}:
                v = dict(zip(v["key"], v["value"]))
            vals.append(_norm(v))
        out.append(tuple(vals))
    return cols, out


def diff_results(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]],
                 limit: int = 5) -> str | None:
    """None when equal as multisets (same column names in order), else a description."""
    lc, lr = left
    rc, rr = right
    if [c.lower() for c in lc] != [c.lower() for c in rc]:
        return f"columns differ: {lc} vs {rc}"
    a, b = Counter(lr), Counter(rr)
    if a == b:
        return None
    only_l = list((a - b).elements())[:limit]
    only_r = list((b - a).elements())[:limit]
    return (f"rows differ: {len(lr)} vs {len(rr)}; only in job: {only_l}; "
            f"only in SQL: {only_r}")
