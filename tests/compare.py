"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.tz_convert("UTC").isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rtol, atol):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return _rows([r.asDict(recursive=True) for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return _rows(recs, columns)


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-6, key=None):
    """Compare two lists of normalised row tuples as multisets."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    sort = (lambda r: _sort_key([r[i] for i in key])) if key else _sort_key
    a = sorted(actual, key=sort)
    b = sorted(expected, key=sort)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rtol, atol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def assert_matches_sql(df, con, sql, rtol=1e-9, atol=1e-6, key=None):
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(con, sql, cols), rtol, atol, key)
