"""Comparing job results with the library's reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

AS_OF = "2025-07-03 20:00:00"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def ts_sql(as_of: str = AS_OF) -> str:
    return f"TIMESTAMPTZ '{as_of}+00'"


def run_sql(data_dir: str, sql: str, as_of: str = AS_OF) -> pd.DataFrame:
    con = duck(data_dir)
    return con.execute(sql.replace("AS_OF", ts_sql(as_of))).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                        tol: float = 1e-9):
    """Same columns, same rows (matched on ``key``), values equal up to ``tol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = {tuple(_norm(r[k]) for k in key): r for r in actual.to_dict("records")}
    e = {tuple(_norm(r[k]) for k in key): r for r in expected.to_dict("records")}
    assert len(a) == len(actual), "duplicate keys in actual"
    assert set(a) == set(e), (sorted(set(a) - set(e), key=str)[:5],
                              sorted(set(e) - set(a), key=str)[:5])
    bad = []
    for k, ra in a.items():
        re_ = e[k]
        for c in actual.columns:
            x, y = _norm(ra[c]), _norm(re_[c])
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) \
                    and not isinstance(x, bool) and not isinstance(y, bool):
                ok = abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y)))
            elif hasattr(x, "__float__") and hasattr(y, "__float__") and not isinstance(x, str):
                ok = abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y)))
            else:
                ok = x == y
            if not ok:
                bad.append((k, c, x, y))
    assert not bad, bad[:10]


def spark_pdf(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
