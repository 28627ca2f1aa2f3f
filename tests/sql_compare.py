"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["invoice_lines", "customer_profiles"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10] and str(a)[10:] in ("", " 00:00:00") \
            and str(b)[10:] in ("", " 00:00:00")
    return a == b


def rows_of(records: list[dict], columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]

    def key(t):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)

    return sorted(out, key=key)


def assert_same(spark_df, con, sql: str, rel: float = 1e-6, ordered: bool = False) -> None:
    columns = spark_df.columns
    got_records = [r.asDict() for r in spark_df.collect()]
    exp_df = con.execute(sql).fetchdf()
    missing = [c for c in columns if c not in exp_df.columns]
    assert not missing, f"SQL result lacks columns {missing}"
    exp_records = exp_df.to_dict("records")
    if ordered:
        got = [tuple(_norm(r[c]) for c in columns) for r in got_records]
        exp = [tuple(_norm(r[c]) for c in columns) for r in exp_records]
    else:
        got, exp = rows_of(got_records, columns), rows_of(exp_records, columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"row {i}: {g} != {e}"
