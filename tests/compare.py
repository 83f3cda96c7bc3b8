"""Comparison helpers: a Spark result against DuckDB over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["funnel", "acquisitions", "payments", "payment_updates", "trials", "ad_spend",
          "activity"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str, as_of: str = "2026-03-05"):
    con = duck(tables_dir)
    cur = con.execute(sql.replace("$as_of", as_of))
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is None else "", x if x is not None else 0)
                 for x in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, as_of: str = "2026-03-05", ordered: bool = False,
                tol: float = 1e-6):
    cols, expected = duck_rows(tables_dir, sql, as_of)
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of(df)
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (g, e)
                if a is not None:
                    assert abs(a - b) <= tol * max(1.0, abs(b)), (g, e)
            else:
                assert a == b, (g, e)
