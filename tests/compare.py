"""Compare a Spark result with DuckDB SQL over the same landed tables."""

import math
import os

import duckdb

TABLES = ["payments", "bank_accounts", "price_bars", "balance_transfers", "watch_banks", "watch_accounts", "processed_loads"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_eng_string"):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False):
    cols, expected = duck(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert all(same_value(x, y) for x, y in zip(a, e)), (a, e)
