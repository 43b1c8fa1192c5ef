"""Comparing a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("posts", "comments", "threads", "lexicon", "modifiers")


def duckdb_result(tables_dir, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.3f}" if isinstance(v, float) else str(v)) for v in row)


def _close(x, y, tol):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y)))
    return x == y


def compare(spark_df, tables_dir, sql, tol=1e-6):
    """Assert equal row multisets; floats within ``tol`` (absolute, or relative for large values)."""
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_result(tables_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_rows = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    d_rows = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_sort_key)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        for col, x, y in zip(s_cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (col, a, b)
                if x is not None:
                    assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (col, a, b)
            else:
                assert _close(x, y, tol), (col, a, b)
