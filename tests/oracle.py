"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list, list]:
    """Column names and rows of a statement, NULLs kept as None."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_) or (
                math.isinf(float(a)) and float(a) == float(b))
        except (TypeError, ValueError):
            return False
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def compare_rows(spark_rows: list, sql_rows: list, columns: list, rel=1e-9, abs_=1e-9) -> list:
    """Return a list of mismatch descriptions (empty when equal as multisets)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(u, v, rel, abs_) for u, v in zip(x, y)):
            problems.append(f"row {i}: spark={x} sql={y}")
            if len(problems) > 8:
                break
    return problems


def assert_matches(df, con, sql: str, rel=1e-9, abs_=1e-9):
    """Assert that a Spark DataFrame equals the DuckDB statement's rows (order ignored)."""
    cols, want = run_sql(con, sql)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = [tuple(r) for r in df.collect()]
    problems = compare_rows(got, want, list(df.columns), rel, abs_)
    assert not problems, "\n".join(problems)
