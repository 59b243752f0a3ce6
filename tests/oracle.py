"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("fn_invocations", "fn_durations", "app_memory", "score_requests")


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime

        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return (4, int(v))
    if isinstance(v, int):
        return (2, float(f"{v:.9g}")) if abs(v) < 2**53 else (5, v)
    return (6, str(v))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_matches_sql(df, sql: str, tables_dir: str):
    columns, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == columns, (df.columns, columns)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = normalized(got), normalized(expected)
    for x, y in zip(a, b):
        assert x == y, (x, y)
