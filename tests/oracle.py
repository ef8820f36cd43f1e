"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "account_changes",
    "accounts",
    "posting_changes",
    "postings",
    "account_change_dump",
    "tracked_tables",
    "feed_cursors",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("n", repr(float(v)))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("x", bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("", "")
    return ("s", str(v))


def normalise(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def compare(df, sql: str, tables_dir: str, float_cols: tuple[str, ...] = ()) -> tuple[bool, str]:
    """Run ``sql`` in DuckDB and compare its rows with ``df``'s, ignoring order."""
    con = duck(tables_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = rel.fetchall()
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return False, f"columns differ: sql {names} vs spark {df.columns}"
    got = spark_rows(df)
    a, b = normalise(got), normalise(expected)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    only_spark = sorted(sa - sb)[:3]
    only_sql = sorted(sb - sa)[:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_spark}; only sql: {only_sql}"
