"""States, replacement and upkeep against plain Python over small made-up tables."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import upkeep
from tidemark.sources.tables import read_table


def test_refreshed_tables_equal_tables_built_anew(spark):
    """A log and its tables, made up for the test, at two points in time."""
    r = random.Random(9)
    lines, accounts, line_log, account_log, before = {}, {a: f"n{a}" for a in range(6)}, [], [], None
    joined = lambda: {k: (a, n, accounts.get(a)) for k, (a, n) in lines.items()}
    sums = lambda: {j: (sum(k[0] == j for k in lines), sum(n or 0 for k, (_, n) in lines.items() if k[0] == j)) for j in {k[0] for k in lines}}
    for version in range(1, 161):
        if version == 121:
            before = joined(), sums()
        if r.random() < 0.2:
            a = r.randrange(8)
            op = "U" if a in accounts else "I"
            if op == "U" and r.random() < 0.4:
                op = "D"
                del accounts[a]
            else:
                accounts[a] = f"n{version}"
            account_log.append((version, op, a))
        else:
            key = (r.randrange(9), r.randrange(3))
            op = "D" if key in lines and r.random() < 0.5 else "U" if key in lines else "I"
            if op == "D":
                del lines[key]
            else:
                lines[key] = (r.choice([None, *range(8)]), r.choice([None, 1, 5, 9]))
            line_log += [(version, op, *key)] * r.choice([1, 1, 2])
    entry = "SYS_CHANGE_VERSION long, SYS_CHANGE_OPERATION string"
    log, other_log = spark.createDataFrame(line_log, f"{entry}, j int, l int"), spark.createDataFrame(account_log, f"{entry}, a int")
    table = spark.createDataFrame([(*k, *v) for k, v in lines.items()], "j int, l int, a int, n int")
    other = spark.createDataFrame(list(accounts.items()), "a int, name string")

    now, existed = before[0], set(before[0])
    for row in upkeep.refresh_joined(log, table, ["j", "l"], other_log, other, "a", ["name"], 120).collect():
        now.pop((row.j, row.l), None)
        if row.SYS_CHANGE_OPERATION == "U":
            now[row.j, row.l] = (row.a, row.n, row.name)
    assert now == joined()

    _, now = before
    totals = {"lines": F.count("*"), "total": F.coalesce(F.sum("n"), F.lit(0))}
    for row in upkeep.refresh_totals(log, table, "j", totals, 120).collect():
        now.pop(row.j, None)
        if row.SYS_CHANGE_OPERATION == "U":
            now[row.j] = (row.lines, row.total)
    assert now == sums()

    copy = {(row.j, row.l) for row in upkeep.table_at(log, table, ["j", "l"], 120).collect()}
    assert copy == existed
