from __future__ import annotations

from decimal import Decimal

from small_tables import frames
from tidemark.operators.attach import attach_rows
from tidemark.operators.netting import distinct_entries, net_changes, read_changes, version_range


def as_map(df):
    return {r["id"]: (r["SYS_CHANGE_VERSION"], r["SYS_CHANGE_OPERATION"]) for r in df.collect()}


def test_net_since_zero(spark):
    log, _ = frames(spark)
    got = as_map(net_changes(log, ["id"], since=0))
    assert got == {1: (2, "I"), 2: (7, "I"), 3: (5, "I"), 4: (5, "D"), 5: (3, "I"), 6: (5, "U")}


def test_last_since_zero(spark):
    log, _ = frames(spark)
    got = as_map(net_changes(log, ["id"], since=0, operation="last"))
    assert got == {1: (2, "U"), 2: (7, "I"), 3: (5, "U"), 4: (5, "D"), 5: (3, "I"), 6: (5, "U")}


def test_net_since_three(spark):
    log, _ = frames(spark)
    assert as_map(net_changes(log, ["id"], since=3)) == {2: (7, "U"), 3: (5, "U"), 4: (5, "D"), 6: (5, "U")}


def test_net_first_bound_second(spark):
    log, _ = frames(spark)
    # Key 3 changed again at 5, after the range, so it is absent rather than reported at 1.
    assert as_map(net_changes(log, ["id"], since=0, end=3)) == {1: (2, "I"), 5: (3, "I")}


def test_exact_repeats_count_once(spark):
    log, _ = frames(spark)
    doubled = log.unionByName(log)
    assert as_map(net_changes(doubled, ["id"], since=0)) == as_map(net_changes(log, ["id"], since=0))
    assert distinct_entries(doubled, ["id"]).count() == log.count()


def test_change_rows_keep_live_null_rows_and_tombstones(spark):
    log, table = frames(spark)
    rows = {r["id"]: r for r in read_changes(log, table, ["id"], start=0).collect()}
    assert rows[4]["SYS_CHANGE_OPERATION"] == "D" and rows[4]["owner"] is None and rows[4]["balance"] is None
    assert rows[5]["SYS_CHANGE_OPERATION"] == "I" and rows[5]["owner"] is None
    assert rows[1]["balance"] == Decimal("15.00")
    assert 7 not in rows


def test_change_row_column_order(spark):
    log, table = frames(spark)
    out = read_changes(log, table, ["id"], start=0)
    assert out.columns == ["SYS_CHANGE_VERSION", "SYS_CHANGE_OPERATION", "id", "owner", "balance"]


def test_version_range_negative_start_is_unbounded(spark):
    log, _ = frames(spark)
    assert version_range(log, -1, 3).count() == 6
    assert version_range(log, 1, 3).count() == 3
    assert version_range(log, None, None).count() == log.count()


def test_attach_needs_every_key_part(spark):
    left = spark.createDataFrame([(1, "U", 1, 1), (1, "U", 1, 2)], "SYS_CHANGE_VERSION BIGINT, SYS_CHANGE_OPERATION STRING, a INT, b INT")
    right = spark.createDataFrame([(1, 1, "x"), (2, 2, "y")], "a INT, b INT, v STRING")
    got = {(r["a"], r["b"]): r["v"] for r in attach_rows(left, right, ["a", "b"]).collect()}
    assert got == {(1, 1): "x", (1, 2): None}


def test_convergence_of_upserts(spark):
    """A copy that upserts on I and U and deletes on D ends equal to the table."""
    log, table = frames(spark)
    from tidemark.operators.replica import merge_changes

    # The copy as of before tracking: only the two untracked-era rows.
    copy = table.where("id in (6, 7)")
    merged = merge_changes(copy, read_changes(log, table, ["id"], start=0), ["id"])
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, table.collect()))
