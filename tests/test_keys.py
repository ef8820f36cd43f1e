from __future__ import annotations

import pytest

from tidemark.operators.keys import column_catalog, validate_keys
from tidemark.operators.settings import check_keys, resolve_keys


def test_check_keys_statuses():
    cols = ["account_id", "Name"]
    got = [(c.position, c.resolved, c.status) for c in check_keys([" Account_ID", "", "nope", "ACCOUNT_ID ", "name"], cols)]
    assert got == [(1, "account_id", "ok"), (2, None, "empty_name"), (3, None, "missing_column"), (4, "account_id", "duplicate"), (5, "Name", "ok")]
    assert [c.status for c in check_keys([], cols)] == ["no_key"]
    assert [c.status for c in check_keys(["a"], None)] == ["missing_table"]


def test_resolve_keys_refuses_bad_declarations():
    assert resolve_keys([" Account_ID"], ["account_id"]) == ["account_id"]
    with pytest.raises(ValueError):
        resolve_keys(["account_id", ""], ["account_id"])


def test_validate_keys_job_matches_rules(spark):
    # Made-up settings rows covering each status.
    tracked = spark.createDataFrame(
        [
            ("accounts", [" Account_ID", "ACCOUNT_ID"], 10, None, True),
            ("ghost", ["id"], None, None, True),
            ("postings", [], None, None, False),
            ("postings2", ["  ", None], None, None, True),
        ],
        "table_name string, key_columns array<string>, max_changes int, min_valid_version bigint, enabled boolean",
    )
    catalog = column_catalog(spark, {"accounts": ["account_id", "name"], "postings": ["journal_id"], "postings2": ["x"]})
    got = sorted(tuple(r) for r in validate_keys(tracked, catalog).collect())
    assert got == [
        ("accounts", 1, " Account_ID", "account_id", "ok"),
        ("accounts", 2, "ACCOUNT_ID", "account_id", "duplicate"),
        ("ghost", 1, "id", None, "missing_table"),
        ("postings", 0, None, None, "no_key"),
        ("postings2", 1, "  ", None, "empty_name"),
        ("postings2", 2, None, None, "empty_name"),
    ]


def test_cursor_store_upserts_across_processes(spark, scratch):
    import datetime as dt

    from tidemark.operators.cursors import CursorStore

    schema = "consumer string, table_name string, last_version bigint, status string, committed_at timestamp"
    t = dt.datetime(2026, 1, 1)
    CursorStore(spark, scratch).commit(spark.createDataFrame([("a", "accounts", 5, "advanced", t), ("b", "accounts", 0, "idle", t)], schema))
    later = CursorStore(spark, scratch).commit(spark.createDataFrame([("a", "accounts", 9, "advanced", t)], schema))
    assert sorted((r["consumer"], r["last_version"]) for r in later.collect()) == [("a", 9), ("b", 0)]
    assert spark.read.parquet(f"{scratch}/history").count() == 3
