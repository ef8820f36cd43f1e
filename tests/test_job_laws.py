"""Jobs whose result is not fixed by one SQL statement, checked by their laws."""

from __future__ import annotations

import os
import threading

from pyspark.sql import functions as F

from tidemark.columns import VERSION
from tidemark.operators.netting import latest_versions
from tidemark.plans import changes, feeds, health, versions
from tidemark.sources.tables import SCHEMAS, read_table, table_path


def accounts_floor(spark, d):
    tracked = read_table(spark, d, "tracked_tables").where("table_name = 'accounts'").collect()[0]
    return tracked["min_valid_version"]


def test_version_aligned_layout(spark, sf001):
    out = changes.version_aligned(spark, sf001)
    rows = out.select("part", VERSION).collect()
    assert len(rows) == changes.read_changes_since(spark, sf001).count()
    parts = {}
    for r in rows:
        parts.setdefault(r["part"], []).append(r[VERSION])
    owner = {}
    for p, vs in parts.items():
        for v in vs:
            assert owner.setdefault(v, p) == p
    ordered = sorted(parts)
    for a, b in zip(ordered, ordered[1:]):
        assert max(parts[a]) < min(parts[b])
    assert set(parts) <= set(range(16))


def test_approx_changed_keys_within_five_percent(spark, sf001):
    est = versions.approx_changed_keys(spark, sf001).collect()[0]["estimated_keys"]
    log = read_table(spark, sf001, "account_changes")
    exact = log.where(F.col(VERSION) > accounts_floor(spark, sf001)).select("account_id").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_approx_version_boundaries_split_evenly(spark, sf001):
    b = [r[VERSION] for r in versions.approx_version_boundaries(spark, sf001).orderBy("boundary").collect()]
    assert len(b) == 15 and b == sorted(b)
    latest = latest_versions(read_table(spark, sf001, "account_changes"), ["account_id"])
    pending = [r[VERSION] for r in latest.where(F.col(VERSION) > accounts_floor(spark, sf001)).collect()]
    total = len(pending)
    for i, v in enumerate(b, start=1):
        below = sum(1 for h in pending if h <= v)
        alone = sum(1 for h in pending if h == v)
        assert abs(below - i * total / 16) <= 0.01 * total or alone > 0.01 * total


def test_commit_consumer_cursor_statuses(spark, sf001):
    out = {(r["consumer"], r["table_name"]): r for r in health.commit_consumer_cursor(spark, sf001).collect()}
    lag = {(r["consumer"], r["table_name"]): r for r in health.consumer_lag(spark, sf001).collect()}
    stale = {(r["consumer"], r["table_name"]): r["stale"] for r in health.stale_cursor_check(spark, sf001).collect()}
    assert set(out) == set(lag)
    for key, r in out.items():
        if stale.get(key):
            assert r["status"] == "stale" and r["last_version"] == lag[key]["cursor"]
        elif lag[key]["pending_keys"] == 0:
            assert r["status"] == "idle" and r["last_version"] == lag[key]["cursor"]
        else:
            assert r["status"] == "advanced" and r["last_version"] > lag[key]["cursor"]


def test_watch_lands_the_same_rows_as_a_drain(spark, sf001):
    watched = feeds.watch_changes_continuously(spark, sf001).drop("batch_start")
    drained = feeds.drain_changes(spark, sf001).drop("batch_start")
    cols = drained.columns
    assert watched.select(*cols).exceptAll(drained).count() == 0
    assert drained.exceptAll(watched.select(*cols)).count() == 0


def test_no_library_path_names_test_data():
    root = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tidemark")
    for folder, _, files in os.walk(root):
        for f in files:
            if f.endswith(".py"):
                with open(os.path.join(folder, f), encoding="utf-8") as fh:
                    assert "testdata" not in fh.read(), f


def test_resume_refuses_stale_consumers_and_continues_from_each_cursor(spark, sf001):
    from tidemark.plans import feeds

    rows = feeds.resume_changes(spark, sf001)
    stale = {r["consumer"] for r in health.stale_cursor_check(spark, sf001).collect() if r["table_name"] == "accounts" and r["stale"]}
    cursors = {r["consumer"]: r["cursor"] for r in health.stale_cursor_check(spark, sf001).collect() if r["table_name"] == "accounts"}
    assert stale, "the tables hold stale consumers"
    got = rows.select("consumer", VERSION, "batch_end").collect()
    assert not {r["consumer"] for r in got} & stale
    assert all(r[VERSION] > cursors[r["consumer"]] and r["batch_end"] >= r[VERSION] for r in got)


def test_ordered_changes_arrive_in_sequence(spark, sf001):
    rows = changes.ordered_changes(spark, sf001).select("seq", VERSION, "account_id").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r[VERSION], r["account_id"]) for r in rows]
    assert keys == sorted(keys)


def test_tracked_tables_are_drained_side_by_side(spark, scratch, monkeypatch):
    tables = {
        "accounts": [],
        "account_changes": [(1, "I", 7, None), (4, "D", 7, None)],
        "postings": [],
        "posting_changes": [(2, "I", 3, 1, None)],
        "tracked_tables": [("accounts", ["account_id"], None, 0, True), ("postings", ["journal_id", "line_no"], None, 0, True)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(scratch, name))
    both, drain = threading.Barrier(2, timeout=60), feeds.drain
    monkeypatch.setattr(feeds, "drain", lambda *a, **k: both.wait() >= 0 and drain(*a, **k))
    found = {tuple(r) for r in feeds.drain_all_tracked_tables(spark, scratch).select("table_name", "batch_end", VERSION).collect()}
    assert found == {("accounts", 4, 4), ("postings", 2, 2)}
