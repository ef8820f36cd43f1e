"""What an attempt that died on the way leaves behind must not count or stand in the way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from small_tables import  frames
from tidemark.operators.cursors import CursorStore
from tidemark.operators.netting import read_changes
from tidemark.operators.replica import ReplicaTable


def test_a_snapshot_left_by_a_crash_does_not_block_commits(spark, scratch):
    commit = spark.sql("select 'a' consumer, 't' table_name, 5L last_version, 'ok' status, timestamp'2026-01-01' committed_at")
    store = CursorStore(spark, scratch)
    store.commit(commit)
    commit.write.parquet(os.path.join(scratch, "latest", f"{2:012d}"))
    assert store.commit(commit.withColumn("last_version", F.lit(9).cast("long"))).collect()[0]["last_version"] == 9
    assert store.latest().count() == 1


def test_a_half_written_replica_batch_does_not_count(spark, scratch):
    log, accounts = frames(spark)
    table = ReplicaTable(spark, scratch, "id", accounts.columns)
    table.create(accounts.where("id = 7"), 0)
    changes = read_changes(log, accounts, "id", start=0)
    changes.select(F.lit(0).alias("_version"), F.lit("U").alias("_op"), *accounts.columns).write.parquet(os.path.join(scratch, "delta-dead"))
    assert table.cursor() == 0 and table.read().count() == 1
    table.apply(changes, 7)
    table.apply(changes.limit(0), 7)
    assert table.cursor() == 7
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(table.read()) == rows(accounts) == rows(table.compact())


def test_a_run_cut_short_leaves_the_replica_at_its_last_committed_batch(spark, scratch, monkeypatch):
    log, accounts = frames(spark)
    changes = read_changes(log, accounts, "id", start=0).withColumn("batch_end", F.expr("case when SYS_CHANGE_VERSION <= 3 then 3 when SYS_CHANGE_VERSION <= 5 then 5 else 7 end"))
    table = ReplicaTable(spark, scratch, "id", accounts.columns)
    table.create(accounts.where("id = 7"), 0)
    commit = table._commit_batch

    def dies_at_five(generation, folder, end):
        if end == 5:
            raise RuntimeError("made-up crash for the test")
        commit(generation, folder, end)

    monkeypatch.setattr(table, "_commit_batch", dies_at_five)
    with pytest.raises(RuntimeError):
        table.apply_run(changes, [3, 5, 7])
    again = ReplicaTable(spark, scratch, "id", accounts.columns)
    assert again.cursor() == 3 and sorted(r["id"] for r in again.read().collect()) == [1, 5, 7]
    again.apply_run(changes, [3, 5, 7])
    rows = lambda df: sorted(map(str, df.collect()))
    assert again.cursor() == 7 and rows(again.read()) == rows(accounts) == rows(again.compact())
