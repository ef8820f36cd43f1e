"""Replaying changes on an old copy of a table gives the new table, for random valid logs."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators.netting import read_changes
from tidemark.operators.replica import merge_changes
from tidemark.operators.versions import current_version

LOG_SCHEMA = "SYS_CHANGE_VERSION BIGINT, SYS_CHANGE_OPERATION STRING, k INT"
TABLE_SCHEMA = "k INT, v STRING"


def history(seed: int, keys: int, events: int):
    """A random valid history, made up for the test: inserts only for absent keys, updates and deletes for present ones."""
    rng = random.Random(seed)
    present = {k for k in range(keys) if rng.random() < 0.4}
    log, version, states = [], 0, [(0, set(present))]
    for _ in range(events):
        version += rng.choice([1, 1, 2, 5])
        for k in rng.sample(range(keys), min(keys, rng.choice([1, 1, 2]))):
            if k in present:
                op = "D" if rng.random() < 0.3 else "U"
            else:
                op = "I"
            log.append((version, op, k))
            present.discard(k) if op == "D" else present.add(k)
        states.append((version, set(present)))
    table = [(k, f"v{k}-now") for k in sorted(present)]
    return log, table, states


@settings(max_examples=12, deadline=None)
@given(seed=st.integers(0, 10_000), keys=st.integers(1, 9), events=st.integers(1, 25), operation=st.sampled_from(["net", "last"]))
def test_replay_converges(spark, seed, keys, events, operation):
    log, table, states = history(seed, keys, events)
    cut_version, present_then = random.Random(seed).choice(states)
    changed_after = {k for v, _, k in log if v > cut_version}
    now = dict(table)
    old = [(k, now[k] if k not in changed_after else f"v{k}-then") for k in sorted(present_then)]
    log_df = spark.createDataFrame(log + log[: len(log) // 3], LOG_SCHEMA)
    table_df = spark.createDataFrame(table, TABLE_SCHEMA)
    old_df = spark.createDataFrame(old, TABLE_SCHEMA)
    changes = read_changes(log_df, table_df, ["k"], start=cut_version, operation=operation)
    merged = merge_changes(old_df, changes, ["k"])
    assert sorted(map(tuple, merged.collect())) == sorted(table)


def test_current_version_of_empty_logs_is_null(spark):
    empty = spark.createDataFrame([], LOG_SCHEMA)
    assert current_version(empty, empty).collect()[0]["current_version"] is None
    some = spark.createDataFrame([(4, "I", 1)], LOG_SCHEMA)
    assert current_version(empty, some).collect()[0]["current_version"] == 4
