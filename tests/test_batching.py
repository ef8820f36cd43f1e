from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from small_tables import frames
from tidemark.operators.batching import BLOCK_ROWS, _blocks, assign_batches, plan_batches
from tidemark.operators.netting import latest_versions


def greedy(hist: dict[int, int], start: int, cap: int) -> tuple[dict[int, tuple[int, int]], int]:
    """Cut batches one at a time over the sorted versions: the brute-force definition."""
    rest = sorted((h, n) for h, n in hist.items() if h > start)
    out, cursor, batches = {}, start, 0
    while rest:
        end = rest[-1][0]
        if cap > 0:
            total = 0
            for h, n in rest:
                total += n
                if total >= cap:
                    end = h
                    break
        for h, _ in rest:
            if h <= end:
                out[h] = (cursor, end)
        batches += 1
        cursor, rest = end, [(h, n) for h, n in rest if h > end]
    return out, batches


def check(spark, hist, starts, cap, block_rows):
    df = spark.createDataFrame(sorted(hist.items()) or [], "h long, n long")
    plan = plan_batches(df, starts, cap, block_rows=block_rows)
    rows = plan.labels.collect()
    for s in set(starts):
        want, count = greedy(hist, s, cap)
        got = {r["SYS_CHANGE_VERSION"]: (r["batch_start"], r["batch_end"]) for r in rows if r["start"] == s}
        assert got == want
        assert plan.starts[s].batches == count
        assert plan.starts[s].pending == sum(n for h, n in hist.items() if h > s)
        if want:
            assert plan.starts[s].first_end == min(e for _, e in want.values())
        else:
            assert plan.starts[s].first_end == s


def test_hand_worked_batches(spark):
    log, _ = frames(spark)
    latest = latest_versions(log, ["id"])
    for cap, ends in [(1, [2, 3, 5, 7]), (2, [3, 5, 7]), (3, [5, 7]), (0, [7])]:
        got = sorted({r["batch_end"] for r in assign_batches(latest, cap, 0).collect()})
        assert got == ends


def test_many_blocks_and_starts(spark):
    rng = random.Random(11)
    hist = {h: rng.choice([1, 1, 2, 3, 9, 40]) for h in rng.sample(range(1, 20_000), 900)}
    versions = sorted(hist)
    starts = [0, versions[0], versions[300], versions[-1], versions[-1] + 5]
    for cap in (1, 7, 100, 5000):
        check(spark, hist, starts, cap, block_rows=37)
    # More blocks than the quantile grid serves.
    check(spark, hist, starts, 7, block_rows=2)


@settings(max_examples=15, deadline=None)
@given(
    hist=st.dictionaries(st.integers(1, 400), st.integers(1, 30), max_size=60),
    cap=st.integers(-1, 80),
    block_rows=st.sampled_from([3, 10, 1000]),
    start=st.integers(0, 400),
)
def test_planner_matches_greedy(spark, hist, cap, block_rows, start):
    check(spark, hist, [0, start], cap, block_rows)


def test_a_block_stays_small_however_long_the_log_is(spark):
    blocked, versions = _blocks(spark, spark.range(4_000_000).selectExpr("id as h", "1L as n"), BLOCK_ROWS)
    assert versions == 4_000_000
    assert max(r["count"] for r in blocked.groupBy("block").count().collect()) < 600_000
