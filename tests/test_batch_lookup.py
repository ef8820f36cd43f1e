"""Finding the next batch end, and the current rows of a batch's keys, without reading everything."""

from __future__ import annotations

import os
import random
from tidemark.operators import versions


def test_batch_end_is_the_version_of_the_nth_change(spark, monkeypatch):
    r = random.Random(5)
    found = sorted(r.choice([r.randint(1, 10**12), 77, 10**12 + 1]) for _ in range(300))
    latest = spark.createDataFrame([(v, i) for i, v in enumerate(found)], "SYS_CHANGE_VERSION long, id long")
    for blocks in (1024, 7):
        monkeypatch.setattr(versions, "BLOCKS", blocks)
        for cap in (1, 40, 299, 1000, 0, None):
            cursors = [0, 77, found[150], 10**12 + 1]
            want = {}
            for c in cursors:
                later = [v for v in found if v > c]
                want[c] = (later[cap - 1] if cap and cap <= len(later) else later[-1]) if later else c
            assert versions.next_batch_ends(latest, cursors, cap) == want


def test_a_search_step_brings_few_rows_to_the_driver(spark, monkeypatch):
    """Twenty thousand pending versions, searched ten blocks at a time."""
    sizes, collect = [], type(spark.range(1)).collect
    monkeypatch.setattr(type(spark.range(1)), "collect", lambda df: sizes.append(len(out := collect(df))) or out)
    monkeypatch.setattr(versions, "BLOCKS", 10)
    latest = spark.range(1, 20001).withColumnRenamed("id", "SYS_CHANGE_VERSION")
    assert versions.next_batch_ends(latest, [0], 15000) == {0: 15000}
    assert max(sizes) <= 10
