"""Version bookkeeping: what is pending after a cursor and where batches end.

All of these work on each key's latest version (one row per key), which
:func:`tidemark.operators.netting.latest_versions` computes with one hash
aggregation on the key.

The end of one batch is searched in steps: the versions are divided into a
thousand blocks, their totals say in which block the last change of the batch
lies, and only that block is divided again. A few steps reach a single version,
however long the backlog is, and each brings at most a thousand totals to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.columns import VERSION
from tidemark.operators.batching import version_histogram
from tidemark.session import kept_apart

#: Blocks of versions that one step of the search tells apart.
BLOCKS = 1024


def highest_version(log: DataFrame) -> int | None:
    """The highest version in a log, or None when it is empty (only the version column is read)."""
    v = log.agg(F.max(VERSION)).collect()[0][0]
    return None if v is None else int(v)


def current_version(*logs: DataFrame) -> DataFrame:
    """One row: the highest version over all logs; NULL when all are empty, never 0."""
    parts = [log.select(VERSION) for log in logs]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(F.max(VERSION).cast("long").alias("current_version"))


def pending_versions(latest: DataFrame, cursor: int) -> DataFrame:
    """``(version, changes)``: versions above ``cursor`` that are some key's latest, with how many keys."""
    hist = version_histogram(latest, cursor)
    return hist.select(F.col("h").alias(VERSION), F.col("n").alias("changes"))


def _batch_end(hist: DataFrame, cursor: int, max_changes: int | None) -> int:
    """The version of the ``max_changes``-th pending change, or the last one; ``cursor`` if nothing is pending."""
    low, high, total = hist.where(F.col("h") > cursor).agg(F.min("h"), F.max("h"), F.sum("n")).first()
    if low is None:
        return cursor
    if max_changes is None or max_changes <= 0 or total <= max_changes:
        return high
    left = max_changes
    while low < high:
        width = -(-(high - low + 1) // BLOCKS)
        block = F.floor((F.col("h") - low) / width)
        totals = hist.where(F.col("h").between(low, high)).groupBy(block.alias("block")).agg(F.min("h"), F.max("h"), F.sum("n"))
        for _, first, last, n in sorted(totals.collect()):
            if n >= left:
                low, high = first, last
                break
            left -= n
    return high


def next_batch_ends(latest: DataFrame, cursors: Sequence[int], max_changes: int | None) -> dict[int, int]:
    """For each cursor, the end of the next batch, or the cursor itself when nothing is pending."""
    hist = kept_apart(version_histogram(latest, min(cursors)))
    return {c: _batch_end(hist, int(c), max_changes) for c in cursors}


def capped_versions(latest: DataFrame, cursor: int, max_changes: int | None) -> DataFrame:
    """Distinct versions among the first ``max_changes`` pending changes after ``cursor``.

    These are the versions one poll hands out: every pending version up to
    the next batch end.
    """
    hist = kept_apart(version_histogram(latest, cursor))
    return hist.where(F.col("h") <= _batch_end(hist, cursor, max_changes)).select(F.col("h").alias(VERSION))


def next_batch_end_table(latest: DataFrame, cursors: Sequence[int], max_changes: int | None) -> DataFrame:
    """``(cursor, batch_end)`` for each cursor."""
    ends = next_batch_ends(latest, cursors, max_changes)
    spark = latest.sparkSession
    return spark.createDataFrame(
        [(int(c), int(e)) for c, e in sorted(ends.items())], "cursor bigint, batch_end bigint"
    )
