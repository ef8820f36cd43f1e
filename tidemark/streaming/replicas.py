"""Bringing a replica of a tracked table up to date from its changes.

Two ways, with the same result on a log consistent with the table: merge the
net changes after the replica's cursor in one job, or replay the feed batch
by batch, committing the replica and its cursor after each batch so a restart
continues after the last committed one.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.columns import VERSION
from tidemark.operators.netting import read_changes
from tidemark.operators.replica import ReplicaTable
from tidemark.operators.settings import FeedSettings
from tidemark.session import fresh_dir
from tidemark.streaming.feed import deliver_batches
from tidemark.streaming.landing import drain
from tidemark.streaming.source import FeedSource


def upsert_into_replica(spark: SparkSession, source: FeedSource, replica: DataFrame, cursor: int) -> DataFrame:
    """Merge the net changes after ``cursor`` into ``replica`` in one job; write it with its new cursor.

    Returns the merged replica as written.
    """
    log_df = source.read_log()
    top = log_df.agg(F.max(VERSION)).collect()[0][0]
    changes = read_changes(log_df, source.read_table(), source.keys, start=cursor)
    table = ReplicaTable(spark, fresh_dir(spark, f"{source.name}-replica"), source.keys, replica.columns)
    table.create(replica, cursor)
    table.apply(changes, int(top if top is not None else cursor))
    return table.compact()


class _ReplicaSink:
    """Hands runs of batches to a replica, which commits each batch."""

    def __init__(self, table: ReplicaTable):
        self.table = table

    def pending(self, ends: Sequence[int]) -> list[int]:
        cursor = self.table.cursor()
        return [e for e in ends if e > cursor]

    def deliver(self, parts: Sequence[DataFrame], ends: Sequence[int]) -> None:
        self.table.apply_run(reduce(DataFrame.unionByName, parts), ends)


def replay_into_replica(
    spark: SparkSession, source: FeedSource, settings: FeedSettings, replica: DataFrame, cursor: int, folder: str | None = None
) -> DataFrame:
    """Apply the feed batch by batch, in version order, committing replica and cursor after each.

    ``folder`` keeps the replica between calls. If it holds one already, that one
    goes on after its last committed batch, and ``replica`` and ``cursor`` only
    matter for the first call. Without a folder each call starts anew.
    """
    table = ReplicaTable(spark, folder or fresh_dir(spark, f"{source.name}-replica"), source.keys, replica.columns)
    if table.cursor() is None:
        table.create(replica, cursor)
    # The replica alone knows how far it is, so the feed is landed anew from there.
    landed = fresh_dir(spark, f"{source.name}-replay")
    feed_dir = os.path.join(landed, "feed")
    drain(source, feed_dir, max_changes=settings.max_changes, start=table.cursor(), floor=settings.floor)

    deliver_batches(spark, feed_dir, source, _ReplicaSink(table), os.path.join(landed, "checkpoint"), refresh=True)
    return table.read()
