"""Draining continuously as the change log grows.

A streaming query over the change log's files serves as the poll: every
trigger that finds newly published log files runs a drain, which lands the
batches pending after the stored cursor. The micro-batch's rows are not
used; the drain re-reads the log through its source, so a trigger lands
whole versions no matter how the log's files were split.
"""

from __future__ import annotations

import os
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.columns import DEFAULT_MAX_CHANGES
from tidemark.streaming.landing import DrainResult, drain
from tidemark.streaming.source import FeedSource

# How many recent drain results a watcher keeps for its caller.
KEEP_RESULTS = 1000


def watch_changes(
    spark: SparkSession,
    source: FeedSource,
    log_dir: str,
    log_glob: str,
    log_schema: T.StructType,
    feed_dir: str,
    checkpoint: str,
    max_changes: int | None = DEFAULT_MAX_CHANGES,
    start: int | None = None,
    floor: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> tuple[StreamingQuery, deque[DrainResult]]:
    """Start a query that drains ``source`` into ``feed_dir`` whenever new log files appear.

    With ``available_now`` the query handles the files present now and stops;
    otherwise it polls every ``interval`` until stopped. Returns the query
    and a list holding the results of the most recent drains.
    """
    results: deque[DrainResult] = deque(maxlen=KEEP_RESULTS)

    def on_trigger(_: DataFrame, epoch: int) -> None:
        results.append(drain(source, feed_dir, max_changes=max_changes, start=start, floor=floor))

    writer = (
        spark.readStream.schema(log_schema)
        .option("pathGlobFilter", log_glob)
        .parquet(log_dir)
        .writeStream.foreachBatch(on_trigger)
        .option("checkpointLocation", os.path.join(checkpoint, "watch"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(), results
