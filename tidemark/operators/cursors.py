"""Consumer cursors: where each consumer of a feed stands.

Consumers record a commit each time they apply a batch: consumer, table,
last applied version and commit time. The history is append-only and may
hold repeats; a consumer's cursor is the version of its latest commit
(highest commit time, ties to the higher version), with a missing version
meaning it never applied anything (cursor 0).
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CURSOR_KEY = ["consumer", "table_name"]


def latest_cursors(history: DataFrame) -> DataFrame:
    """``(consumer, table_name, cursor)``: one row per consumer and table."""
    version = F.coalesce(F.col("last_version"), F.lit(0)).cast("long")
    order = F.struct(F.col("committed_at"), version)
    return history.groupBy(*CURSOR_KEY).agg(F.max_by(version, order).alias("cursor"))


def stale_cursors(cursors: DataFrame, settings: DataFrame) -> DataFrame:
    """Cursors against the retention floor of their table.

    ``stale`` is true when the cursor is below the table's
    ``min_valid_version`` (resuming would silently miss purged changes),
    false when at or above it, NULL when the floor is unknown.
    """
    floors = settings.select("table_name", "min_valid_version")
    return cursors.join(F.broadcast(floors), on="table_name", how="left").select(
        *CURSOR_KEY,
        "cursor",
        "min_valid_version",
        (F.col("cursor") < F.col("min_valid_version")).alias("stale"),
    )


class CursorStore:
    """A consumer cursor table kept as parquet under ``path``.

    ``history/`` is the append-only commit log. ``latest/<n>/`` are
    successive snapshots holding one row per consumer and table; a commit
    upserts the new cursors into the newest snapshot and writes the result
    as the next one, then records ``n`` in ``generations/``, so a reader never
    sees a half-written table and a later process finds the newest snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @property
    def history_path(self) -> str:
        return os.path.join(self.path, "history")

    def _current(self) -> tuple[int, str | None]:
        """The number of the latest recorded snapshot and its folder."""
        try:
            g = self.spark.read.schema("generation long, folder string").parquet(os.path.join(self.path, "generations"))
        except AnalysisException:
            return 0, None
        top = g.agg(F.max(F.struct("generation", "folder")).alias("top")).first()["top"]
        return (0, None) if top is None else (int(top["generation"]), os.path.join(self.path, "latest", top["folder"]))

    def latest(self) -> DataFrame | None:
        _, folder = self._current()
        return None if folder is None else self.spark.read.parquet(folder)

    def commit(self, commits: DataFrame) -> DataFrame:
        """Append ``commits`` to the history and upsert them into the latest snapshot."""
        cols = ["consumer", "table_name", "last_version", "status", "committed_at"]
        commits = commits.select(*cols)
        commits.write.mode("append").parquet(self.history_path)
        n, folder = self._current()
        current = None if folder is None else self.spark.read.parquet(folder)
        merged = commits if current is None else current.join(commits.select(*CURSOR_KEY), CURSOR_KEY, "left_anti").unionByName(commits)
        # A snapshot counts once it is recorded; one left by a crash is in nobody's way.
        name = f"{n + 1:012d}-{uuid.uuid4().hex}"
        merged.write.parquet(os.path.join(self.path, "latest", name))
        self.spark.createDataFrame([(n + 1, name)], "generation long, folder string").coalesce(1).write.mode("append").parquet(
            os.path.join(self.path, "generations")
        )
        return self.spark.read.parquet(os.path.join(self.path, "latest", name))


def commit_time() -> datetime:
    return datetime.now(timezone.utc)
