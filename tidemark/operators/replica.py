"""Keeping a replica of a tracked table up to date from its change feed.

A consumer applies change rows to its copy: I and U replace the whole row
by key (or add it), D removes the key (and does nothing for a key it does
not hold). Applying net changes, or the last-operation rows of the feed's
batches in version order, converges to the source.

:func:`merge_changes` applies a set of changes in one job: the replica
minus every changed key, plus the I and U rows, one shuffle on the key.

:class:`ReplicaTable` keeps a replica as parquet that accepts one batch at a
time. A base snapshot is written once; each applied batch becomes a delta,
written in a job the size of the batch. A snapshot or delta counts once it is
recorded in the table of commits, so whatever a crash leaves half-written is
neither read nor in the way, and a restart continues after the last batch that
was recorded. The replica is read by merging: for each key the delta row of the
highest version wins over older deltas and over the base.
:meth:`ReplicaTable.compact` folds the deltas into a new base.

A run of batches is one delta, written in one job. Its batches still count one by
one: each is committed by an empty file named after its end, and rows of later
batches are not read until theirs is there.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.columns import DELETE, OP, VERSION
from tidemark.operators.netting import keys_list


def merge_changes(replica: DataFrame, changes: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Apply change rows (version, operation, keys, values) to ``replica``; return the replica's columns."""
    keys = keys_list(keys)
    cols = replica.columns
    kept = replica.join(changes.select(*keys), on=keys, how="left_anti")
    upserts = changes.where(F.col(OP) != F.lit(DELETE)).select(*cols)
    return kept.unionByName(upserts)


def newest_per_key(rows: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """The row with the highest version per key, for a feed that holds keys several times.

    A key appears once per drain that saw it change, so a key's window holds
    as many rows as drains, not as many as its log entries.
    """
    keys = keys_list(keys)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(VERSION).desc()))
    return rows.withColumn("_n", newest).where(F.col("_n") == 1).drop("_n")


class ReplicaTable:
    """A replica stored under ``path`` as a base snapshot plus per-batch deltas, for one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] | str, columns: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = keys_list(keys)
        self.columns = list(columns)

    @property
    def _commits(self) -> str:
        return os.path.join(self.path, "commits")

    def _marks(self, generation: int) -> str:
        return os.path.join(self.path, "marks", str(generation))

    def _files(self, path: str):
        """The file system of ``path``, and the path as it takes it."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def _names(self, path: str) -> list[str]:
        files, place = self._files(path)
        return [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []

    def _state(self) -> tuple[int, int | None, str | None, dict[str, int | None]]:
        """The current snapshot's number, the cursor, the snapshot's folder, and the folders of the deltas since.

        A delta whose run of batches was cut short comes with the last batch that counts.
        """
        try:
            commits = self.spark.read.schema("generation long, cursor long, base boolean, folder string").parquet(self._commits)
        except AnalysisException:
            return 0, None, None, {}
        # One row per batch since the last compaction.
        newest = commits.agg(F.max("generation").alias("generation"))
        rows = commits.join(F.broadcast(newest), "generation").collect()
        if not rows:
            return 0, None, None, {}
        generation, cursor = rows[0]["generation"], max(r["cursor"] for r in rows)
        base = next(os.path.join(self.path, r["folder"]) for r in rows if r["base"])
        deltas = {r["folder"]: None for r in rows if not r["base"]}
        for folder in self._names(self._marks(generation)):
            if folder not in deltas and (ends := self._names(os.path.join(self._marks(generation), folder))):
                deltas[folder] = max(map(int, ends))
                cursor = max(cursor, deltas[folder])
        return generation, cursor, base, {os.path.join(self.path, f): end for f, end in deltas.items()}

    def _commit(self, rows: DataFrame, generation: int, cursor: int, base: bool) -> None:
        """Write ``rows`` under a name of their own, then record them."""
        folder = f"{'base' if base else 'delta'}-{uuid.uuid4().hex}"
        rows.write.parquet(os.path.join(self.path, folder))
        self._record(generation, cursor, base, folder)

    def _record(self, generation: int, cursor: int, base: bool, folder: str) -> None:
        record = self.spark.createDataFrame([(generation, cursor, base, folder)], "generation long, cursor long, base boolean, folder string")
        record.coalesce(1).write.mode("append").parquet(self._commits)

    def create(self, rows: DataFrame, cursor: int) -> None:
        """Write the initial snapshot, current as of ``cursor``."""
        if self.cursor() is not None:
            raise ValueError(f"{self.path} already holds a replica")
        self._commit(rows.select(*self.columns), 1, cursor, base=True)

    def cursor(self) -> int | None:
        """The version the replica is current as of: the last recorded batch, or the snapshot's. None before :meth:`create`."""
        return self._state()[1]

    def apply(self, changes: DataFrame, batch_end: int) -> None:
        """Commit one batch of change rows as a delta; a batch that the replica already holds is skipped."""
        generation, cursor, _, _ = self._state()
        if cursor is None:
            raise ValueError(f"{self.path} holds no replica yet")
        if batch_end > cursor:
            delta = changes.select(F.col(VERSION).alias("_version"), F.col(OP).alias("_op"), *self.columns)
            self._commit(delta, generation, batch_end, base=False)

    def apply_run(self, changes: DataFrame, batch_ends: Sequence[int]) -> None:
        """Commit the batches ending at ``batch_ends`` one after the other; ``changes`` has a column ``batch_end``.

        All rows are written first, so that a batch takes a file and not a job. A
        run that stops half-way leaves the replica at its last committed batch.
        """
        generation, cursor, _, _ = self._state()
        if cursor is None:
            raise ValueError(f"{self.path} holds no replica yet")
        ends = sorted(e for e in batch_ends if e > cursor)
        if not ends:
            return
        folder = f"delta-{uuid.uuid4().hex}"
        delta = changes.where(F.col("batch_end") > cursor)
        delta = delta.select(F.col(VERSION).alias("_version"), F.col(OP).alias("_op"), F.col("batch_end").alias("_batch"), *self.columns)
        delta.write.parquet(os.path.join(self.path, folder))
        for end in ends:
            self._commit_batch(generation, folder, end)
        # One record for the whole run saves later readers from listing its batches.
        self._record(generation, ends[-1], False, folder)

    def _commit_batch(self, generation: int, folder: str, batch_end: int) -> None:
        """Let the batch of a written run count, and move the cursor to its end."""
        files, place = self._files(os.path.join(self._marks(generation), folder, str(batch_end)))
        files.create(place).close()

    def read(self) -> DataFrame:
        """The replica now: base rows without a delta, plus each key's newest delta if not a delete."""
        _, _, folder, deltas = self._state()
        if folder is None:
            raise ValueError(f"{self.path} holds no replica yet")
        base = self.spark.read.parquet(folder).select(*self.columns)
        if not deltas:
            return base
        newest = F.row_number().over(Window.partitionBy(*self.keys).orderBy(F.col("_version").desc()))
        wanted = ["_version", "_op", *self.columns]
        whole = [f for f, end in deltas.items() if end is None]
        parts = [self.spark.read.parquet(*whole).select(*wanted)] if whole else []
        parts += [self.spark.read.parquet(f).where(F.col("_batch") <= end).select(*wanted) for f, end in deltas.items() if end is not None]
        last = reduce(DataFrame.unionByName, parts).withColumn("_n", newest).where(F.col("_n") == 1)
        kept = base.join(last.select(*self.keys), on=self.keys, how="left_anti").select(*self.columns)
        live = last.where(F.col("_op") != F.lit(DELETE)).select(*self.columns)
        return kept.unionByName(live)

    def compact(self) -> DataFrame:
        """Fold all deltas into a new base snapshot and return it."""
        generation, cursor, _, _ = self._state()
        self._commit(self.read(), generation + 1, cursor, base=True)
        return self.read()
