"""Keeping derived tables up to date from change feeds: only what a change touches is computed again.

Each function returns change rows for the derived table: its key, the version of
the newest change behind it, and ``U`` with the new values or ``D`` without.
Replacing rows on ``U`` and removing them on ``D`` brings a derived table that was
right at the cursor up to date. Changed keys are few beside the table, so the
table is scanned once beside them and not shuffled while they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.columns import DELETE, INSERT, OP, UPDATE, VERSION
from tidemark.operators.attach import attach_rows
from tidemark.operators.netting import keys_list, latest_versions


def _changed(log: DataFrame, keys: Sequence[str], cursor: int, name: str) -> DataFrame:
    """The keys with an entry above ``cursor``, and the highest version of each as ``name``."""
    return log.where(F.col(VERSION) > cursor).groupBy(*keys).agg(F.max(VERSION).alias(name))


def refresh_joined(
    log: DataFrame, table: DataFrame, keys: Sequence[str] | str,
    other_log: DataFrame, other: DataFrame, other_key: str, take: Sequence[str], cursor: int,
) -> DataFrame:
    """Changes of ``table`` joined with the columns ``take`` of ``other`` on ``other_key``, since ``cursor`` of both feeds.

    A row is touched by a change of its own or of the row it refers to. Rows
    whose reference is NULL or gone keep their own values.
    """
    keys = keys_list(keys)
    own, theirs = _changed(log, keys, cursor, "_own"), _changed(other_log, [other_key], cursor, "_theirs")
    live = table.join(own, keys, "left").join(theirs, other_key, "left").where("_own is not null or _theirs is not null")
    values = [c for c in table.columns if c not in keys]
    newest = F.greatest("_own", "_theirs").alias(VERSION)
    live = live.select(newest, F.lit(UPDATE).alias(OP), *keys, *values).join(other.select(other_key, *take), other_key, "left")
    gone = own.join(table.select(*keys), keys, "left_anti").select(F.col("_own").alias(VERSION), F.lit(DELETE).alias(OP), *keys)
    return live.select(VERSION, OP, *keys, *values, *take).unionByName(gone, allowMissingColumns=True)


def refresh_totals(log: DataFrame, table: DataFrame, group: str, totals: dict[str, Column], cursor: int) -> DataFrame:
    """New ``totals`` of every ``group`` with a change since ``cursor``, over all its current rows."""
    changed = _changed(log, [group], cursor, VERSION)
    now = table.join(changed.select(group), group, "left_semi").groupBy(group).agg(*[c.alias(n) for n, c in totals.items()], F.lit(True).alias("_live"))
    operation = F.when(F.col("_live"), UPDATE).otherwise(DELETE).alias(OP)
    return changed.join(now, group, "left").select(VERSION, operation, group, *totals)


def table_at(log: DataFrame, table: DataFrame, keys: Sequence[str] | str, version: int) -> DataFrame:
    """The keys that existed at ``version``, as inserts at that version with current values.

    A key existed if nothing happened to it since, or if the first thing that
    happened was not its insert. One deleted since has no values left.
    """
    keys = keys_list(keys)
    since = log.where(F.col(VERSION) > version).groupBy(*keys).agg((F.min_by(OP, VERSION) != INSERT).alias("_existed"))
    untouched = table.join(since, keys, "left_anti").select(*keys)
    existed = untouched.unionByName(since.where("_existed").select(*keys))
    return attach_rows(existed.select(F.lit(version).cast("long").alias(VERSION), F.lit(INSERT).alias(OP), *keys), table, keys)


def changes_after(log: DataFrame, table: DataFrame, keys: Sequence[str] | str, version: int) -> DataFrame:
    """What the feed delivers after ``version``: each changed key at its last entry, with current values."""
    return attach_rows(latest_versions(log, keys, since=version), table, keys)
