"""Checks of a change log before a feed runs.

Logs arrive dirty: entries stored twice, copies that disagree, entries that
become visible after entries of higher versions (which a drain that already
moved its cursor past them would skip), and entries purged below the
retention floor. These jobs find and count such defects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.columns import OP, VERSION
from tidemark.operators.netting import keys_list, net_changes
from tidemark.operators.scan import min_after

LANDED = "landed_at"


def key_array(keys: Sequence[str]):
    return F.array(*[F.col(k).cast("long") for k in keys])


def duplicate_entries(log: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Entries stored more than once for the same version and key.

    One row per repeated (version, key): version, the key as a list in key
    order, the number of copies and whether copies differ in operation or
    landing time. A min/max comparison finds disagreement within the same
    hash aggregation that counts the copies.
    """
    keys = keys_list(keys)
    differs = (F.min(OP) != F.max(OP)) | (F.min(LANDED) != F.max(LANDED))
    return (
        log.groupBy(VERSION, *keys)
        .agg(F.count(F.lit(1)).alias("copies"), differs.alias("conflicting"))
        .where(F.col("copies") > 1)
        .select(VERSION, key_array(keys).alias("key"), F.col("copies").cast("long"), "conflicting")
    )


def entry_groups(log: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """One row per (version, key): how many rows it has and its distinct (operation, landing) variants.

    Exact copies collapse into one variant, so the set stays as small as the
    number of ways the copies differ even when one entry is stored very many
    times; the aggregation combines on the map side.
    """
    keys = keys_list(keys)
    variant = F.struct(F.col(OP).alias("op"), F.col(LANDED).alias("landed"))
    return log.groupBy(VERSION, *keys).agg(
        F.count(F.lit(1)).cast("long").alias("_rows"), F.collect_set(variant).alias("_variants")
    )


def overtaken_at(log: DataFrame) -> DataFrame:
    """``(version, overtaken_at)``: the earliest landing among entries of strictly higher versions."""
    per_version = log.groupBy(VERSION).agg(F.min(LANDED).alias("_first_landed"))
    return min_after(per_version, "_first_landed", "overtaken_at").select(VERSION, "overtaken_at")


def _with_late(groups: DataFrame, log: DataFrame) -> DataFrame:
    after = overtaken_at(log)
    late = F.filter(F.col("_variants"), lambda v: v["landed"] > F.col("overtaken_at"))
    return groups.join(after, on=VERSION, how="left").withColumn("_late", late)


def late_entries(log: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Distinct entries that landed after some entry of a higher version.

    For each version, the earliest landing time among all higher versions is
    a suffix minimum over version order, computed per version range (see
    :mod:`tidemark.operators.scan`). An entry is late when that minimum is
    strictly earlier than its own landing time; ``overtaken_at`` is that
    minimum. Repeats need no distinct for the minimum, only for the output.
    """
    keys = keys_list(keys)
    entries = log.select(VERSION, OP, *keys, LANDED).distinct()
    return (
        entries.join(overtaken_at(log), on=VERSION, how="inner")
        .where(F.col("overtaken_at") < F.col(LANDED))
        .select(VERSION, OP, *keys, LANDED, "overtaken_at")
    )


def log_health(log: DataFrame, keys: Sequence[str] | str, floor: int | None) -> DataFrame:
    """One row summarising a log's defects.

    rows, entries (distinct rows), repeated, conflicting_keys (version and
    key groups holding more than one distinct row), late, below_floor
    (distinct entries at or below ``floor``; 0 without a floor), max_version
    and keys (distinct keys). All but the key count come from one
    aggregation per (version, key) joined with the per-version overtaking
    time.
    """
    keys = keys_list(keys)
    groups = entry_groups(log, keys)
    flagged = _with_late(groups, log)
    distinct = F.size("_variants")
    below = F.lit(0) if floor is None else F.sum(F.when(F.col(VERSION) <= F.lit(floor), distinct).otherwise(F.lit(0)))
    base = flagged.agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum(distinct).cast("long").alias("entries"),
        F.count_if(distinct > 1).cast("long").alias("conflicting_keys"),
        F.sum(F.size("_late")).cast("long").alias("late"),
        below.cast("long").alias("below_floor"),
        F.max(VERSION).alias("max_version"),
    )
    n_keys = groups.select(*keys).distinct().agg(F.count(F.lit(1)).cast("long").alias("keys"))
    # Two one-row parts; stacking them and taking the maximum per measure
    # assembles the single report row.
    stacked = base.unionByName(n_keys, allowMissingColumns=True)
    measures = ["rows", "entries", "conflicting_keys", "late", "below_floor", "max_version", "keys"]
    return stacked.agg(*[F.max(m).alias(m) for m in measures]).select(
        "rows",
        "entries",
        (F.col("rows") - F.col("entries")).alias("repeated"),
        "conflicting_keys",
        "late",
        "below_floor",
        "max_version",
        "keys",
    )


def inconsistent_rows(log: DataFrame, table: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Net changes since 0 whose operation disagrees with the current table.

    ``deleted_but_present``: the net operation is D but the table holds the
    key; ``live_but_absent``: it is I or U but the table lacks the key.
    """
    keys = keys_list(keys)
    present = table.select(*keys).withColumn("_present", F.lit(True))
    netted = net_changes(log, keys, since=0)
    problem = (
        F.when((F.col(OP) == F.lit("D")) & F.col("_present").isNotNull(), F.lit("deleted_but_present"))
        .when((F.col(OP) != F.lit("D")) & F.col("_present").isNull(), F.lit("live_but_absent"))
    )
    return (
        netted.join(present, on=keys, how="left")
        .select(VERSION, OP, *keys, problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )
