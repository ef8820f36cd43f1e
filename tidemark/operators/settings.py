"""Tracking settings: declared keys, batch caps and retention floors.

Every tracked table has a settings row: its declared key as a person typed
it, an optional soft cap on changes per batch, an optional retention floor
(changes at or below it were purged) and an enabled flag. The settings table
has one row per tracked table, so reading one table's row on the driver is
cheap; everything that depends on the change log stays a Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.columns import DEFAULT_MAX_CHANGES, VERSION


@dataclass(frozen=True)
class KeyCheck:
    position: int
    declared: str | None
    resolved: str | None
    status: str


def check_keys(declared: Sequence[str] | None, columns: Sequence[str] | None) -> list[KeyCheck]:
    """Trim each declared key name and resolve it against ``columns`` ignoring case.

    ``columns`` is None when the table is unknown. Status per element: ok,
    empty_name, missing_table, missing_column or duplicate (an earlier
    element resolved to the same column); a key with no elements gives one
    ``no_key`` entry at position 0.
    """
    names = list(declared or [])
    if not names:
        return [KeyCheck(0, None, None, "no_key")]
    by_lower: dict[str, str] = {}
    for c in columns or []:
        by_lower.setdefault(c.lower(), c)
    seen: set[str] = set()
    out = []
    for i, name in enumerate(names, start=1):
        trimmed = (name or "").strip(" ")
        if not trimmed:
            out.append(KeyCheck(i, name, None, "empty_name"))
            continue
        if columns is None:
            out.append(KeyCheck(i, name, None, "missing_table"))
            continue
        resolved = by_lower.get(trimmed.lower())
        if resolved is None:
            out.append(KeyCheck(i, name, None, "missing_column"))
        elif resolved in seen:
            out.append(KeyCheck(i, name, resolved, "duplicate"))
        else:
            seen.add(resolved)
            out.append(KeyCheck(i, name, resolved, "ok"))
    return out


def resolve_keys(declared: Sequence[str] | None, columns: Sequence[str], table: str = "table") -> list[str]:
    """The declared key in the table's spelling; raises unless every element is ok."""
    checks = check_keys(declared, columns)
    bad = [c for c in checks if c.status != "ok"]
    if bad:
        detail = ", ".join(f"{c.position}:{c.declared!r}:{c.status}" for c in bad)
        raise ValueError(f"{table}: declared key {list(declared or [])} does not resolve ({detail})")
    return [c.resolved for c in checks]


def log_floors(logs: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, log_floor)``: one less than each log's lowest version."""
    spark = next(iter(logs.values())).sparkSession
    parts = [
        log.agg((F.min(VERSION) - F.lit(1)).alias("log_floor")).select(F.lit(name).alias("table_name"), "log_floor")
        for name, log in logs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], "table_name string, log_floor bigint")


def effective_settings(tracked: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """One row per settings row with defaults applied.

    ``max_changes`` is the stored cap or the default when NULL; ``capped`` is
    whether it is above zero; ``min_valid_version`` is the stored floor, else
    one less than the lowest version of the table's log when the log is known,
    else NULL; ``key_count`` counts the key names that are not blank.
    """
    floors = log_floors(logs)
    nonblank = F.size(F.filter(F.coalesce(F.col("key_columns"), F.array()), lambda k: F.trim(k) != F.lit("")))
    cap = F.coalesce(F.col("max_changes"), F.lit(DEFAULT_MAX_CHANGES))
    return (
        tracked.join(F.broadcast(floors), on="table_name", how="left")
        .select(
            "table_name",
            "enabled",
            cap.alias("max_changes"),
            (cap > F.lit(0)).alias("capped"),
            F.coalesce(F.col("min_valid_version"), F.col("log_floor")).alias("min_valid_version"),
            nonblank.cast("int").alias("key_count"),
        )
    )


@dataclass(frozen=True)
class FeedSettings:
    table: str
    keys: list[str]
    max_changes: int
    floor: int | None
    enabled: bool


def feed_settings(tracked: DataFrame, table: str, columns: Sequence[str], log: DataFrame) -> FeedSettings:
    """The settings of one tracked table, with its key resolved against ``columns``.

    Reads the table's single settings row; the log is scanned for its lowest
    version only when the row stores no retention floor. Raises if the table
    has no settings row or its key does not resolve, so a feed never starts on
    a bad declaration.
    """
    rows = tracked.where(F.col("table_name") == F.lit(table)).collect()
    if not rows:
        raise ValueError(f"no tracking settings for table {table!r}")
    if len(rows) > 1:
        raise ValueError(f"table {table!r} has {len(rows)} settings rows")
    r = rows[0]
    keys = resolve_keys(r["key_columns"], columns, table)
    cap = DEFAULT_MAX_CHANGES if r["max_changes"] is None else int(r["max_changes"])
    floor = r["min_valid_version"]
    if floor is None:
        lowest = log.agg(F.min(VERSION)).collect()[0][0]
        floor = None if lowest is None else int(lowest) - 1
    return FeedSettings(table, keys, cap, None if floor is None else int(floor), bool(r["enabled"]))
