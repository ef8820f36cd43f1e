"""Netting a change log into one change per key.

A change log holds one entry per changed key and version. A feed does not
hand out entries: it hands out, per key, the key's latest version together
with an operation, and the key's current row. Two readings of the operation
exist:

* ``net``: the net effect since the start version. ``D`` if the key's last
  entry is a delete, else ``I`` if its first entry after the start is an
  insert, else ``U``. So I,U gives I; U,D and I,D give D; D,I gives U.
  A consumer that upserts on I and U and deletes on D converges.
* ``last``: the operation of the key's last entry, which is what a stream
  that reads one version at a time reports (I,U gives U; D,I gives I).

Both are one hash aggregation on the key. Each aggregate buffer is fixed
width (a version and a small operation code), so Spark combines partially on
the map side: a key that holds a large share of the log, such as a house
account, reaches the shuffle as one row per map task. Exact repeats of an
entry need no separate distinct: they carry the same version and operation,
so ``max``/``max_by``/``min_by`` give the same answer with or without them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.columns import DELETE, INSERT, OP, UPDATE, VERSION

# Small integer codes for the three operations, so aggregate buffers stay fixed width.
_CODES = {INSERT: 1, UPDATE: 2, DELETE: 3}

OPERATIONS = ("net", "last")


def op_code(col: Column | str = OP) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c == INSERT, F.lit(_CODES[INSERT]))
        .when(c == UPDATE, F.lit(_CODES[UPDATE]))
        .when(c == DELETE, F.lit(_CODES[DELETE]))
    )


def op_name(code: Column) -> Column:
    return (
        F.when(code == _CODES[INSERT], F.lit(INSERT))
        .when(code == _CODES[UPDATE], F.lit(UPDATE))
        .when(code == _CODES[DELETE], F.lit(DELETE))
    )


def keys_list(keys: Sequence[str] | str) -> list[str]:
    """Accept keys as a list or as a comma-separated string."""
    if isinstance(keys, str):
        keys = keys.split(",")
    out = [k.strip() for k in keys]
    if not out or any(not k for k in out):
        raise ValueError(f"a key needs one or more non-empty column names, got {keys!r}")
    return out


def version_range(df: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Entries with ``start < version <= end``; a missing or negative start is unbounded.

    Both bounds are plain comparisons on the version column, so they reach the
    parquet scan as pushed filters and prune row groups by their statistics.
    """
    cond = F.lit(True)
    if start is not None and start >= 0:
        cond = cond & (F.col(VERSION) > F.lit(start))
    if end is not None:
        cond = cond & (F.col(VERSION) <= F.lit(end))
    return df.where(cond)


def distinct_entries(log: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """One row per (version, key) entry: version, operation, keys.

    Exact repeats of an entry collapse to one. Should copies disagree on the
    operation, the highest code (D over U over I) is kept so that the result
    is repeatable.
    """
    keys = keys_list(keys)
    return (
        log.groupBy(VERSION, *keys)
        .agg(F.max(op_code()).alias("_code"))
        .select(VERSION, op_name(F.col("_code")).alias(OP), *keys)
    )


def _netted(log: DataFrame, keys: list[str], since: int | None) -> DataFrame:
    entries = version_range(log, since, None).select(VERSION, OP, *keys)
    code = op_code()
    return entries.groupBy(*keys).agg(
        F.max(VERSION).alias(VERSION),
        F.max_by(code, F.col(VERSION)).alias("_last"),
        F.min_by(code, F.col(VERSION)).alias("_first"),
    )


def _operation(operation: str) -> Column:
    if operation == "net":
        return (
            F.when(F.col("_last") == _CODES[DELETE], F.lit(DELETE))
            .when(F.col("_first") == _CODES[INSERT], F.lit(INSERT))
            .when(F.col("_last").isNotNull(), F.lit(UPDATE))
        )
    if operation == "last":
        return op_name(F.col("_last"))
    raise ValueError(f"operation must be one of {OPERATIONS}, got {operation!r}")


def net_changes(
    log: DataFrame,
    keys: Sequence[str] | str,
    since: int | None = 0,
    operation: str = "net",
    end: int | None = None,
) -> DataFrame:
    """One row per key with an entry after ``since``: version, operation, keys.

    The version is the key's highest version after ``since``. ``operation``
    picks the ``net`` or the ``last`` reading (see the module docstring).
    ``end`` bounds the result after netting: a key whose latest version is
    above ``end`` is absent, because it changed again and belongs to a later
    range. The bound is applied to the netted rows, never to the log.
    """
    keys = keys_list(keys)
    netted = _netted(log, keys, since)
    out = netted.select(VERSION, _operation(operation).alias(OP), *keys)
    if end is not None:
        out = out.where(F.col(VERSION) <= F.lit(end))
    return out


def latest_versions(log: DataFrame, keys: Sequence[str] | str, since: int | None = None) -> DataFrame:
    """Each key's highest version after ``since`` with the operation there: version, operation, keys."""
    return net_changes(log, keys, since=since, operation="last")


def read_changes(
    log: DataFrame,
    table: DataFrame,
    keys: Sequence[str] | str,
    start: int | None = 0,
    end: int | None = None,
    operation: str = "net",
) -> DataFrame:
    """Change rows for the version range ``(start, end]``.

    One row per key whose latest version after ``start`` is at most ``end``:
    version, operation, the keys in the order given, then the table's other
    columns in table order, taken from the current row or NULL when the key
    has no live row.
    """
    from tidemark.operators.attach import attach_rows

    keys = keys_list(keys)
    changes = net_changes(log, keys, since=start, operation=operation, end=end)
    return attach_rows(changes, table, keys)
