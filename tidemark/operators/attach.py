"""Attaching current rows to changes, and the change row's column order.

A change row is: version, operation, the key columns in the order the caller
declared them, then the tracked table's other columns in table order. The
other columns come from the table's current row with an equal key, or are
NULL when there is none (a delete, or a row removed since). A live row whose
values are all NULL stays a live row; only the operation tells a delete.

The join is a left outer equi-join on every key part with plain ``=``, so a
NULL key part never matches and a match on one part alone never counts. On
large inputs Spark plans a sort-merge join on the key; adaptive execution
turns it into a broadcast join when one side proves small at run time and
splits a skewed key's partition when a key holds many change entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.columns import OP, VERSION
from tidemark.operators.netting import keys_list


def value_columns(table: DataFrame, keys: Sequence[str]) -> list[str]:
    """The table's non-key columns, in table order."""
    keyset = set(keys)
    return [c for c in table.columns if c not in keyset]


def change_row_layout(df: DataFrame, keys: Sequence[str], values: Sequence[str], lead: Sequence[str] = ()) -> DataFrame:
    """Select ``lead`` columns, version, operation, keys in declared order, then ``values``."""
    return df.select(*lead, VERSION, OP, *keys, *values)


def attach_rows(
    changes: DataFrame,
    table: DataFrame,
    keys: Sequence[str] | str,
    lead: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``changes`` to the current ``table`` on ``keys``; return change rows.

    ``changes`` needs the version, operation and key columns; ``lead`` names
    extra columns of ``changes`` (such as a batch label) to keep in front.
    """
    keys = keys_list(keys)
    missing = [k for k in keys if k not in table.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the table's columns {table.columns}")
    missing = [k for k in keys if k not in changes.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the changes' columns {changes.columns}")
    values = value_columns(table, keys)
    left = changes.select(*lead, VERSION, OP, *keys)
    joined = left.join(table, on=keys, how="left")
    return change_row_layout(joined, keys, values, lead)


def entry_rows(log: DataFrame, table: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Every distinct (version, key) entry of ``log`` with the key's current row."""
    from tidemark.operators.netting import distinct_entries

    keys = keys_list(keys)
    return attach_rows(distinct_entries(log, keys), table, keys)


def tombstones(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key-only rows of the changes whose operation is a delete."""
    return changes.where(F.col(OP) == F.lit("D")).select(VERSION, OP, *keys)
