"""Declared schemas of the standard tables and readers that enforce them.

A change feed needs three kinds of input: the change log of each tracked
table (version, operation, key, landing time), the tracked table itself with
its current rows, and the feed's own bookkeeping (tracking settings and
consumer cursors). Reading with a declared schema keeps a job's output schema
fixed no matter what the files hold, and checking the files' own schema first
makes a missing or mistyped column fail before any job runs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.columns import OP, VERSION
from tidemark.functions.types import require_supported


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_LONG, _INT, _STR, _BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_TS, _DATE, _BIN = T.TimestampType(), T.DateType(), T.BinaryType()

# Declared schemas of the tables a feed reads, column for column.
SCHEMAS: dict[str, T.StructType] = {
    "account_changes": _schema((VERSION, _LONG), (OP, _STR), ("account_id", _LONG), ("landed_at", _TS)),
    "accounts": _schema(
        ("account_id", _LONG),
        ("owner_name", _STR),
        ("email", _STR),
        ("balance", T.DecimalType(12, 2)),
        ("currency", _STR),
        ("status", _STR),
        ("opened_on", _DATE),
        ("updated_at", _TS),
        ("tags", T.ArrayType(_STR)),
        ("notes", _STR),
        ("row_version", _BIN),
    ),
    "posting_changes": _schema(
        (VERSION, _LONG), (OP, _STR), ("journal_id", _LONG), ("line_no", _LONG), ("landed_at", _TS)
    ),
    "postings": _schema(
        ("journal_id", _LONG),
        ("line_no", _LONG),
        ("account_id", _LONG),
        ("amount", T.DecimalType(18, 4)),
        ("side", _STR),
        ("memo", _STR),
        ("posted_at", _TS),
        ("value_date", _DATE),
        ("cost_center", _STR),
    ),
    "account_change_dump": _schema(
        *[(c, _STR) for c in (VERSION, OP, "account_id", "is_active", "tier", "branch_no", "txn_count")],
        *[(c, _STR) for c in ("rate", "weight", "balance", "opened_on", "updated_at", "cutoff_time")],
        ("row_version", _BIN),
        ("row_id", _STR),
        ("payload", _BIN),
        ("reminder_times", T.ArrayType(_STR)),
        ("limits", T.ArrayType(_STR)),
        ("labels", T.ArrayType(_STR)),
    ),
    "tracked_tables": _schema(
        ("table_name", _STR),
        ("key_columns", T.ArrayType(_STR)),
        ("max_changes", _INT),
        ("min_valid_version", _LONG),
        ("enabled", _BOOL),
    ),
    "feed_cursors": _schema(("consumer", _STR), ("table_name", _STR), ("last_version", _LONG), ("committed_at", _TS)),
}


@dataclass(frozen=True)
class Tracked:
    """A tracked table: its name, its change log's name and its declared key."""

    table: str
    log: str
    keys: tuple[str, ...]


# The tracked tables of the standard folder and the change log of each.
TRACKED: dict[str, Tracked] = {
    "accounts": Tracked("accounts", "account_changes", ("account_id",)),
    "postings": Tracked("postings", "posting_changes", ("journal_id", "line_no")),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def checked_schema(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """The files' own schema, failing if a column of ``schema`` is absent or of another type. Reads no rows."""
    own = spark.read.parquet(path).schema
    found = {f.name: f.dataType for f in own.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{path}: declared columns missing from the files: {missing}")
    wrong = [
        f"{f.name}: declared {f.dataType.simpleString()}, found {found[f.name].simpleString()}"
        for f in schema.fields
        if found[f.name] != f.dataType
    ]
    if wrong:
        raise ValueError(f"{path}: columns of another type: {wrong}")
    return own


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read parquet at ``path`` with ``schema``, failing if a declared column is absent.

    Only the footer is consulted for the check; the rows are read with the
    declared schema so that later stages see exactly the declared types.
    """
    checked_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def table_schema(spark: SparkSession, tables_dir: str, name: str) -> T.StructType:
    """A standard table's columns as its files have them, with any that were added since it was declared."""
    return checked_schema(spark, table_path(tables_dir, name), SCHEMAS[name])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables from ``tables_dir`` with its declared schema.

    A tracked table keeps columns that were added to it, as its change rows carry
    every column; one of a type that they cannot carry is refused by name.
    """
    path = table_path(tables_dir, name)
    if name not in TRACKED:
        return read_declared(spark, path, SCHEMAS[name])
    own = table_schema(spark, tables_dir, name)
    require_supported(own, name)
    return spark.read.schema(own).parquet(path)
