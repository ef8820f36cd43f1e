"""Loading the standard tables of a folder and writing job results.

The jobs in this package take a folder holding the standard tables (see
:mod:`tidemark.sources.tables`) and return a DataFrame. Jobs whose result is
a table write it as parquet under the session's shared folder and return the
written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.settings import FeedSettings, feed_settings
from tidemark.operators.versions import highest_version
from tidemark.session import fresh_dir
from tidemark.sources.tables import SCHEMAS, TRACKED, read_table


@dataclass
class TrackedTable:
    """A tracked table of the folder: change log, current rows and declared key."""

    name: str
    log: DataFrame
    table: DataFrame
    keys: list[str]

    @property
    def values(self) -> list[str]:
        return [c for c in self.table.columns if c not in set(self.keys)]


def tracked(spark: SparkSession, tables_dir: str, name: str, keys: list[str] | None = None) -> TrackedTable:
    """Load a tracked table and its log; fail early if a key part is missing from either."""
    spec = TRACKED[name]
    log = read_table(spark, tables_dir, spec.log)
    table = read_table(spark, tables_dir, spec.table)
    keys = list(keys or spec.keys)
    for what, df in (("change log", log), ("table", table)):
        missing = [k for k in keys if k not in df.columns]
        if missing:
            raise ValueError(f"{name}: key columns {missing} are missing from the {what}")
    return TrackedTable(name, log, table, keys)


def settings_of(spark: SparkSession, tables_dir: str, t: TrackedTable) -> FeedSettings:
    """The tracked table's effective settings; raises if its declared key does not resolve."""
    tracked_tables = read_table(spark, tables_dir, "tracked_tables")
    s = feed_settings(tracked_tables, t.name, t.table.columns, t.log)
    if s.keys != t.keys:
        raise ValueError(f"{t.name}: declared key {s.keys} differs from the key in use {t.keys}")
    return s


def top_version(t: TrackedTable) -> int:
    m = highest_version(t.log)
    if m is None:
        raise ValueError(f"{t.name}: the change log is empty")
    return m


def write_result(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table under the shared folder and return the written table."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


__all__ = ["SCHEMAS", "TrackedTable", "settings_of", "top_version", "tracked", "write_result"]
