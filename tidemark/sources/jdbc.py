"""Reading change rows straight from a database with change tracking, over JDBC.

A database with change tracking exposes, per tracked table, a change
function that already nets the log: one row per changed key since a
version, with the latest version and operation. The read below sends one
query that joins that function's result to the live table inside the
database (so the table is never copied to Spark), bounds it by the end
version, and lets Spark's JDBC source split it into version ranges read in
parallel. Databases without such a function can keep a plain change log
table; it is then read with the version bounds pushed down, and netted and
joined in Spark like any other log.

Names are quoted part by part (``schema.table`` becomes ``[schema].[table]``)
with closing brackets doubled, and string literals have quotes doubled, so
no table or column name can change the statement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.columns import OP, VERSION
from tidemark.operators.netting import keys_list, read_changes


def quote_name(name: str) -> str:
    """``a.b`` as ``[a].[b]``, each part bracketed with ``]`` doubled."""
    parts = [p.strip() for p in name.split(".")]
    if not parts or any(not p for p in parts):
        raise ValueError(f"not a table or column name: {name!r}")
    return ".".join("[" + p.replace("]", "]]") + "]" for p in parts)


def quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def changes_query(table: str, keys: Sequence[str], others: Sequence[str], start: int | None, end: int | None = None) -> str:
    """The statement returning change rows for ``(start, end]`` from the database's change function.

    A missing or negative ``start`` is sent as NULL, which asks for every
    change the database still holds. There is no ORDER BY: Spark orders if
    asked to.
    """
    keys = keys_list(keys)
    cols = [f"ct.{VERSION}", f"ct.{OP}"]
    cols += [f"ct.{quote_name(k)}" for k in keys]
    cols += [f"t.{quote_name(c)}" for c in others]
    join = " AND ".join(f"ct.{quote_name(k)} = t.{quote_name(k)}" for k in keys)
    since = "NULL" if start is None or start < 0 else str(int(start))
    sql = (
        f"SELECT {', '.join(cols)} FROM CHANGETABLE(CHANGES {quote_name(table)}, {since}) AS ct "
        f"LEFT OUTER JOIN {quote_name(table)} AS t ON {join}"
    )
    if end is not None:
        sql += f" WHERE ct.{VERSION} <= {int(end)}"
    return sql


def current_version_query() -> str:
    return "SELECT CHANGE_TRACKING_CURRENT_VERSION() AS current_version"


def min_valid_version_query(table: str) -> str:
    return f"SELECT CHANGE_TRACKING_MIN_VALID_VERSION(OBJECT_ID({quote_literal(table)})) AS min_valid_version"


def _reader(spark: SparkSession, url: str, options: dict, query_timeout: int | None):
    reader = spark.read.format("jdbc").option("url", url)
    if query_timeout is not None:
        reader = reader.option("queryTimeout", str(int(query_timeout)))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader


def jdbc_options(
    table: str,
    keys: Sequence[str],
    others: Sequence[str],
    start: int | None,
    end: int | None,
    num_partitions: int | None = None,
) -> dict[str, str]:
    """Spark JDBC options for a change read, split into version ranges when ``end`` is known."""
    opts = {"dbtable": f"({changes_query(table, keys, others, start, end)}) AS changes"}
    if end is not None and num_partitions and num_partitions > 1:
        lo = max(int(start or 0), 0) + 1
        opts.update(
            partitionColumn=VERSION,
            lowerBound=str(lo),
            upperBound=str(max(int(end), lo) + 1),
            numPartitions=str(int(num_partitions)),
        )
    return opts


def jdbc_changes(
    spark: SparkSession,
    url: str,
    table: str,
    keys: Sequence[str] | str,
    others: Sequence[str],
    start: int | None = 0,
    end: int | None = None,
    changes_table: str | None = None,
    num_partitions: int | None = None,
    query_timeout: int | None = None,
    **options: str,
) -> DataFrame:
    """Change rows for ``(start, end]`` read from a database over JDBC.

    ``others`` are the table's non-key columns in table order. Extra JDBC
    options (driver, user, password, fetchsize, ...) pass through.
    """
    keys = keys_list(keys)
    if changes_table is None:
        opts = jdbc_options(table, keys, others, start, end, num_partitions)
        return _reader(spark, url, {**options, **opts}, query_timeout).load()
    log = _reader(spark, url, {**options, "dbtable": changes_table}, query_timeout).load()
    if start is not None and start >= 0:
        log = log.where(F.col(VERSION) > F.lit(start))
    current = _reader(spark, url, {**options, "dbtable": table}, query_timeout).load()
    return read_changes(log, current.select(*keys, *others), keys, start=start, end=end)


def jdbc_current_version(spark: SparkSession, url: str, query_timeout: int | None = None, **options: str) -> DataFrame:
    """One row: the database's current change-tracking version (NULL when tracking is off)."""
    return _reader(spark, url, {**options, "query": current_version_query()}, query_timeout).load()


def jdbc_min_valid_version(
    spark: SparkSession, url: str, table: str, query_timeout: int | None = None, **options: str
) -> DataFrame:
    """One row: the oldest cursor the database can still serve for ``table``."""
    return _reader(spark, url, {**options, "query": min_valid_version_query(table)}, query_timeout).load()
