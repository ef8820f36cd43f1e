"""Change-row jobs over a folder of the standard tables.

Each job reads the change log and the current rows of a tracked table and
returns change rows or keys: which keys changed in a version range, with
which operation, and what their rows look like now.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.columns import OP, VERSION
from tidemark.operators.attach import entry_rows, tombstones
from tidemark.operators.layout import align_by_version, in_version_order
from tidemark.operators.netting import net_changes as net
from tidemark.operators.netting import read_changes, version_range as in_range
from tidemark.plans.common import settings_of, top_version, tracked, write_result


def read_changes_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts changed in ``(M/4, 3M/4]``, M the highest logged version: net change rows."""
    t = tracked(spark, tables_dir, "accounts")
    m = top_version(t)
    rows = read_changes(t.log, t.table, t.keys, start=m // 4, end=3 * m // 4)
    return write_result(rows, "read_changes_range")


def read_changes_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account changed since tracking began: net change rows."""
    t = tracked(spark, tables_dir, "accounts")
    return write_result(read_changes(t.log, t.table, t.keys, start=0), "read_changes_since")


def read_composite_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting lines changed since tracking began, keyed by (journal_id, line_no)."""
    t = tracked(spark, tables_dir, "postings")
    return read_changes(t.log, t.table, t.keys, start=0)


def change_row_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting change rows with the key declared as (line_no, journal_id), in that column order."""
    t = tracked(spark, tables_dir, "postings", keys=["line_no", "journal_id"])
    return read_changes(t.log, t.table, t.keys, start=0)


def _both_cursors(spark: SparkSession, tables_dir: str, operation: str) -> DataFrame:
    t = tracked(spark, tables_dir, "accounts")
    m = top_version(t)
    parts = [
        net(t.log, t.keys, since=s, operation=operation).select(F.lit(s).cast("long").alias("since"), VERSION, OP, *t.keys)
        for s in (0, m // 2)
    ]
    return reduce(DataFrame.unionByName, parts)


def net_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed account keys with net operation, since 0 and since M/2."""
    return _both_cursors(spark, tables_dir, "net")


def last_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed account keys with the operation of their last entry, since 0 and since M/2."""
    return _both_cursors(spark, tables_dir, "last")


def attach_entry_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct account change entry with the account's current row."""
    t = tracked(spark, tables_dir, "accounts")
    return entry_rows(t.log, t.table, t.keys)


def attach_entry_rows_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct posting change entry with the line's current row, matched on both key parts."""
    t = tracked(spark, tables_dir, "postings")
    return entry_rows(t.log, t.table, t.keys)


def delete_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose net change since tracking began is a delete, as key-only rows."""
    t = tracked(spark, tables_dir, "accounts")
    return tombstones(net(t.log, t.keys, since=0), t.keys)


def version_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account log entries in ``(M/4, M/2]`` and in ``(-inf, M/2]``, unnetted."""
    t = tracked(spark, tables_dir, "accounts")
    m = top_version(t)
    parts = [
        in_range(t.log, lower, m // 2).select(F.lit(lower).cast("long").alias("lower"), *t.log.columns)
        for lower in (m // 4, -1)
    ]
    return reduce(DataFrame.unionByName, parts)


def ordered_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account change rows since the retention floor, numbered in version then key order."""
    t = tracked(spark, tables_dir, "accounts")
    s = settings_of(spark, tables_dir, t)
    rows = read_changes(t.log, t.table, t.keys, start=s.floor if s.floor is not None else 0)
    return in_version_order(rows, t.keys)


def version_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account change rows since 0 laid out in 16 version-ordered partitions, written one file set per part."""
    t = tracked(spark, tables_dir, "accounts")
    rows = read_changes(t.log, t.table, t.keys, start=0)
    return align_by_version(rows, t.keys, 16)


def change_counts_by_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading (net, last) and operation, how many account keys changed in ``(M/4, 3M/4]``."""
    t = tracked(spark, tables_dir, "accounts")
    m = top_version(t)
    lo, hi = m // 4, 3 * m // 4
    both = (
        net(t.log, t.keys, since=lo, operation="net", end=hi)
        .select(F.lit("net").alias("mode"), OP)
        .unionByName(net(t.log, t.keys, since=lo, operation="last", end=hi).select(F.lit("last").alias("mode"), OP))
    )
    counts = both.groupBy("mode", OP).agg(F.count(F.lit(1)).alias("changes"))
    grid = spark.createDataFrame(
        [(mode, op) for mode in ("net", "last") for op in ("I", "U", "D")], f"mode string, {OP} string"
    )
    return grid.join(F.broadcast(counts), on=["mode", OP], how="left").select(
        "mode", OP, F.coalesce(F.col("changes"), F.lit(0)).cast("long").alias("changes")
    )


def journal_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting journal changed after the retention floor: its lines by net operation, and whether it was voided.

    A journal is voided when every changed line's net change is a delete and
    no live line of it is left, the way a whole journal is withdrawn in one
    transaction. Three aggregations on the journal, each combined on the map
    side, joined on the journal.
    """
    t = tracked(spark, tables_dir, "postings")
    s = settings_of(spark, tables_dir, t)
    floor = s.floor if s.floor is not None else 0
    lines = net(t.log, t.keys, since=floor)

    def lines_with(op: str):
        return F.count_if(F.col(OP) == F.lit(op)).cast("long")

    per_journal = lines.groupBy("journal_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        lines_with("I").alias("inserted"),
        lines_with("U").alias("updated"),
        lines_with("D").alias("deleted"),
    )
    span = in_range(t.log, floor, None).groupBy("journal_id").agg(
        F.min(VERSION).alias("first_version"), F.max(VERSION).alias("last_version")
    )
    live = t.table.groupBy("journal_id").agg(F.count(F.lit(1)).alias("_live"))
    voided = (F.col("deleted") == F.col("lines")) & F.col("_live").isNull()
    return (
        per_journal.join(span, on="journal_id", how="inner")
        .join(live, on="journal_id", how="left")
        .select("journal_id", "lines", "inserted", "updated", "deleted", "first_version", "last_version", voided.alias("voided"))
    )


# Reference SQL for the jobs above, over the standard tables registered as
# views under their own names. Each states the job's result without Spark.

_ACCOUNT_VALUES = "a.owner_name, a.email, a.balance, a.currency, a.status, a.opened_on, a.updated_at, a.tags, a.notes, a.row_version"
_POSTING_VALUES = "p.account_id, p.amount, p.side, p.memo, p.posted_at, p.value_date, p.cost_center"
_NET_OP = "CASE WHEN n.last_op = 'D' THEN 'D' WHEN n.first_op = 'I' THEN 'I' ELSE 'U' END"

READ_CHANGES_RANGE_SQL = f"""
WITH bounds AS (
  SELECT max(SYS_CHANGE_VERSION) // 4 AS s, 3 * max(SYS_CHANGE_VERSION) // 4 AS e FROM account_changes
),
entries AS (
  SELECT DISTINCT SYS_CHANGE_VERSION AS v, SYS_CHANGE_OPERATION AS op, account_id
  FROM account_changes WHERE SYS_CHANGE_VERSION > (SELECT s FROM bounds)
),
n AS (
  SELECT account_id, max(v) AS v, arg_max(op, v) AS last_op, arg_min(op, v) AS first_op
  FROM entries GROUP BY account_id
)
SELECT n.v AS SYS_CHANGE_VERSION, {_NET_OP} AS SYS_CHANGE_OPERATION, n.account_id, {_ACCOUNT_VALUES}
FROM n LEFT JOIN accounts a ON a.account_id = n.account_id
WHERE n.v <= (SELECT e FROM bounds)
"""

READ_CHANGES_SINCE_SQL = f"""
WITH entries AS (
  SELECT DISTINCT SYS_CHANGE_VERSION AS v, SYS_CHANGE_OPERATION AS op, account_id
  FROM account_changes WHERE SYS_CHANGE_VERSION > 0
),
n AS (
  SELECT account_id, max(v) AS v, arg_max(op, v) AS last_op, arg_min(op, v) AS first_op
  FROM entries GROUP BY account_id
)
SELECT n.v AS SYS_CHANGE_VERSION, {_NET_OP} AS SYS_CHANGE_OPERATION, n.account_id, {_ACCOUNT_VALUES}
FROM n LEFT JOIN accounts a ON a.account_id = n.account_id
"""

_POSTING_NET = """
WITH entries AS (
  SELECT DISTINCT SYS_CHANGE_VERSION AS v, SYS_CHANGE_OPERATION AS op, journal_id, line_no
  FROM posting_changes WHERE SYS_CHANGE_VERSION > 0
),
n AS (
  SELECT journal_id, line_no, max(v) AS v, arg_max(op, v) AS last_op, arg_min(op, v) AS first_op
  FROM entries GROUP BY journal_id, line_no
)
"""

READ_COMPOSITE_CHANGES_SQL = f"""{_POSTING_NET}
SELECT n.v AS SYS_CHANGE_VERSION, {_NET_OP} AS SYS_CHANGE_OPERATION, n.journal_id, n.line_no, {_POSTING_VALUES}
FROM n LEFT JOIN postings p ON p.journal_id = n.journal_id AND p.line_no = n.line_no
"""

CHANGE_ROW_LAYOUT_SQL = f"""{_POSTING_NET}
SELECT n.v AS SYS_CHANGE_VERSION, {_NET_OP} AS SYS_CHANGE_OPERATION, n.line_no, n.journal_id, {_POSTING_VALUES}
FROM n LEFT JOIN postings p ON p.journal_id = n.journal_id AND p.line_no = n.line_no
"""

_BOTH_CURSORS = """
WITH cuts AS (
  SELECT 0::BIGINT AS since UNION ALL SELECT max(SYS_CHANGE_VERSION) // 2 FROM account_changes
),
entries AS (
  SELECT DISTINCT SYS_CHANGE_VERSION AS v, SYS_CHANGE_OPERATION AS op, account_id FROM account_changes
),
n AS (
  SELECT cuts.since, e.account_id, max(e.v) AS v, arg_max(e.op, e.v) AS last_op, arg_min(e.op, e.v) AS first_op
  FROM cuts JOIN entries e ON e.v > cuts.since GROUP BY cuts.since, e.account_id
)
"""

NET_CHANGES_SQL = f"""{_BOTH_CURSORS}
SELECT n.since, n.v AS SYS_CHANGE_VERSION, {_NET_OP} AS SYS_CHANGE_OPERATION, n.account_id FROM n
"""

LAST_CHANGES_SQL = f"""{_BOTH_CURSORS}
SELECT n.since, n.v AS SYS_CHANGE_VERSION, n.last_op AS SYS_CHANGE_OPERATION, n.account_id FROM n
"""

ATTACH_ROWS_SQL = f"""
SELECT e.v AS SYS_CHANGE_VERSION, e.op AS SYS_CHANGE_OPERATION, e.account_id, {_ACCOUNT_VALUES}
FROM (SELECT DISTINCT SYS_CHANGE_VERSION AS v, SYS_CHANGE_OPERATION AS op, account_id FROM account_changes) e
LEFT JOIN accounts a ON a.account_id = e.account_id
"""

ATTACH_ROWS_COMPOSITE_SQL = f"""
SELECT e.v AS SYS_CHANGE_VERSION, e.op AS SYS_CHANGE_OPERATION, e.journal_id, e.line_no, {_POSTING_VALUES}
FROM (
  SELECT DISTINCT SYS_CHANGE_VERSION AS v, SYS_CHANGE_OPERATION AS op, journal_id, line_no FROM posting_changes
) e
LEFT JOIN postings p ON p.journal_id = e.journal_id AND p.line_no = e.line_no
"""

DELETE_TOMBSTONES_SQL = """
SELECT max(SYS_CHANGE_VERSION) AS SYS_CHANGE_VERSION, 'D' AS SYS_CHANGE_OPERATION, account_id
FROM account_changes WHERE SYS_CHANGE_VERSION > 0
GROUP BY account_id
HAVING arg_max(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) = 'D'
"""

VERSION_RANGE_SQL = """
WITH m AS (SELECT max(SYS_CHANGE_VERSION) AS m FROM account_changes)
SELECT (SELECT m // 4 FROM m) AS lower, c.*
FROM account_changes c
WHERE c.SYS_CHANGE_VERSION > (SELECT m // 4 FROM m) AND c.SYS_CHANGE_VERSION <= (SELECT m // 2 FROM m)
UNION ALL
SELECT -1::BIGINT AS lower, c.*
FROM account_changes c
WHERE c.SYS_CHANGE_VERSION <= (SELECT m // 2 FROM m)
"""

ORDERED_CHANGES_SQL = f"""
WITH floor AS (
  SELECT coalesce(
    (SELECT min_valid_version FROM tracked_tables WHERE table_name = 'accounts'),
    (SELECT min(SYS_CHANGE_VERSION) - 1 FROM account_changes)) AS s
),
entries AS (
  SELECT DISTINCT SYS_CHANGE_VERSION AS v, SYS_CHANGE_OPERATION AS op, account_id
  FROM account_changes WHERE SYS_CHANGE_VERSION > (SELECT s FROM floor)
),
n AS (
  SELECT account_id, max(v) AS v, arg_max(op, v) AS last_op, arg_min(op, v) AS first_op
  FROM entries GROUP BY account_id
)
SELECT row_number() OVER (ORDER BY n.v, n.account_id) AS seq,
       n.v AS SYS_CHANGE_VERSION, {_NET_OP} AS SYS_CHANGE_OPERATION, n.account_id, {_ACCOUNT_VALUES}
FROM n LEFT JOIN accounts a ON a.account_id = n.account_id
"""

CHANGE_COUNTS_BY_OPERATION_SQL = """
WITH bounds AS (
  SELECT max(SYS_CHANGE_VERSION) // 4 AS s, 3 * max(SYS_CHANGE_VERSION) // 4 AS e FROM account_changes
),
entries AS (
  SELECT DISTINCT SYS_CHANGE_VERSION AS v, SYS_CHANGE_OPERATION AS op, account_id
  FROM account_changes WHERE SYS_CHANGE_VERSION > (SELECT s FROM bounds)
),
n AS (
  SELECT account_id, max(v) AS v, arg_max(op, v) AS last_op, arg_min(op, v) AS first_op
  FROM entries GROUP BY account_id
),
kept AS (SELECT * FROM n WHERE v <= (SELECT e FROM bounds)),
modes AS (
  SELECT 'net' AS mode, CASE WHEN last_op = 'D' THEN 'D' WHEN first_op = 'I' THEN 'I' ELSE 'U' END AS op FROM kept
  UNION ALL
  SELECT 'last' AS mode, last_op AS op FROM kept
),
grid AS (
  SELECT m.mode, o.op FROM (VALUES ('net'), ('last')) m(mode), (VALUES ('I'), ('U'), ('D')) o(op)
)
SELECT grid.mode, grid.op AS SYS_CHANGE_OPERATION, count(modes.op)::BIGINT AS changes
FROM grid LEFT JOIN modes ON modes.mode = grid.mode AND modes.op = grid.op
GROUP BY grid.mode, grid.op
"""

JOURNAL_CHANGE_SUMMARY_SQL = """
WITH floor AS (
  SELECT coalesce(
    (SELECT min_valid_version FROM tracked_tables WHERE table_name = 'postings'),
    (SELECT min(SYS_CHANGE_VERSION) - 1 FROM posting_changes)) AS s
),
entries AS (
  SELECT * FROM posting_changes WHERE SYS_CHANGE_VERSION > (SELECT s FROM floor)
),
lines AS (
  SELECT journal_id, line_no,
         CASE WHEN arg_max(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) = 'D' THEN 'D'
              WHEN arg_min(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) = 'I' THEN 'I' ELSE 'U' END AS op
  FROM entries GROUP BY journal_id, line_no
),
per_journal AS (
  SELECT journal_id, count(*)::BIGINT AS lines,
         count(*) FILTER (WHERE op = 'I')::BIGINT AS inserted,
         count(*) FILTER (WHERE op = 'U')::BIGINT AS updated,
         count(*) FILTER (WHERE op = 'D')::BIGINT AS deleted
  FROM lines GROUP BY journal_id
),
span AS (
  SELECT journal_id, min(SYS_CHANGE_VERSION) AS first_version, max(SYS_CHANGE_VERSION) AS last_version
  FROM entries GROUP BY journal_id
)
SELECT j.journal_id, j.lines, j.inserted, j.updated, j.deleted, s.first_version, s.last_version,
       j.deleted = j.lines AND j.journal_id NOT IN (SELECT journal_id FROM postings) AS voided
FROM per_journal j JOIN span s ON s.journal_id = j.journal_id
"""
