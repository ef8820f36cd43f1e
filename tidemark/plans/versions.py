"""Version and batch planning jobs over a folder of the standard tables.

These answer the questions a feed asks before and while it runs: which
versions are pending after a cursor, where the next batch ends, how a whole
backlog splits into batches, and what the tracking settings say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.columns import OP, VERSION
from tidemark.operators import versions as ops
from tidemark.operators.attach import attach_rows
from tidemark.operators.batching import assign_batches as label_batches
from tidemark.operators.netting import distinct_entries, latest_versions
from tidemark.operators.settings import effective_settings
from tidemark.plans.common import settings_of, top_version, tracked
from tidemark.sources.tables import read_table


def _accounts_feed(spark: SparkSession, tables_dir: str):
    t = tracked(spark, tables_dir, "accounts")
    s = settings_of(spark, tables_dir, t)
    return t, s, latest_versions(t.log, t.keys, since=s.floor or 0)


def _logs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "accounts": read_table(spark, tables_dir, "account_changes"),
        "postings": read_table(spark, tables_dir, "posting_changes"),
    }


def pending_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions after the accounts retention floor that are some account's latest, with key counts."""
    t, s, latest = _accounts_feed(spark, tables_dir)
    return ops.pending_versions(latest, s.floor or 0)


def capped_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions one poll from the accounts retention floor hands out."""
    t, s, latest = _accounts_feed(spark, tables_dir)
    return ops.capped_versions(latest, s.floor or 0, s.max_changes)


def next_batch_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next batch end after cursors 0, the retention floor, M/2 and M of the accounts log."""
    t, s, _ = _accounts_feed(spark, tables_dir)
    latest = latest_versions(t.log, t.keys)
    m = top_version(t)
    cursors = sorted({0, s.floor or 0, m // 2, m})
    return ops.next_batch_end_table(latest, cursors, s.max_changes)


def current_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest committed version over both tracked tables' logs."""
    return ops.current_version(*_logs(spark, tables_dir).values())


def min_valid_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per settings row, the oldest cursor its retained history can serve."""
    settings = effective_settings(read_table(spark, tables_dir, "tracked_tables"), _logs(spark, tables_dir))
    return settings.select("table_name", "min_valid_version")


def tracked_table_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effective feed settings of each tracked table."""
    return effective_settings(read_table(spark, tables_dir, "tracked_tables"), _logs(spark, tables_dir))


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending account change labelled with the end of the batch that delivers it."""
    t, s, latest = _accounts_feed(spark, tables_dir)
    labelled = label_batches(latest, s.max_changes, s.floor or 0)
    return labelled.select(*t.keys, VERSION, "batch_end")


def next_batch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change rows of the single next batch after cursor M/2 of the accounts log."""
    t, s, _ = _accounts_feed(spark, tables_dir)
    c = top_version(t) // 2
    latest = latest_versions(t.log, t.keys, since=c)
    end = ops.next_batch_ends(latest, [c], s.max_changes)[c]
    batch = latest.where((F.col(VERSION) > F.lit(c)) & (F.col(VERSION) <= F.lit(end)))
    return attach_rows(batch, t.table, t.keys)


def changes_per_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version of the accounts log, its distinct entries by operation."""
    t = tracked(spark, tables_dir, "accounts")
    entries = distinct_entries(t.log, t.keys)

    def count_of(op: str):
        return F.count_if(F.col(OP) == F.lit(op)).cast("long")

    return entries.groupBy(VERSION).agg(
        count_of("I").alias("inserts"),
        count_of("U").alias("updates"),
        count_of("D").alias("deletes"),
        F.count(F.lit(1)).cast("long").alias("entries"),
    )


def most_changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty accounts with the most distinct logged versions."""
    t = tracked(spark, tables_dir, "accounts")
    per_key = (
        t.log.groupBy(*t.keys, VERSION)
        .agg(F.lit(1).alias("_one"))
        .groupBy(*t.keys)
        .agg(
            F.count(F.lit(1)).cast("long").alias("entries"),
            F.min(VERSION).alias("first_version"),
            F.max(VERSION).alias("last_version"),
        )
    )
    top = per_key.orderBy(F.desc("entries"), *t.keys).limit(20)
    rank = F.row_number().over(Window.orderBy(F.desc("entries"), *t.keys)).cast("int")
    return top.select(rank.alias("rank"), *t.keys, "entries", "first_version", "last_version")


def approx_changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of accounts with a log entry after the retention floor (1% standard error)."""
    t, s, _ = _accounts_feed(spark, tables_dir)
    after = t.log.where(F.col(VERSION) > F.lit(s.floor or 0))
    return after.agg(F.approx_count_distinct(t.keys[0], rsd=0.01).cast("double").alias("estimated_keys"))


def approx_version_boundaries(spark: SparkSession, tables_dir: str, parts: int = 16) -> DataFrame:
    """Versions that split the pending account changes into ``parts`` ranges of about equal size."""
    t, s, latest = _accounts_feed(spark, tables_dir)
    pending = latest.where(F.col(VERSION) > F.lit(s.floor or 0))
    probs = [i / parts for i in range(1, parts)]
    q = pending.agg(F.percentile_approx(VERSION, probs, 100_000).alias("q"))
    return q.select(F.posexplode("q").alias("pos", VERSION)).select(
        (F.col("pos") + 1).cast("int").alias("boundary"), F.col(VERSION).cast("long").alias(VERSION)
    )


def cross_table_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions whose transaction touched both tracked tables, with the distinct entries in each log.

    Such a transaction must land on the same side of a cut in every table's
    feed, which is why several tables are drained up to one shared version.
    """
    logs = _logs(spark, tables_dir)
    per_log = []
    for name, keys in (("accounts", ["account_id"]), ("postings", ["journal_id", "line_no"])):
        counts = distinct_entries(logs[name], keys).groupBy(VERSION).agg(F.count(F.lit(1)).cast("long").alias(f"{name[:-1]}_entries"))
        per_log.append(counts)
    return per_log[0].join(per_log[1], on=VERSION, how="inner").select(VERSION, "account_entries", "posting_entries")


# Reference SQL for the jobs above, over the standard tables registered as
# views under their own names. Each states the job's result without Spark.

_ACCOUNT_FEED = """
cfg AS (
  SELECT coalesce(
           (SELECT min_valid_version FROM tracked_tables WHERE table_name = 'accounts'),
           (SELECT min(SYS_CHANGE_VERSION) - 1 FROM account_changes)) AS c,
         coalesce((SELECT max_changes FROM tracked_tables WHERE table_name = 'accounts'), 1000) AS n,
         (SELECT max(SYS_CHANGE_VERSION) FROM account_changes) AS m
),
latest AS (
  SELECT account_id, max(SYS_CHANGE_VERSION) AS h, arg_max(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) AS op
  FROM account_changes GROUP BY account_id
)"""

_FLOOR_OF = """coalesce(t.min_valid_version,
           CASE t.table_name
             WHEN 'accounts' THEN (SELECT min(SYS_CHANGE_VERSION) - 1 FROM account_changes)
             WHEN 'postings' THEN (SELECT min(SYS_CHANGE_VERSION) - 1 FROM posting_changes)
           END)"""

PENDING_VERSIONS_SQL = f"""
WITH {_ACCOUNT_FEED}
SELECT h AS SYS_CHANGE_VERSION, count(*)::BIGINT AS changes
FROM latest WHERE h > (SELECT c FROM cfg) GROUP BY h
"""

CAPPED_VERSIONS_SQL = f"""
WITH {_ACCOUNT_FEED},
ranked AS (
  SELECT h, row_number() OVER (ORDER BY h) AS rn FROM latest WHERE h > (SELECT c FROM cfg)
)
SELECT DISTINCT h AS SYS_CHANGE_VERSION FROM ranked
WHERE (SELECT n FROM cfg) <= 0 OR rn <= (SELECT n FROM cfg)
"""

NEXT_BATCH_END_SQL = f"""
WITH {_ACCOUNT_FEED},
cursors AS (
  SELECT DISTINCT x AS c FROM (
    SELECT 0::BIGINT AS x UNION ALL SELECT c FROM cfg UNION ALL SELECT m // 2 FROM cfg UNION ALL SELECT m FROM cfg)
),
pending AS (
  SELECT cursors.c, l.h, row_number() OVER (PARTITION BY cursors.c ORDER BY l.h) AS rn
  FROM cursors JOIN latest l ON l.h > cursors.c
)
SELECT cursors.c AS cursor,
       coalesce(max(p.h) FILTER (WHERE (SELECT n FROM cfg) <= 0 OR p.rn <= (SELECT n FROM cfg)), cursors.c) AS batch_end
FROM cursors LEFT JOIN pending p ON p.c = cursors.c
GROUP BY cursors.c
"""

CURRENT_VERSION_SQL = """
SELECT max(v)::BIGINT AS current_version FROM (
  SELECT SYS_CHANGE_VERSION AS v FROM account_changes
  UNION ALL
  SELECT SYS_CHANGE_VERSION AS v FROM posting_changes)
"""

MIN_VALID_VERSION_SQL = f"""
SELECT t.table_name, {_FLOOR_OF} AS min_valid_version FROM tracked_tables t
"""

TRACKED_TABLE_SETTINGS_SQL = f"""
SELECT t.table_name, t.enabled,
       coalesce(t.max_changes, 1000)::INTEGER AS max_changes,
       coalesce(t.max_changes, 1000) > 0 AS capped,
       {_FLOOR_OF} AS min_valid_version,
       len(list_filter(t.key_columns, lambda k: trim(k) <> ''))::INTEGER AS key_count
FROM tracked_tables t
"""

# The greedy cut, one batch per step of a recursive query: from a cursor, the
# batch ends at the first version where the running count of pending keys
# reaches the cap, or at the last pending version.
ASSIGN_BATCHES_SQL = f"""
WITH RECURSIVE {_ACCOUNT_FEED},
pending AS (SELECT account_id, h FROM latest WHERE h > (SELECT c FROM cfg)),
cum AS (
  SELECT h, sum(k) OVER (ORDER BY h) AS s FROM (SELECT h, count(*) AS k FROM pending GROUP BY h)
),
cuts(be, sbe) AS (
  SELECT (SELECT c FROM cfg), 0::HUGEINT
  UNION ALL
  SELECT nxt.be, (SELECT s FROM cum WHERE cum.h = nxt.be)
  FROM (
    SELECT (SELECT CASE WHEN (SELECT n FROM cfg) <= 0 THEN max(h)
                        ELSE coalesce(min(h) FILTER (WHERE s >= cuts.sbe + (SELECT n FROM cfg)), max(h)) END
            FROM cum) AS be
    FROM cuts WHERE cuts.be < (SELECT max(h) FROM cum)
  ) nxt
)
SELECT p.account_id, p.h AS SYS_CHANGE_VERSION, (SELECT min(be) FROM cuts WHERE cuts.be >= p.h) AS batch_end
FROM pending p
"""

NEXT_BATCH_CHANGES_SQL = f"""
WITH {_ACCOUNT_FEED},
ranked AS (
  SELECT h, row_number() OVER (ORDER BY h) AS rn FROM latest WHERE h > (SELECT m // 2 FROM cfg)
),
e AS (
  SELECT max(h) FILTER (WHERE (SELECT n FROM cfg) <= 0 OR rn <= (SELECT n FROM cfg)) AS e FROM ranked
)
SELECT l.h AS SYS_CHANGE_VERSION, l.op AS SYS_CHANGE_OPERATION, l.account_id,
       a.owner_name, a.email, a.balance, a.currency, a.status, a.opened_on, a.updated_at, a.tags, a.notes, a.row_version
FROM latest l LEFT JOIN accounts a ON a.account_id = l.account_id
WHERE l.h > (SELECT m // 2 FROM cfg) AND l.h <= (SELECT e FROM e)
"""

CHANGES_PER_VERSION_SQL = """
SELECT v AS SYS_CHANGE_VERSION,
       count(*) FILTER (WHERE op = 'I')::BIGINT AS inserts,
       count(*) FILTER (WHERE op = 'U')::BIGINT AS updates,
       count(*) FILTER (WHERE op = 'D')::BIGINT AS deletes,
       count(*)::BIGINT AS entries
FROM (SELECT DISTINCT SYS_CHANGE_VERSION AS v, SYS_CHANGE_OPERATION AS op, account_id FROM account_changes)
GROUP BY v
"""

MOST_CHANGED_KEYS_SQL = """
WITH per AS (
  SELECT account_id, count(DISTINCT SYS_CHANGE_VERSION)::BIGINT AS entries,
         min(SYS_CHANGE_VERSION) AS first_version, max(SYS_CHANGE_VERSION) AS last_version
  FROM account_changes GROUP BY account_id
),
ranked AS (
  SELECT row_number() OVER (ORDER BY entries DESC, account_id)::INTEGER AS rank, * FROM per
)
SELECT rank, account_id, entries, first_version, last_version FROM ranked WHERE rank <= 20
"""

CROSS_TABLE_VERSIONS_SQL = """
WITH a AS (
  SELECT SYS_CHANGE_VERSION, count(*)::BIGINT AS account_entries
  FROM (SELECT DISTINCT SYS_CHANGE_VERSION, account_id FROM account_changes) GROUP BY SYS_CHANGE_VERSION
),
p AS (
  SELECT SYS_CHANGE_VERSION, count(*)::BIGINT AS posting_entries
  FROM (SELECT DISTINCT SYS_CHANGE_VERSION, journal_id, line_no FROM posting_changes) GROUP BY SYS_CHANGE_VERSION
)
SELECT a.SYS_CHANGE_VERSION, a.account_entries, p.posting_entries
FROM a JOIN p ON p.SYS_CHANGE_VERSION = a.SYS_CHANGE_VERSION
"""
