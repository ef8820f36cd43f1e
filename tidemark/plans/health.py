"""Log health and consumer bookkeeping jobs over a folder of the standard tables.

Before a feed runs, these jobs check the declared keys, the change logs'
defects and the consumers' cursors; after a batch, they advance the cursors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.columns import OP, VERSION
from tidemark.operators import cursors as cur
from tidemark.operators import diagnostics as diag
from tidemark.operators.batching import plan_batches, version_histogram
from tidemark.operators.keys import column_catalog, validate_keys
from tidemark.operators.netting import latest_versions
from tidemark.operators.settings import effective_settings
from tidemark.session import fresh_dir
from tidemark.sources.tables import SCHEMAS, TRACKED, read_table, table_schema


def _logs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, spec.log) for name, spec in TRACKED.items()}


def _settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effective_settings(read_table(spark, tables_dir, "tracked_tables"), _logs(spark, tables_dir))


def validate_key_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared key element of every settings row, resolved against the known tables."""
    tracked = read_table(spark, tables_dir, "tracked_tables")
    catalog = column_catalog(spark, {name: table_schema(spark, tables_dir, name).fieldNames() for name in TRACKED})
    return validate_keys(tracked, catalog)


def duplicate_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log entries stored more than once per version and key, in both logs."""
    parts = [
        diag.duplicate_entries(log, TRACKED[name].keys).select(F.lit(name).alias("table_name"), "*")
        for name, log in _logs(spark, tables_dir).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def late_landed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that became visible after an entry of a higher version, in both logs."""
    parts = []
    for name, log in _logs(spark, tables_dir).items():
        keys = list(TRACKED[name].keys)
        late = diag.late_entries(log, keys)
        parts.append(
            late.select(
                F.lit(name).alias("table_name"), VERSION, OP, diag.key_array(keys).alias("key"), "landed_at", "overtaken_at"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def log_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of defect counts per change log."""
    floors = {r["table_name"]: r["min_valid_version"] for r in _settings(spark, tables_dir).collect()}
    parts = [
        diag.log_health(log, TRACKED[name].keys, floors.get(name)).select(F.lit(name).alias("table_name"), "*")
        for name, log in _logs(spark, tables_dir).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def inconsistent_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net account changes whose operation disagrees with the current accounts table."""
    log = read_table(spark, tables_dir, "account_changes")
    table = read_table(spark, tables_dir, "accounts")
    return diag.inconsistent_rows(log, table, ["account_id"])


def stale_cursor_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers whose cursor lies below their table's retention floor."""
    history = read_table(spark, tables_dir, "feed_cursors")
    return cur.stale_cursors(cur.latest_cursors(history), _settings(spark, tables_dir))


def _consumer_plans(spark: SparkSession, tables_dir: str):
    """Latest cursors of consumers of tracked tables and a batch plan per table."""
    history = read_table(spark, tables_dir, "feed_cursors")
    cursors = cur.latest_cursors(history).where(F.col("table_name").isin(list(TRACKED))).collect()
    settings = {r["table_name"]: r for r in _settings(spark, tables_dir).collect()}
    logs = _logs(spark, tables_dir)
    out = {}
    for name in TRACKED:
        mine = [r for r in cursors if r["table_name"] == name]
        if not mine:
            continue
        latest = latest_versions(logs[name], TRACKED[name].keys, since=min(int(r["cursor"]) for r in mine))
        cap = settings[name]["max_changes"] if name in settings else None
        plan = plan_batches(version_histogram(latest), [r["cursor"] for r in mine], cap)
        top = logs[name].agg(F.max(VERSION)).collect()[0][0]
        out[name] = (mine, plan, top, settings.get(name))
    return out


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer of a tracked table trails it: keys, versions and batches pending."""
    rows = []
    for name, (mine, plan, top, _) in _consumer_plans(spark, tables_dir).items():
        for r in mine:
            p = plan.starts[int(r["cursor"])]
            rows.append((r["consumer"], name, int(r["cursor"]), top, p.pending, p.versions, p.batches))
    return spark.createDataFrame(
        rows,
        "consumer string, table_name string, cursor bigint, current_version bigint, "
        "pending_keys bigint, pending_versions bigint, pending_batches bigint",
    )


def commit_consumer_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advance every consumer of a tracked table past its next batch and upsert the cursor table.

    Stale consumers (cursor below the retention floor) keep their cursor.
    The commits are appended to a cursor history and upserted into a
    latest-cursor table, one row per consumer and table, which is returned.
    """
    now = cur.commit_time()
    rows = []
    for name, (mine, plan, _, st) in _consumer_plans(spark, tables_dir).items():
        floor = st["min_valid_version"] if st is not None else None
        for r in mine:
            c = int(r["cursor"])
            p = plan.starts[c]
            if floor is not None and c < floor:
                rows.append((r["consumer"], name, c, "stale", now))
            elif p.pending:
                rows.append((r["consumer"], name, p.first_end, "advanced", now))
            else:
                rows.append((r["consumer"], name, c, "idle", now))
    commits = spark.createDataFrame(
        rows, "consumer string, table_name string, last_version bigint, status string, committed_at timestamp"
    )
    store = cur.CursorStore(spark, fresh_dir(spark, "cursors"))
    return store.commit(commits)


def reinserted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts deleted and inserted again, with how often, and whether they are live now.

    In a valid log an insert follows a delete unless it is the key's first
    entry, so the re-inserts are the inserts minus one when the first entry
    is an insert. That is one aggregation per key over the distinct entries,
    combined on the map side, with no per-key window over a key's history.
    """
    log = read_table(spark, tables_dir, "account_changes")
    entries = log.groupBy(VERSION, OP, "account_id").agg(F.lit(1).alias("_one"))
    inserts = F.count_if(F.col(OP) == F.lit("I"))
    first_is_insert = F.min_by(OP, F.col(VERSION)) == F.lit("I")
    per_key = entries.groupBy("account_id").agg(
        (inserts - F.when(first_is_insert, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("reinserts"),
        F.max(VERSION).alias("last_version"),
        (F.max_by(OP, F.col(VERSION)) != F.lit("D")).alias("live"),
    )
    return per_key.where(F.col("reinserts") > 0).select("account_id", "reinserts", "last_version", "live")


def daily_change_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct log entries landed per UTC day, per tracked table and operation."""
    parts = []
    for name, log in _logs(spark, tables_dir).items():
        keys = list(TRACKED[name].keys)
        # The day of the instant in UTC, whatever the session's time zone.
        zone = spark.conf.get("spark.sql.session.timeZone")
        day = F.to_date(F.to_utc_timestamp(F.col("landed_at"), zone)).alias("landed_on")
        entries = log.select(VERSION, OP, *keys, "landed_at").distinct()
        parts.append(
            entries.groupBy(day, OP)
            .agg(F.count(F.lit(1)).cast("long").alias("entries"))
            .select(F.lit(name).alias("table_name"), "landed_on", OP, "entries")
        )
    return reduce(DataFrame.unionByName, parts)


# Reference SQL for the jobs above, over the standard tables registered as
# views under their own names. Each states the job's result without Spark.

_KNOWN_COLUMNS = ", ".join(f"('{t}', '{c}')" for t in TRACKED for c in SCHEMAS[t].fieldNames())

VALIDATE_KEY_COLUMNS_SQL = f"""
WITH cols(table_name, column_name) AS (VALUES {_KNOWN_COLUMNS}),
elems AS (
  SELECT t.table_name, r.i::INTEGER AS position, t.key_columns[r.i] AS declared
  FROM tracked_tables t, range(1, len(t.key_columns) + 1) r(i)
  UNION ALL
  SELECT table_name, 0 AS position, NULL AS declared FROM tracked_tables WHERE len(key_columns) = 0
),
matched AS (
  SELECT e.*,
         trim(coalesce(e.declared, '')) = '' AS blank,
         e.table_name IN (SELECT table_name FROM cols) AS known,
         (SELECT min(c.column_name) FROM cols c
           WHERE c.table_name = e.table_name AND lower(c.column_name) = lower(trim(e.declared))) AS col
  FROM elems e
),
usable AS (
  SELECT *, CASE WHEN position > 0 AND NOT blank AND known THEN col END AS resolved FROM matched
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, resolved ORDER BY position) AS nth FROM usable
)
SELECT table_name, position, declared, resolved,
       CASE WHEN position = 0 THEN 'no_key'
            WHEN blank THEN 'empty_name'
            WHEN NOT known THEN 'missing_table'
            WHEN resolved IS NULL THEN 'missing_column'
            WHEN nth > 1 THEN 'duplicate'
            ELSE 'ok' END AS status
FROM ranked
"""

DUPLICATE_LOG_ENTRIES_SQL = """
SELECT 'accounts' AS table_name, SYS_CHANGE_VERSION, [account_id] AS key, count(*)::BIGINT AS copies,
       count(DISTINCT SYS_CHANGE_OPERATION) > 1 OR count(DISTINCT landed_at) > 1 AS conflicting
FROM account_changes GROUP BY SYS_CHANGE_VERSION, account_id HAVING count(*) > 1
UNION ALL
SELECT 'postings', SYS_CHANGE_VERSION, [journal_id, line_no], count(*)::BIGINT,
       count(DISTINCT SYS_CHANGE_OPERATION) > 1 OR count(DISTINCT landed_at) > 1
FROM posting_changes GROUP BY SYS_CHANGE_VERSION, journal_id, line_no HAVING count(*) > 1
"""

_LATE = """
{name}_entries AS (SELECT DISTINCT * FROM {log}),
{name}_after AS (
  SELECT v, min(m) OVER (ORDER BY v DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken
  FROM (SELECT SYS_CHANGE_VERSION AS v, min(landed_at) AS m FROM {name}_entries GROUP BY SYS_CHANGE_VERSION)
),
{name}_late AS (
  SELECT e.*, a.overtaken AS overtaken_at FROM {name}_entries e JOIN {name}_after a ON a.v = e.SYS_CHANGE_VERSION
  WHERE a.overtaken < e.landed_at
)"""

LATE_LANDED_CHANGES_SQL = f"""
WITH {_LATE.format(name="acc", log="account_changes")},
{_LATE.format(name="pst", log="posting_changes")}
SELECT 'accounts' AS table_name, SYS_CHANGE_VERSION, SYS_CHANGE_OPERATION, [account_id] AS key, landed_at, overtaken_at
FROM acc_late
UNION ALL
SELECT 'postings', SYS_CHANGE_VERSION, SYS_CHANGE_OPERATION, [journal_id, line_no], landed_at, overtaken_at
FROM pst_late
"""

_HEALTH = """
SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {log})::BIGINT AS rows,
       (SELECT count(*) FROM {name}_entries)::BIGINT AS entries,
       ((SELECT count(*) FROM {log}) - (SELECT count(*) FROM {name}_entries))::BIGINT AS repeated,
       (SELECT count(*) FROM (SELECT 1 FROM {name}_entries GROUP BY SYS_CHANGE_VERSION, {keys} HAVING count(*) > 1))::BIGINT
         AS conflicting_keys,
       (SELECT count(*) FROM {name}_late)::BIGINT AS late,
       coalesce((SELECT count(*) FROM {name}_entries
                 WHERE SYS_CHANGE_VERSION <= (SELECT f FROM floors WHERE table_name = '{table}')), 0)::BIGINT AS below_floor,
       (SELECT max(SYS_CHANGE_VERSION) FROM {log}) AS max_version,
       (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {log}))::BIGINT AS keys"""

LOG_HEALTH_REPORT_SQL = f"""
WITH {_LATE.format(name="acc", log="account_changes")},
{_LATE.format(name="pst", log="posting_changes")},
floors AS (
  SELECT t.table_name,
         coalesce(t.min_valid_version,
                  CASE t.table_name
                    WHEN 'accounts' THEN (SELECT min(SYS_CHANGE_VERSION) - 1 FROM account_changes)
                    WHEN 'postings' THEN (SELECT min(SYS_CHANGE_VERSION) - 1 FROM posting_changes) END) AS f
  FROM tracked_tables t
)
{_HEALTH.format(table="accounts", log="account_changes", name="acc", keys="account_id")}
UNION ALL
{_HEALTH.format(table="postings", log="posting_changes", name="pst", keys="journal_id, line_no")}
"""

INCONSISTENT_CHANGE_ROWS_SQL = """
WITH n AS (
  SELECT account_id, max(SYS_CHANGE_VERSION) AS v,
         CASE WHEN arg_max(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) = 'D' THEN 'D'
              WHEN arg_min(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) = 'I' THEN 'I' ELSE 'U' END AS op
  FROM account_changes WHERE SYS_CHANGE_VERSION > 0 GROUP BY account_id
),
flagged AS (
  SELECT n.*, n.account_id IN (SELECT account_id FROM accounts) AS present FROM n
)
SELECT v AS SYS_CHANGE_VERSION, op AS SYS_CHANGE_OPERATION, account_id,
       CASE WHEN op = 'D' THEN 'deleted_but_present' ELSE 'live_but_absent' END AS problem
FROM flagged WHERE (op = 'D' AND present) OR (op <> 'D' AND NOT present)
"""

_CURSORS = """
commits AS (
  SELECT DISTINCT consumer, table_name, coalesce(last_version, 0) AS lv, committed_at FROM feed_cursors
),
latest_cursor AS (
  SELECT consumer, table_name, lv AS cursor FROM (
    SELECT *, row_number() OVER (PARTITION BY consumer, table_name ORDER BY committed_at DESC, lv DESC) AS rn
    FROM commits) WHERE rn = 1
),
floors AS (
  SELECT t.table_name,
         coalesce(t.min_valid_version,
                  CASE t.table_name
                    WHEN 'accounts' THEN (SELECT min(SYS_CHANGE_VERSION) - 1 FROM account_changes)
                    WHEN 'postings' THEN (SELECT min(SYS_CHANGE_VERSION) - 1 FROM posting_changes) END) AS f,
         coalesce(t.max_changes, 1000) AS n
  FROM tracked_tables t
)"""

STALE_CURSOR_CHECK_SQL = f"""
WITH {_CURSORS}
SELECT c.consumer, c.table_name, c.cursor, f.f AS min_valid_version, c.cursor < f.f AS stale
FROM latest_cursor c LEFT JOIN floors f ON f.table_name = c.table_name
"""

CONSUMER_LAG_SQL = f"""
WITH RECURSIVE {_CURSORS},
cons AS (SELECT * FROM latest_cursor WHERE table_name IN ('accounts', 'postings')),
latest AS (
  SELECT 'accounts' AS t, max(SYS_CHANGE_VERSION) AS h FROM account_changes GROUP BY account_id
  UNION ALL
  SELECT 'postings', max(SYS_CHANGE_VERSION) FROM posting_changes GROUP BY journal_id, line_no
),
hist AS (SELECT t, h, count(*) AS k FROM latest GROUP BY t, h),
cum AS (
  SELECT c.consumer, c.table_name, h.h, h.k, sum(h.k) OVER (PARTITION BY c.consumer, c.table_name ORDER BY h.h) AS s
  FROM cons c JOIN hist h ON h.t = c.table_name AND h.h > c.cursor
),
cuts(consumer, table_name, be, sbe, nb) AS (
  SELECT consumer, table_name, cursor, 0::HUGEINT, 0 FROM cons
  UNION ALL
  SELECT x.consumer, x.table_name, x.be,
         (SELECT s FROM cum WHERE cum.consumer = x.consumer AND cum.table_name = x.table_name AND cum.h = x.be), x.nb
  FROM (
    SELECT cuts.consumer, cuts.table_name, cuts.nb + 1 AS nb,
           (SELECT CASE WHEN f.n <= 0 THEN max(cum.h)
                        ELSE coalesce(min(cum.h) FILTER (WHERE cum.s >= cuts.sbe + f.n), max(cum.h)) END
            FROM cum, floors f
            WHERE cum.consumer = cuts.consumer AND cum.table_name = cuts.table_name AND f.table_name = cuts.table_name
            GROUP BY f.n) AS be
    FROM cuts
    WHERE cuts.be < (SELECT max(h) FROM cum WHERE cum.consumer = cuts.consumer AND cum.table_name = cuts.table_name)
  ) x
)
SELECT c.consumer, c.table_name, c.cursor,
       (SELECT max(h) FROM hist WHERE hist.t = c.table_name) AS current_version,
       coalesce((SELECT sum(k) FROM cum WHERE cum.consumer = c.consumer AND cum.table_name = c.table_name), 0)::BIGINT
         AS pending_keys,
       (SELECT count(*) FROM cum WHERE cum.consumer = c.consumer AND cum.table_name = c.table_name)::BIGINT
         AS pending_versions,
       (SELECT max(nb) FROM cuts WHERE cuts.consumer = c.consumer AND cuts.table_name = c.table_name)::BIGINT
         AS pending_batches
FROM cons c
"""

REINSERTED_KEYS_SQL = """
WITH e AS (SELECT DISTINCT SYS_CHANGE_VERSION AS v, SYS_CHANGE_OPERATION AS op, account_id FROM account_changes),
k AS (
  SELECT account_id,
         (count(*) FILTER (WHERE op = 'I') - CASE WHEN arg_min(op, v) = 'I' THEN 1 ELSE 0 END)::BIGINT AS reinserts,
         max(v) AS last_version,
         arg_max(op, v) <> 'D' AS live
  FROM e GROUP BY account_id
)
SELECT account_id, reinserts, last_version, live FROM k WHERE reinserts > 0
"""

DAILY_CHANGE_VOLUME_SQL = """
SELECT 'accounts' AS table_name, CAST(timezone('UTC', landed_at) AS DATE) AS landed_on, SYS_CHANGE_OPERATION,
       count(*)::BIGINT AS entries
FROM (SELECT DISTINCT * FROM account_changes) GROUP BY ALL
UNION ALL
SELECT 'postings', CAST(timezone('UTC', landed_at) AS DATE), SYS_CHANGE_OPERATION, count(*)::BIGINT
FROM (SELECT DISTINCT * FROM posting_changes) GROUP BY ALL
"""
