"""Feed jobs over a folder of the standard tables: drains, streams, resumes and replicas.

Each job lands or streams the changes of a tracked table under a fresh
folder in the session's shared folder and returns what was delivered.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.columns import OP, VERSION
from tidemark.operators import cursors as cur
from tidemark.operators.attach import attach_rows
from tidemark.operators.batching import plan_batches, version_histogram
from tidemark.operators.diagnostics import key_array
from tidemark.operators.netting import latest_versions
from tidemark.operators.settings import FeedSettings, feed_settings
from tidemark.session import fresh_dir
from tidemark.sources.tables import SCHEMAS, TRACKED, read_table, table_path, table_schema
from tidemark.streaming.feed import deliver_batches, parquet_batch_sink, read_change_stream, read_parquet_sink
from tidemark.streaming.landing import MANIFEST_COLUMNS, drain, read_landed, read_manifest
from tidemark.streaming.source import FeedSource
from tidemark.streaming.watch import watch_changes

log = logging.getLogger(__name__)


def feed_source(spark: SparkSession, tables_dir: str, name: str) -> FeedSource:
    """The tracked table ``name`` of the folder as a feed source."""
    spec = TRACKED[name]
    return FeedSource.from_paths(
        spark,
        name,
        table_path(tables_dir, spec.log),
        table_path(tables_dir, spec.table),
        list(spec.keys),
        SCHEMAS[spec.log],
        table_schema(spark, tables_dir, spec.table),
    )


def source_settings(spark: SparkSession, tables_dir: str, source: FeedSource) -> FeedSettings:
    """The source's tracking settings; refuses a table whose declared key does not resolve."""
    tracked = read_table(spark, tables_dir, "tracked_tables")
    s = feed_settings(tracked, source.name, source.table_schema.fieldNames(), source.read_log())
    if s.keys != source.keys:
        raise ValueError(f"{source.name}: declared key {s.keys} differs from the feed's key {source.keys}")
    return s


def _landed_feed(spark: SparkSession, tables_dir: str, name: str) -> tuple[FeedSource, str]:
    source = feed_source(spark, tables_dir, name)
    s = source_settings(spark, tables_dir, source)
    feed_dir = fresh_dir(spark, f"{name}-feed")
    drain(source, feed_dir, max_changes=s.max_changes, start=s.floor or 0, floor=s.floor)
    return source, feed_dir


def drain_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every pending account change from the retention floor as soft-capped batches; return them."""
    source, feed_dir = _landed_feed(spark, tables_dir, "accounts")
    return read_landed(spark, feed_dir, source)


def batch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest a full drain of account changes writes beside its batches."""
    _, feed_dir = _landed_feed(spark, tables_dir, "accounts")
    return read_manifest(spark, feed_dir).select(*MANIFEST_COLUMNS)


def _streamed(spark: SparkSession, tables_dir: str, name: str, read_each: bool = False) -> DataFrame:
    """Land the table's pending changes, then deliver them in whole batches through a checkpointed stream."""
    source, feed_dir = _landed_feed(spark, tables_dir, name)
    out_dir = os.path.join(feed_dir, "delivered")
    checkpoint = os.path.join(feed_dir, "checkpoint")
    deliver_batches(spark, feed_dir, source, parquet_batch_sink(out_dir), checkpoint, refresh=True, read_each=read_each)
    return read_parquet_sink(spark, out_dir, source)


def stream_account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account change feed delivered as a resumable stream of whole-version batches, each with its own read of accounts."""
    source = feed_source(spark, tables_dir, "accounts")
    return _streamed(spark, tables_dir, "accounts", read_each=True).select(*source.change_schema.fieldNames())


def stream_posting_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posting-line change feed delivered as a stream, with each row's batch end."""
    source = feed_source(spark, tables_dir, "postings")
    return _streamed(spark, tables_dir, "postings").select("batch_end", *source.change_schema.fieldNames())


def read_landed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed account batches read back as a file stream with their declared schema."""
    source, feed_dir = _landed_feed(spark, tables_dir, "accounts")
    out_dir = os.path.join(feed_dir, "read-back")
    query = (
        read_change_stream(spark, feed_dir, source)
        .writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(feed_dir, "reader-checkpoint"))
        .trigger(availableNow=True)
        .start(out_dir)
    )
    query.awaitTermination()
    schema = read_change_stream(spark, feed_dir, source).schema
    return spark.read.schema(schema).parquet(out_dir).drop("batch_start")


def drain_all_tracked_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain accounts and postings up to one shared version, each into its own folder with its own cursor."""
    sources = {name: feed_source(spark, tables_dir, name) for name in TRACKED}
    logs = [s.read_log().select(VERSION) for s in sources.values()]
    end = reduce(DataFrame.unionByName, logs).agg(F.max(VERSION)).collect()[0][0]
    base = fresh_dir(spark, "all-tables")

    def landed(name: str) -> DataFrame:
        source, feed_dir = sources[name], os.path.join(base, name)
        s = source_settings(spark, tables_dir, source)
        drain(source, feed_dir, max_changes=s.max_changes, start=s.floor or 0, floor=s.floor, end=end)
        rows = read_landed(spark, feed_dir, source)
        return rows.select(F.lit(name).alias("table_name"), "batch_end", VERSION, OP, key_array(source.keys).alias("key"))

    # The feeds share nothing but the end version, so one fills the cores that another leaves idle.
    with ThreadPoolExecutor(len(sources)) as pool:
        parts = [pool.submit(inheritable_thread_target(spark)(landed), name) for name in sources]
    return reduce(DataFrame.unionByName, [p.result() for p in parts])


def resume_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue every accounts consumer's feed after its stored cursor; stale consumers are refused.

    All consumers are planned in one pass over the version histogram; each
    change is labelled with the batch end of every consumer it is pending
    for. Stale consumers are reported as errors and written beside the
    result; their cursors are left alone.
    """
    source = feed_source(spark, tables_dir, "accounts")
    s = source_settings(spark, tables_dir, source)
    history = read_table(spark, tables_dir, "feed_cursors").where(F.col("table_name") == F.lit("accounts"))
    consumers = cur.latest_cursors(history).collect()
    floor = s.floor
    stale = [r for r in consumers if floor is not None and r["cursor"] < floor]
    live = [r for r in consumers if not (floor is not None and r["cursor"] < floor)]
    out_dir = fresh_dir(spark, "resume")
    if stale:
        log.error("stale consumers refused: %s", ", ".join(f"{r['consumer']}@{r['cursor']}" for r in stale))
        spark.createDataFrame(
            [(r["consumer"], int(r["cursor"]), floor) for r in stale], "consumer string, cursor bigint, min_valid_version bigint"
        ).write.parquet(os.path.join(out_dir, "stale"))
    if not live:
        lead = [T.StructField("consumer", T.StringType()), T.StructField("batch_end", T.LongType())]
        return spark.createDataFrame([], T.StructType(lead + source.change_schema.fields))
    latest = latest_versions(source.read_log(), source.keys, since=min(int(r["cursor"]) for r in live))
    plan = plan_batches(version_histogram(latest), [r["cursor"] for r in live], s.max_changes)
    who = spark.createDataFrame([(r["consumer"], int(r["cursor"])) for r in live], "consumer string, start bigint")
    labels = plan.labels.join(F.broadcast(who), on="start").select("consumer", VERSION, "batch_end")
    labelled = latest.join(labels, on=VERSION, how="inner")
    rows = attach_rows(labelled, source.read_table(), source.keys, lead=["consumer", "batch_end"])
    rows.write.parquet(os.path.join(out_dir, "rows"))
    return spark.read.schema(rows.schema).parquet(os.path.join(out_dir, "rows"))


def watch_changes_continuously(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll the account change log with a streaming query and land new batches on every trigger."""
    source = feed_source(spark, tables_dir, "accounts")
    s = source_settings(spark, tables_dir, source)
    feed_dir = fresh_dir(spark, "watch")
    query, _ = watch_changes(
        spark,
        source,
        tables_dir,
        f"{TRACKED['accounts'].log}.parquet",
        SCHEMAS[TRACKED["accounts"].log],
        feed_dir,
        os.path.join(feed_dir, "checkpoint"),
        max_changes=s.max_changes,
        start=s.floor or 0,
        floor=s.floor,
    )
    query.awaitTermination()
    return read_landed(spark, feed_dir, source)


__all__ = [
    "batch_manifest",
    "drain_all_tracked_tables",
    "drain_changes",
    "feed_source",
    "read_landed_feed",
    "resume_changes",
    "source_settings",
    "stream_account_changes",
    "stream_posting_changes",
    "watch_changes_continuously",
]


# Reference SQL for the jobs above, over the standard tables registered as
# views under their own names. Each states the job's result without Spark:
# a recursive query cuts the batches one at a time, each ending at the first
# version where the running count of pending keys reaches the cap.

_ACCOUNT_VALUES = "a.owner_name, a.email, a.balance, a.currency, a.status, a.opened_on, a.updated_at, a.tags, a.notes, a.row_version"
_POSTING_VALUES = "p.account_id, p.amount, p.side, p.memo, p.posted_at, p.value_date, p.cost_center"

_FEED_BATCHES = """
cfg AS (
  SELECT coalesce(
           (SELECT min_valid_version FROM tracked_tables WHERE table_name = '{table}'),
           (SELECT min(SYS_CHANGE_VERSION) - 1 FROM {log})) AS c,
         coalesce((SELECT max_changes FROM tracked_tables WHERE table_name = '{table}'), 1000) AS n
),
pending AS (
  SELECT {keys}, max(SYS_CHANGE_VERSION) AS h, arg_max(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) AS op
  FROM {log} GROUP BY {keys} HAVING max(SYS_CHANGE_VERSION) > (SELECT c FROM cfg)
),
cum AS (SELECT h, sum(k) OVER (ORDER BY h) AS s FROM (SELECT h, count(*) AS k FROM pending GROUP BY h)),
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
),
ranges AS (SELECT lag(be) OVER (ORDER BY be) AS batch_start, be AS batch_end FROM cuts),
labelled AS (
  SELECT r.batch_start, r.batch_end, p.*
  FROM pending p JOIN ranges r ON r.batch_end = (SELECT min(be) FROM cuts WHERE cuts.be >= p.h)
)"""

_ACCOUNT_BATCHES = _FEED_BATCHES.format(table="accounts", log="account_changes", keys="account_id")
_POSTING_BATCHES = _FEED_BATCHES.format(table="postings", log="posting_changes", keys="journal_id, line_no")

DRAIN_CHANGES_SQL = f"""
WITH RECURSIVE {_ACCOUNT_BATCHES}
SELECT l.batch_start, l.batch_end, l.h AS SYS_CHANGE_VERSION, l.op AS SYS_CHANGE_OPERATION, l.account_id, {_ACCOUNT_VALUES}
FROM labelled l LEFT JOIN accounts a ON a.account_id = l.account_id
"""

BATCH_MANIFEST_SQL = f"""
WITH RECURSIVE {_ACCOUNT_BATCHES}
SELECT batch_start, batch_end, count(DISTINCT h)::BIGINT AS versions, count(*)::BIGINT AS changes,
       CASE WHEN (SELECT n FROM cfg) > 0 THEN count(*) > (SELECT n FROM cfg) ELSE false END AS over_cap
FROM labelled GROUP BY batch_start, batch_end
"""

STREAM_ACCOUNT_CHANGES_SQL = f"""
WITH RECURSIVE {_ACCOUNT_BATCHES}
SELECT l.h AS SYS_CHANGE_VERSION, l.op AS SYS_CHANGE_OPERATION, l.account_id, {_ACCOUNT_VALUES}
FROM labelled l LEFT JOIN accounts a ON a.account_id = l.account_id
"""

LANDED_ACCOUNT_BATCHES_SQL = f"""
WITH RECURSIVE {_ACCOUNT_BATCHES}
SELECT l.batch_end, l.h AS SYS_CHANGE_VERSION, l.op AS SYS_CHANGE_OPERATION, l.account_id, {_ACCOUNT_VALUES}
FROM labelled l LEFT JOIN accounts a ON a.account_id = l.account_id
"""

STREAM_POSTING_CHANGES_SQL = f"""
WITH RECURSIVE {_POSTING_BATCHES}
SELECT l.batch_end, l.h AS SYS_CHANGE_VERSION, l.op AS SYS_CHANGE_OPERATION, l.journal_id, l.line_no, {_POSTING_VALUES}
FROM labelled l LEFT JOIN postings p ON p.journal_id = l.journal_id AND p.line_no = l.line_no
"""

_SHARED_END_BATCHES = """
cfg_{name} AS (
  SELECT coalesce(
           (SELECT min_valid_version FROM tracked_tables WHERE table_name = '{table}'),
           (SELECT min(SYS_CHANGE_VERSION) - 1 FROM {log})) AS c,
         coalesce((SELECT max_changes FROM tracked_tables WHERE table_name = '{table}'), 1000) AS n
),
pending_{name} AS (
  SELECT [{keys}] AS key, max(SYS_CHANGE_VERSION) AS h, arg_max(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) AS op
  FROM {log} GROUP BY {keys}
  HAVING max(SYS_CHANGE_VERSION) > (SELECT c FROM cfg_{name}) AND max(SYS_CHANGE_VERSION) <= (SELECT e FROM shared)
),
cum_{name} AS (SELECT h, sum(k) OVER (ORDER BY h) AS s FROM (SELECT h, count(*) AS k FROM pending_{name} GROUP BY h)),
cuts_{name}(be, sbe) AS (
  SELECT (SELECT c FROM cfg_{name}), 0::HUGEINT
  UNION ALL
  SELECT nxt.be, (SELECT s FROM cum_{name} WHERE cum_{name}.h = nxt.be)
  FROM (
    SELECT (SELECT CASE WHEN (SELECT n FROM cfg_{name}) <= 0 THEN max(h)
                        ELSE coalesce(min(h) FILTER (WHERE s >= cuts_{name}.sbe + (SELECT n FROM cfg_{name})), max(h)) END
            FROM cum_{name}) AS be
    FROM cuts_{name} WHERE cuts_{name}.be < (SELECT max(h) FROM cum_{name})
  ) nxt
)"""

DRAIN_ALL_TRACKED_TABLES_SQL = f"""
WITH RECURSIVE shared AS (
  SELECT max(v) AS e FROM (
    SELECT SYS_CHANGE_VERSION AS v FROM account_changes UNION ALL SELECT SYS_CHANGE_VERSION FROM posting_changes)
),
{_SHARED_END_BATCHES.format(name="acc", table="accounts", log="account_changes", keys="account_id")},
{_SHARED_END_BATCHES.format(name="pst", table="postings", log="posting_changes", keys="journal_id, line_no")}
SELECT 'accounts' AS table_name, (SELECT min(be) FROM cuts_acc WHERE be >= p.h) AS batch_end,
       p.h AS SYS_CHANGE_VERSION, p.op AS SYS_CHANGE_OPERATION, p.key
FROM pending_acc p
UNION ALL
SELECT 'postings', (SELECT min(be) FROM cuts_pst WHERE be >= p.h), p.h, p.op, p.key
FROM pending_pst p
"""

RESUME_CHANGES_SQL = f"""
WITH RECURSIVE commits AS (
  SELECT DISTINCT consumer, coalesce(last_version, 0) AS lv, committed_at FROM feed_cursors WHERE table_name = 'accounts'
),
cfg AS (
  SELECT coalesce(
           (SELECT min_valid_version FROM tracked_tables WHERE table_name = 'accounts'),
           (SELECT min(SYS_CHANGE_VERSION) - 1 FROM account_changes)) AS f,
         coalesce((SELECT max_changes FROM tracked_tables WHERE table_name = 'accounts'), 1000) AS n
),
cons AS (
  SELECT consumer, lv AS cursor FROM (
    SELECT *, row_number() OVER (PARTITION BY consumer ORDER BY committed_at DESC, lv DESC) AS rn FROM commits)
  WHERE rn = 1 AND lv >= (SELECT f FROM cfg)
),
latest AS (
  SELECT account_id, max(SYS_CHANGE_VERSION) AS h, arg_max(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) AS op
  FROM account_changes GROUP BY account_id
),
hist AS (SELECT h, count(*) AS k FROM latest GROUP BY h),
cum AS (
  SELECT c.consumer, h.h, sum(h.k) OVER (PARTITION BY c.consumer ORDER BY h.h) AS s
  FROM cons c JOIN hist h ON h.h > c.cursor
),
cuts(consumer, be, sbe) AS (
  SELECT consumer, cursor, 0::HUGEINT FROM cons
  UNION ALL
  SELECT x.consumer, x.be, (SELECT s FROM cum WHERE cum.consumer = x.consumer AND cum.h = x.be)
  FROM (
    SELECT cuts.consumer,
           (SELECT CASE WHEN (SELECT n FROM cfg) <= 0 THEN max(cum.h)
                        ELSE coalesce(min(cum.h) FILTER (WHERE cum.s >= cuts.sbe + (SELECT n FROM cfg)), max(cum.h)) END
            FROM cum WHERE cum.consumer = cuts.consumer) AS be
    FROM cuts WHERE cuts.be < (SELECT max(h) FROM cum WHERE cum.consumer = cuts.consumer)
  ) x
)
SELECT c.consumer, (SELECT min(be) FROM cuts WHERE cuts.consumer = c.consumer AND cuts.be >= l.h) AS batch_end,
       l.h AS SYS_CHANGE_VERSION, l.op AS SYS_CHANGE_OPERATION, l.account_id, {_ACCOUNT_VALUES}
FROM cons c JOIN latest l ON l.h > c.cursor
LEFT JOIN accounts a ON a.account_id = l.account_id
"""
