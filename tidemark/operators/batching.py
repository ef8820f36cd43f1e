"""Soft-capped batches that never split a version.

A feed hands out pending changes in batches. From a cursor ``c``, the pending
changes are the keys whose latest version ``h`` exceeds ``c``. Ordered by
``h``, the batch end ``e`` is the highest ``h`` among the first ``N``; the
batch holds every change with ``c < h <= e``, so a version is never split and
a batch may exceed ``N``. The next batch starts at ``c = e`` and counts ``N``
afresh. With ``N <= 0`` there is no cap and one batch takes everything.

The cut is sequential, but it only depends on how many changes each version
holds. The planner therefore works on the per-version histogram ``(h, n)``,
never on the rows, and keeps even that distributed:

1. The histogram is split into blocks of consecutive versions with balanced
   row counts (approximate quantiles, then a binary-search bucketizer), and
   each block is processed by one pandas task.
2. Per block, a running total ``S`` gives, for each version ``j``, the next
   batch end ``next(j)`` (first ``k`` with ``S[k] >= S[j] + N``), and pointer
   doubling gives the last batch end reached inside the block and the number
   of batch ends on the way.
3. A batch whose previous end lies in an earlier block ends in this block at
   one of the versions within ``N`` changes of the block start. Only those
   versions matter across blocks, and versions whose chains end at the same
   place collapse to one run. The driver receives these runs, not versions,
   and walks the blocks once per start cursor to find where each chain
   enters each block.
4. Each block then labels its versions with ``batch_start`` and
   ``batch_end`` from its entry point.

The driver holds per-block totals and runs: at most ``N + 1`` runs per block
and never more than the block's versions, so in all at most
``min(versions, blocks * (N + 1))``. Chains that meet collapse
into one run, which keeps the count far lower when versions hold several
keys; when every version holds one key they never meet. A block of half a
million versions keeps each column of its pandas task at 4 MB, whatever the
size of the log, while a billion such versions with the default cap send
about two million runs, which the driver holds as columns.
"""

from __future__ import annotations

import bisect
import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import kept_apart
from tidemark.columns import VERSION

# The per-block pandas functions travel to Python workers by value, so
# workers need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Histogram rows per block; a block is one pandas task.
BLOCK_ROWS = 500_000
# Below this many versions the histogram is one block.
MIN_SPLIT_ROWS = 20_000

_H = "h"
_N = "n"
_BLOCK = "block"

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("start", T.LongType(), False),
        T.StructField(VERSION, T.LongType(), False),
        T.StructField("changes", T.LongType(), False),
        T.StructField("batch_start", T.LongType(), False),
        T.StructField("batch_end", T.LongType(), False),
    ]
)

_RUN_SCHEMA = T.StructType(
    [
        T.StructField(_BLOCK, T.IntegerType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("target", T.LongType(), False),
        T.StructField("term_s", T.LongType(), False),
        T.StructField("hops", T.LongType(), False),
        T.StructField("first_h", T.LongType(), False),
        T.StructField("term_h", T.LongType(), False),
    ]
)


@dataclass
class StartPlan:
    """The batches of one start cursor: how many, where the first ends, where all end."""

    start: int
    pending: int
    batches: int
    first_end: int
    last_end: int
    versions: int = 0
    events: list = field(default_factory=list, repr=False)


@dataclass
class BatchPlan:
    """Batch labels per pending version for each start cursor, plus per-start totals."""

    labels: DataFrame
    starts: dict[int, StartPlan]


def version_histogram(latest: DataFrame, floor: int | None = None) -> DataFrame:
    """``(h, n)``: how many keys have ``h`` as their latest version, for ``h > floor``.

    ``latest`` is one row per key with its latest version in ``SYS_CHANGE_VERSION``.
    """
    df = latest if floor is None else latest.where(F.col(VERSION) > F.lit(floor))
    return df.groupBy(F.col(VERSION).alias(_H)).agg(F.count(F.lit(1)).alias(_N))


def _bucketed(hist: DataFrame, bounds: list[float]) -> DataFrame:
    if not bounds:
        return hist.withColumn(_BLOCK, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    splits = [-math.inf, *bounds, math.inf]
    b = Bucketizer(splits=splits, inputCol="_hd", outputCol="_bd")
    out = b.transform(hist.withColumn("_hd", F.col(_H).cast("double")))
    return out.select(_H, _N, F.col("_bd").cast("int").alias(_BLOCK))


# Quantiles of the version column taken with the count in one aggregation;
# block bounds are picked from this grid.
QUANTILE_GRID = 1024


def _blocks(spark: SparkSession, hist: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    grid = [i / QUANTILE_GRID for i in range(1, QUANTILE_GRID)]
    row = hist.agg(
        F.count(F.lit(1)).alias("versions"), F.percentile_approx(_H, grid, 10 * QUANTILE_GRID).alias("grid")
    ).collect()[0]
    versions = int(row["versions"])
    if versions == 0:
        return hist.withColumn(_BLOCK, F.lit(0)), 0
    want = max(1, math.ceil(versions / block_rows))
    if versions >= MIN_SPLIT_ROWS:
        want = max(want, min(spark.sparkContext.defaultParallelism, math.ceil(versions / MIN_SPLIT_ROWS)))
    bounds: list[float] = []
    if 1 < want <= QUANTILE_GRID // 4:
        qs = row["grid"]
        bounds = sorted({float(qs[round(i * QUANTILE_GRID / want) - 1]) for i in range(1, want)})
    elif want > 1:
        qs = hist.approxQuantile(_H, [i / want for i in range(1, want)], 1.0 / (8 * want))
        bounds = sorted(set(float(q) for q in qs))
    blocked = _bucketed(hist, bounds)
    n_blocks = len(bounds) + 1
    blocked = blocked.repartition(n_blocks, _BLOCK)
    return blocked, versions


def _sorted_block(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    pdf = pdf.sort_values(_H, kind="stable")
    return pdf[_H].to_numpy(np.int64), pdf[_N].to_numpy(np.int64)


def _chains(S: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Next batch end, last batch end in block, and hops to it, for every version."""
    L = len(S)
    idx = np.arange(L)
    nxt = np.searchsorted(S, S + cap, side="left")
    has = nxt < L
    p = np.where(has, nxt, idx)
    c = has.astype(np.int64)
    while True:
        pp = p[p]
        if np.array_equal(pp, p):
            break
        c = c + c[p]
        p = pp
    return nxt, p, c


def _summaries(offsets: dict[int, int], cap: int, targets: list[int]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        block = int(pdf[_BLOCK].iloc[0])
        h, n = _sorted_block(pdf)
        off = offsets[block]
        S = off + np.cumsum(n)
        _, term, hops = _chains(S, cap)
        out = []
        # Entry points for chains arriving from earlier blocks: versions
        # within cap changes of the block start, collapsed into runs that end
        # at the same place after the same number of hops.
        head = int(np.searchsorted(S, off + cap, side="left")) + 1
        head = min(head, len(S))
        t_head = term[:head]
        k_head = hops[:head]
        change = np.ones(head, dtype=bool)
        if head > 1:
            change[:-1] = (t_head[1:] != t_head[:-1]) | (k_head[1:] != k_head[:-1])
        for j in np.nonzero(change)[0]:
            out.append((block, "head", int(S[j]), int(S[term[j]]), int(hops[j]) + 1, 0, 0))
        # Entry points for start cursors whose first batch ends in this block.
        for t in targets:
            if off < t <= S[-1]:
                j = int(np.searchsorted(S, t, side="left"))
                out.append((block, "start", int(t), int(S[term[j]]), int(hops[j]) + 1, 0, 0))
        return pd.DataFrame(out, columns=[f.name for f in _RUN_SCHEMA.fields])

    return run


def _events_fn(offsets: dict[int, int], cap: int, events: dict[int, list[int]]):
    """First and last batch end inside a block for each entry target."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        block = int(pdf[_BLOCK].iloc[0])
        out = []
        targets = events.get(block, [])
        if targets:
            h, n = _sorted_block(pdf)
            S = offsets[block] + np.cumsum(n)
            _, term, hops = _chains(S, cap)
            for t in targets:
                j = int(np.searchsorted(S, t, side="left"))
                out.append((block, "event", int(t), int(S[term[j]]), int(hops[j]) + 1, int(h[j]), int(h[term[j]])))
        return pd.DataFrame(out, columns=[f.name for f in _RUN_SCHEMA.fields])

    return run


def _labels_fn(offsets: dict[int, int], cap: int, plan):
    """Label every version of a block with its batch for each start passing through.

    ``plan`` is a broadcast variable holding, per block, the entry point of
    every start's chain; it grows with starts times blocks, so it travels
    once per executor rather than inside every task.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        block = int(pdf[_BLOCK].iloc[0])
        todo = plan.value.get(block, [])
        cols = [f.name for f in LABEL_SCHEMA.fields]
        if not todo:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in cols})
        h, n = _sorted_block(pdf)
        S = offsets[block] + np.cumsum(n)
        nxt, _, _ = _chains(S, cap)
        L = len(S)
        frames = []
        for start, entry, lead_start, trail_end in todo:
            keep = h > start
            if not keep.any():
                continue
            bounds = []
            if entry is not None:
                j = int(np.searchsorted(S, entry, side="left"))
                while j < L:
                    bounds.append(j)
                    j = int(nxt[j])
            bidx = np.asarray(bounds, dtype=np.int64)
            idx = np.nonzero(keep)[0]
            pos = np.searchsorted(bidx, idx, side="left")
            if len(bidx):
                ends = np.where(pos < len(bidx), h[bidx[np.minimum(pos, len(bidx) - 1)]], trail_end)
                starts = np.where(pos > 0, h[bidx[np.maximum(pos - 1, 0)]], lead_start)
            else:
                ends = np.full(len(idx), trail_end, dtype=np.int64)
                starts = np.full(len(idx), lead_start, dtype=np.int64)
            frames.append(
                pd.DataFrame(
                    {
                        "start": np.full(len(idx), start, dtype=np.int64),
                        VERSION: h[idx],
                        "changes": n[idx],
                        "batch_start": starts.astype(np.int64),
                        "batch_end": ends.astype(np.int64),
                    }
                )
            )
        if not frames:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in cols})
        return pd.concat(frames, ignore_index=True)

    return run


def _single_batch(spark: SparkSession, hist: DataFrame, starts: list[int]) -> BatchPlan:
    """No cap: from each start, one batch up to the highest pending version."""
    row = hist.agg(F.max(_H).alias("mx"), F.count(F.lit(1)).alias("v")).collect()[0]
    top = row["mx"]
    sums = {}
    if top is not None:
        aggs = [F.sum(F.when(F.col(_H) > F.lit(s), F.col(_N)).otherwise(F.lit(0))).alias(f"p{i}") for i, s in enumerate(starts)]
        aggs += [F.count_if(F.col(_H) > F.lit(s)).alias(f"v{i}") for i, s in enumerate(starts)]
        r = hist.agg(*aggs).collect()[0]
        sums = {s: int(r[f"p{i}"] or 0) for i, s in enumerate(starts)}
        nvers = {s: int(r[f"v{i}"] or 0) for i, s in enumerate(starts)}
    plans = {}
    parts = []
    for s in starts:
        pending = sums.get(s, 0)
        if pending:
            plans[s] = StartPlan(s, pending, 1, int(top), int(top), nvers[s])
            parts.append(
                hist.where(F.col(_H) > F.lit(s)).select(
                    F.lit(s).cast("long").alias("start"),
                    F.col(_H).alias(VERSION),
                    F.col(_N).alias("changes"),
                    F.lit(s).cast("long").alias("batch_start"),
                    F.lit(int(top)).cast("long").alias("batch_end"),
                )
            )
        else:
            plans[s] = StartPlan(s, 0, 0, s, s)
    if not parts:
        return BatchPlan(spark.createDataFrame([], LABEL_SCHEMA), plans)
    return BatchPlan(reduce(DataFrame.unionByName, parts), plans)


def plan_batches(
    hist: DataFrame,
    starts: Sequence[int],
    max_changes: int | None,
    block_rows: int = BLOCK_ROWS,
) -> BatchPlan:
    """Plan the batches of a drain from each cursor in ``starts``.

    ``hist`` is ``(h, n)`` from :func:`version_histogram`, built from each key's
    latest version. The result labels every pending version ``h > start`` with
    its ``batch_start`` and ``batch_end``, one row per start and version, and
    reports per start the number of batches and the first and last batch end.
    """
    spark = hist.sparkSession
    starts = sorted(set(int(s) for s in starts))
    if not starts:
        raise ValueError("plan_batches needs at least one start cursor")
    hist = hist.where(F.col(_H) > F.lit(starts[0])).select(_H, _N)
    if max_changes is None or max_changes <= 0:
        return _single_batch(spark, hist, starts)
    cap = int(max_changes)

    # The histogram is one row per pending version, far smaller than the log
    # it aggregates, and every pass below reads it: keep it rather than
    # recompute the aggregation behind it. A checkpoint, not a cached plan:
    # the next call must see what the log holds by then.
    hist = kept_apart(hist)
    blocked, versions = _blocks(spark, hist, block_rows)
    if versions == 0:
        empty = spark.createDataFrame([], LABEL_SCHEMA)
        return BatchPlan(empty, {s: StartPlan(s, 0, 0, s, s) for s in starts})
    return _plan(spark, blocked, starts, cap)


def _plan(spark: SparkSession, blocked: DataFrame, starts: list[int], cap: int) -> BatchPlan:
    below = [F.sum(F.when(F.col(_H) <= F.lit(s), F.col(_N)).otherwise(F.lit(0))).alias(f"b{i}") for i, s in enumerate(starts)]
    below += [F.count_if(F.col(_H) <= F.lit(s)).alias(f"c{i}") for i, s in enumerate(starts)]
    totals = (
        blocked.groupBy(_BLOCK)
        .agg(F.sum(_N).alias("total"), F.count(F.lit(1)).alias("nv"), F.min(_H).alias("min_h"), F.max(_H).alias("max_h"), *below)
        .collect()
    )
    totals.sort(key=lambda r: r[_BLOCK])
    blocks = [int(r[_BLOCK]) for r in totals]
    offsets: dict[int, int] = {}
    ends: list[int] = []
    acc = 0
    for r in totals:
        offsets[int(r[_BLOCK])] = acc
        acc += int(r["total"])
        ends.append(acc)
    total = acc
    top = int(totals[-1]["max_h"])
    s_at = {s: sum(int(r[f"b{i}"] or 0) for r in totals) for i, s in enumerate(starts)}
    all_versions = sum(int(r["nv"]) for r in totals)
    v_after = {s: all_versions - sum(int(r[f"c{i}"] or 0) for r in totals) for i, s in enumerate(starts)}
    targets = sorted({s_at[s] + cap for s in starts if s_at[s] + cap <= total})

    runs = blocked.groupBy(_BLOCK).applyInPandas(_summaries(offsets, cap, targets), _RUN_SCHEMA).toArrow().to_pandas()
    heads = runs[runs["kind"] == "head"].sort_values([_BLOCK, "target"])
    head = {int(b): [rows[c].to_numpy() for c in ("target", "term_s", "hops")] for b, rows in heads.groupby(_BLOCK)}
    first_rows = runs[runs["kind"] == "start"]
    start_rows = {int(t): (int(s), int(n)) for t, s, n in zip(first_rows["target"], first_rows["term_s"], first_rows["hops"])}

    def block_of(t: int) -> int:
        return bisect.bisect_left(ends, t)

    # Walk each start's chain of batch ends across blocks.
    walks: dict[int, list[tuple[int, int]]] = {}
    plans: dict[int, StartPlan] = {}
    for s in starts:
        p = s_at[s]
        pending = total - p
        if pending <= 0:
            plans[s] = StartPlan(s, 0, 0, s, s)
            walks[s] = []
            continue
        events: list[tuple[int, int]] = []
        count = 0
        t = p + cap
        first = True
        while t <= total:
            bi = block_of(t)
            b = blocks[bi]
            if first:
                term_s, hops = start_rows[t]
                first = False
            else:
                reached, last, between = head[b]
                k = int(np.searchsorted(reached, t, side="left"))
                term_s, hops = int(last[k]), int(between[k])
            events.append((b, t))
            count += hops
            p = term_s
            t = p + cap
        if p < total:
            count += 1
        walks[s] = events
        plans[s] = StartPlan(s, pending, count, s, top, v_after[s])

    # Resolve the first and last batch end inside each block a chain enters.
    wanted: dict[int, list[int]] = {}
    for evs in walks.values():
        for b, t in evs:
            wanted.setdefault(b, [])
            if t not in wanted[b]:
                wanted[b].append(t)
    resolved: dict[tuple[int, int], tuple[int, int]] = {}
    if wanted:
        rows = blocked.groupBy(_BLOCK).applyInPandas(_events_fn(offsets, cap, wanted), _RUN_SCHEMA).collect()
        for r in rows:
            resolved[(int(r[_BLOCK]), int(r["target"]))] = (int(r["first_h"]), int(r["term_h"]))

    # Per block and start: where the chain enters, and the batch ends around it.
    label_plan: dict[int, list[tuple]] = {}
    for s in starts:
        plan = plans[s]
        if plan.pending == 0:
            continue
        evs = walks[s]
        final_end = top
        ev_blocks = [b for b, _ in evs]
        firsts = [resolved[(b, t)][0] for b, t in evs]
        terms = [resolved[(b, t)][1] for b, t in evs]
        if evs:
            plan.first_end = firsts[0]
        else:
            plan.first_end = final_end
        plan.events = list(zip(ev_blocks, firsts, terms))
        last_term = terms[-1] if terms else s
        if plan.batches and last_term == top:
            plan.last_end = top
        ev_pos = {b: i for i, b in enumerate(ev_blocks)}
        for bi, r in enumerate(totals):
            b = blocks[bi]
            if int(r["max_h"]) <= s:
                continue
            i = bisect.bisect_left(ev_blocks, b)
            if b in ev_pos:
                i = ev_pos[b]
                entry = evs[i][1]
                lead = terms[i - 1] if i > 0 else s
                trail = firsts[i + 1] if i + 1 < len(evs) else final_end
            else:
                entry = None
                lead = terms[i - 1] if i > 0 else s
                trail = firsts[i] if i < len(evs) else final_end
            label_plan.setdefault(b, []).append((s, entry, lead, trail))

    shared_plan = spark.sparkContext.broadcast(label_plan)
    labels = blocked.groupBy(_BLOCK).applyInPandas(_labels_fn(offsets, cap, shared_plan), LABEL_SCHEMA)
    return BatchPlan(labels, plans)


def assign_batches(
    changes: DataFrame,
    max_changes: int | None,
    start: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Label each pending change (one row per key, latest version) with its batch.

    Adds ``batch_start`` and ``batch_end`` in front of the change's columns and
    keeps only changes with a version above ``start``. The labels are joined
    back on the version; adaptive execution broadcasts them when small.
    """
    pending = changes.where(F.col(VERSION) > F.lit(start))
    plan = plan_batches(version_histogram(pending), [start], max_changes, block_rows)
    labels = plan.labels.select(VERSION, "batch_start", "batch_end")
    return pending.join(labels, on=VERSION, how="inner").select("batch_start", "batch_end", *changes.columns)
