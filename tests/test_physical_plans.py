"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from tidemark.operators.netting import net_changes, read_changes
from tidemark.sources.tables import SCHEMAS, read_declared


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def tables(spark, sf001):
    log = read_declared(spark, os.path.join(sf001, "account_changes.parquet"), SCHEMAS["account_changes"])
    table = read_declared(spark, os.path.join(sf001, "accounts.parquet"), SCHEMAS["accounts"])
    return log, table


def test_version_bound_reaches_the_scan_and_netting_is_a_hash_aggregate(spark, sf001):
    log, table = tables(spark, sf001)
    text = plan_text(read_changes(log, table, ["account_id"], start=1000, end=5000))
    assert "GreaterThan(SYS_CHANGE_VERSION,1000)" in text
    assert "HashAggregate" in text and "SortAggregate" not in text
    # The end bound is applied after netting, never pushed into the log scan.
    assert "LessThanOrEqual(SYS_CHANGE_VERSION,5000)" not in text


def test_netting_reads_only_the_columns_it_needs(spark, sf001):
    log, _ = tables(spark, sf001)
    text = plan_text(net_changes(log, ["account_id"], since=0))
    assert "ReadSchema: struct<SYS_CHANGE_VERSION:bigint,SYS_CHANGE_OPERATION:string,account_id:bigint>" in text


def test_netting_combines_on_the_map_side(spark, sf001):
    log, _ = tables(spark, sf001)
    text = plan_text(net_changes(log, ["account_id"], since=0).where(F.col("account_id") > 0))
    assert "partial_max_by" in text and "partial_min_by" in text
