"""tidemark: a change feed for keyed tables, built on Spark DataFrames.

Given a keyed table holding the current rows and a versioned change log of
its inserts, updates and deletes, tidemark reports which keys changed since a
version and what their rows look like now, either as a batch DataFrame or as
a resumable feed of soft-capped batches that never split a version.

The public entry points are re-exported here; the sub-packages hold:

* ``sources``    declared schemas, table and JDBC readers
* ``functions``  column-level conversions and type checks
* ``operators``  netting, joins, version planning, diagnostics, replicas
* ``streaming``  landing batches, reading them back as a stream, watching
* ``plans``      ready-made jobs over a folder of the standard tables
"""

from tidemark.columns import OP, VERSION
from tidemark.operators.attach import attach_rows, change_row_layout
from tidemark.operators.batching import assign_batches, plan_batches
from tidemark.operators.netting import (
    distinct_entries,
    latest_versions,
    net_changes,
    read_changes,
    version_range,
)
from tidemark.operators.replica import ReplicaTable, merge_changes, newest_per_key
from tidemark.streaming.watch import watch_changes

__all__ = [
    "OP",
    "VERSION",
    "ReplicaTable",
    "assign_batches",
    "attach_rows",
    "change_row_layout",
    "distinct_entries",
    "latest_versions",
    "merge_changes",
    "net_changes",
    "newest_per_key",
    "plan_batches",
    "read_changes",
    "version_range",
    "watch_changes",
]
