"""Running aggregates over version order without a single-task window.

A window ordered over a whole table with no partition key runs in one task.
These helpers split the ordered column into ranges with approximately equal
row counts, aggregate each range in its own task, and combine the per-range
results, a list as long as the number of ranges, on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.columns import VERSION
from tidemark.session import kept_apart

ROWS_PER_RANGE = 500_000


def version_ranges(df: DataFrame, col: str = VERSION, rows_per_range: int = ROWS_PER_RANGE) -> tuple[DataFrame, int]:
    """Add ``_range``: consecutive version ranges of about ``rows_per_range`` rows each."""
    n = df.count()
    parts = max(1, math.ceil(n / rows_per_range))
    if parts == 1:
        return df.withColumn("_range", F.lit(0)), 1
    qs = df.approxQuantile(col, [i / parts for i in range(1, parts)], 1.0 / (8 * parts))
    bounds = sorted(set(float(q) for q in qs))
    from pyspark.ml.feature import Bucketizer

    b = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_rv", outputCol="_rb")
    out = b.transform(df.withColumn("_rv", F.col(col).cast("double")))
    return out.withColumn("_range", F.col("_rb").cast("int")).drop("_rv", "_rb"), len(bounds) + 1


def _lookup(values: dict[int, object], key: Column, dtype: str) -> Column:
    if not values:
        return F.lit(None).cast(dtype)
    pairs = [x for k, v in sorted(values.items()) for x in (F.lit(k), F.lit(v).cast(dtype))]
    return F.element_at(F.create_map(*pairs), key)


def min_after(per_version: DataFrame, value: str, out: str, col: str = VERSION) -> DataFrame:
    """For each row, the minimum of ``value`` over rows with a strictly higher ``col``.

    ``per_version`` must hold one row per distinct ``col``. Rows with the
    highest ``col`` get NULL.
    """
    per_version = kept_apart(per_version.select(col, value))
    ranged, _ = version_ranges(per_version, col)
    mins = {
        int(r["_range"]): r["m"]
        for r in ranged.groupBy("_range").agg(F.min(value).alias("m")).collect()
    }
    later: dict[int, object] = {}
    acc = None
    for k in sorted(mins, reverse=True):
        later[k] = acc
        m = mins[k]
        acc = m if acc is None or (m is not None and m < acc) else acc
    dtype = per_version.schema[value].dataType.simpleString()
    w = Window.partitionBy("_range").orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    within = F.min(value).over(w)
    beyond = _lookup(later, F.col("_range"), dtype)
    combined = F.least(within, beyond)
    return ranged.select(col, value, combined.alias(out))
