"""Version order and version-aligned layout of change rows.

Consumers that apply changes need them in version order, and landing jobs
need files whose version ranges do not overlap, so that a reader can prune
by version and a version is never split between two files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.columns import VERSION
from tidemark.session import fresh_dir, shared_dir


def in_version_order(rows: DataFrame, keys: Sequence[str], seq: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number rows from 1 in version then key order, and return them in that order.

    A global row number is computed without funnelling rows through one task:
    the rows are range-partitioned on (version, keys), which splits even a
    very large version by key, and the partition layout is fixed with a
    reliable checkpoint. Each partition numbers its rows locally and adds the
    row count of the partitions before it, a list as long as the number of
    partitions.
    """
    spark = rows.sparkSession
    order = [VERSION, *keys]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ranged = rows.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = sorted((int(r["_part"]), int(r["c"])) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("c")).collect())
    offsets: dict[int, int] = {}
    acc = 0
    for p, c in counts:
        offsets[p] = acc
        acc += c
    offset = F.element_at(
        F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o).cast("long"))]), F.col("_part")
    ) if offsets else F.lit(0).cast("long")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = ranged.withColumn(seq, (local + offset).cast("long")).drop("_part")
    return numbered.select(seq, *rows.columns).orderBy(seq)


def align_by_version(rows: DataFrame, keys: Sequence[str], partitions: int, part: str = "part") -> DataFrame:
    """Lay rows out in ``partitions`` version ranges, one ordered file set per range.

    Range partitioning on the version alone keeps every row of a version in
    one partition, and every version of partition ``p`` is below every
    version of partition ``p + 1``. Rows are sorted by version and key within
    a partition and written under ``part=<p>``; the written table is returned.
    """
    spark = rows.sparkSession
    laid = (
        rows.repartitionByRange(partitions, VERSION)
        .withColumn(part, F.spark_partition_id())
        .sortWithinPartitions(part, VERSION, *keys)
    )
    path = fresh_dir(spark, "aligned")
    laid.write.partitionBy(part).parquet(path)
    back = spark.read.parquet(path)
    return back.select(F.col(part).cast("int").alias(part), *rows.columns)
