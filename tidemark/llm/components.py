"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read again: computed once, whatever happens to executors."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _replaced(df: DataFrame, old: str | None) -> tuple[DataFrame, str]:
    """``df`` written and read again, and its folder; ``old``, the folder of the turn before, goes once that is done."""
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "edges")
    df.write.parquet(path)
    if old:
        folder = spark._jvm.org.apache.hadoop.fs.Path(old)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return spark.read.schema(df.schema).parquet(path), path


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of ``edges`` (``a``, ``b``) but the smallest.

    Stars are formed in turns: every node passes its larger neighbours, then its
    smaller ones, to its smallest. The number of turns grows with the logarithm
    of the graph, and no node's neighbours meet in one place.
    """
    pair = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges, path = _replaced(edges.select(*pair(F.col("a"), F.col("b"))).where("a <> b").distinct(), None)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = edges.select(F.col("b").alias("u"), F.col("a").alias("v")).join(least.withColumnRenamed("a", "u"), "u")
        edges = larger.select(F.col("v").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        passed = edges.join(smallest, "a").select(*pair(F.col("b"), F.col("least"))).where("a <> b")
        edges, path = _replaced(passed.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct(), path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
