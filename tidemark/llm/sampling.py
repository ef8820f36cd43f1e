"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longer texts are scored like any other but are not learned from.
LONGEST_TRAINING_TEXT = 200_000

FOLDS = 5


def held_out(key: Column) -> Column:
    """Whether a row belongs to the fifth of the rows that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def sample_rows(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """Around ``rows`` rows and never over 1.2 times as many, chosen by a hash of ``key``."""
    total = df.count()
    if total <= rows:
        return df
    step = 1 << 30
    return df.where(F.pmod(F.xxhash64(key), F.lit(step)) < int(rows / total * step)).limit(rows + rows // 5)


def sample_groups(df: DataFrame, group: str, key: str, rows: int, least: int) -> DataFrame:
    """Rows of every ``group``: an equal share of ``rows``, but ``least`` at the least, or all if it has no more."""
    sizes = df.groupBy(group).agg(F.count("*").alias("_size"))
    share = max(least, rows // max(1, sizes.count()))
    # A hash thins out large groups to about twice the share, so that few rows are sorted.
    step = 1 << 30
    hashed = df.join(F.broadcast(sizes), group).withColumn("_hash", F.xxhash64(key))
    thin = hashed.where((F.col("_size") <= 2 * share) | (F.pmod("_hash", F.lit(step)) < 2 * share / F.col("_size") * step))
    placed = thin.withColumn("_place", F.row_number().over(Window.partitionBy(group).orderBy("_hash")))
    return placed.where(F.col("_place") <= share).select(*df.columns)
