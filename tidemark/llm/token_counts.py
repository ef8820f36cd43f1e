"""Token counts for every context limit.

Documents are aggregated by their exact encoded length. The histogram has one
row per length that occurs; suffix sums over it say, for each limit, how many
tokens are left if documents are cut there, how many documents are longer and
what share is not.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import saved
from tidemark.llm.packing import tokenizer_file, worker_tokenizer

#: Lengths are summed up in ranges of so many first, so that no task holds the whole histogram.
RANGE = 4096


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Length of a text in tokens with the closing one; a NULL text counts as empty."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = worker_tokenizer(tokenizer_path)
        for texts in batches:
            yield pa.array([len(ids) for a in range(0, len(texts), 500) for ids in tokenizer.encode(texts.slice(a, 500).to_pylist())], pa.int64())
        tokenizer.known.clear()

    return F.arrow_udf(count, "long")(text)


def totals_by_limit(lengths: DataFrame, length: str = "length") -> DataFrame:
    """For each length that occurs, as ``context_limit``: ``documents`` of that length, ``longer`` ones, ``tokens`` kept
    if all are cut at the limit, and the ``share`` of documents that fit. The last row holds the totals. Rows with a
    NULL length are not counted; no rows give no rows.
    """
    histogram = lengths.groupBy(lengths[length].alias("context_limit")).agg(F.count("*").alias("documents"))
    # Written before it is filtered and used twice, so that lengths are worked out once for each document.
    histogram = saved(histogram, "lengths").where("context_limit is not null")
    histogram = histogram.withColumn("range", F.floor(F.col("context_limit") / RANGE))
    # One row per range of lengths is all that the window without a key ever sees.
    after = Window.orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = histogram.groupBy("range").agg(F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("context_limit")).alias("t"))
    ranges = ranges.select(
        "range",
        *[F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in ("n", "t")],
        *[F.sum(c).over(Window.partitionBy()).alias(f"all_{c}") for c in ("n", "t")],
    )
    within = Window.partitionBy("range").orderBy(F.col("context_limit").desc()).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("n_after") + F.coalesce(F.sum("documents").over(within), F.lit(0))
    beyond = F.col("t_after") + F.coalesce(F.sum(F.col("documents") * F.col("context_limit")).over(within), F.lit(0))
    summed = histogram.join(ranges, "range").select(
        "context_limit", "documents", longer.alias("longer"), beyond.alias("beyond"), "all_n", "all_t"
    )
    return summed.select(
        "context_limit",
        "documents",
        "longer",
        (F.col("all_t") - F.col("beyond") + F.col("longer") * F.col("context_limit")).alias("tokens"),
        (1 - F.col("longer") / F.col("all_n")).alias("share"),
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return totals_by_limit(docs.select(token_count(docs["text"], tokenizer_file()).alias("length")))
