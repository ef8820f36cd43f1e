"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of a session, the documents that its predecessor kept
and the folder of the input tables. Its result is written as Parquet and read
again by the next, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language, near_duplicates, packing, secrets
from tidemark.llm.components import saved


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with texts that were cut."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.when(docs["text"].isNull(), docs["n_chars"]).otherwise(F.length(docs["text"])).cast("long"))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language."""
    return language.drop_unidentified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents mostly made of them."""
    automata = decontamination.build_automata(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _measured(decontamination.remove_benchmark_text(docs, automata))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens."""
    return _measured(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack into fixed-length sequences."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; one row per packed piece."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
