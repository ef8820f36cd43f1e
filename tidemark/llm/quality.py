"""Quality classification with supervised subword embeddings.

Every word and every character n-gram hashes to a bucket with a learned vector,
and so does each pair of neighbouring words by whether both are the same; a text
is the average of its vectors, and a softmax over a linear layer gives the class. Vectors and layer are trained together by stochastic gradient
descent on a bounded sample of labelled texts. Since the average is linear, a
fitted model scores a text as the average of one number per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.sampling import LONGEST_TRAINING_TEXT, held_out, sample_rows

BITS = 17
ORDERS = (3, 4)
DIMENSIONS = 12
#: Buckets of the word pairs "any two" and "the same twice", which no list of words could cover.
FRESH_WORD, REPEATED_WORD = 0, 1
TRAINING_ROWS = 4000
GOOD_FROM = 0.3


def _buckets(chunk: tx.Chunk, hasher: tx.SpanHasher) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind of feature, a bucket for each occurrence and where each text's occurrences begin."""
    starts, ends, firsts = tx.word_spans(chunk, tx.SPACE)
    hasher.load(chunk.data)
    words = (hasher.spans(starts, ends) >> np.uint64(64 - BITS)).astype(np.int64)
    again = np.full(len(words), FRESH_WORD)
    again[1:][words[1:] == words[:-1]] = REPEATED_WORD
    again[firsts[firsts < len(again)]] = FRESH_WORD
    found = [(words, firsts), (again, firsts)]
    for n in ORDERS:
        grams = tx.ngrams(chunk.data, n, BITS)
        # An n-gram that runs into the next text belongs to neither.
        at = np.arange(len(grams))
        inside = at + n <= np.repeat(chunk.offsets[1:], np.diff(chunk.offsets))[: len(grams)]
        found.append((grams[inside], np.searchsorted(at[inside], chunk.offsets)))
    return found


def _text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its distinct buckets and their shares of all its features."""
    hasher = tx.SpanHasher()
    for chunk in tx.chunks(texts, 1):
        own = np.concatenate([b for b, _ in _buckets(chunk, hasher)])
        at, n = np.unique(own, return_counts=True)
        yield at, (n / max(1, len(own))).astype(np.float32)


@dataclass
class QualityModel:
    """``margins`` holds, for each bucket, how far its vector moves the score towards class 1."""

    margins: np.ndarray
    bias: float


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 8, rate: float = 20.0, seed: int = 11) -> QualityModel:
    """Fit bucket vectors and output layer to labels 0 and 1, one text at a time, the rate falling to zero."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.zeros(2, np.float32)
    rows = list(_text_features(texts))
    steps = max(1, epochs * len(rows))
    step = 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, share = rows[i]
            own = vectors[at]
            mean = share @ own
            out = mean @ layer + bias
            out = np.exp(out - out.max())
            error = out / out.sum()
            error[labels[i]] -= 1.0
            now = rate * (1 - step / steps)
            back = layer @ error
            layer -= 0.05 * now * np.outer(mean, error)
            bias -= 0.005 * now * error
            vectors[at] = own - now * np.outer(share, back)
            step += 1
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
    rows: int = TRAINING_ROWS,
) -> QualityModel | None:
    """Learn from about ``rows`` labelled texts, chosen by a hash of ``key``; None if there is none."""
    known = labels.where(labels[label].isin(0, 1)).select(labels[key].alias("key"), labels[label].cast("int").alias("label"))
    chosen = sample_rows(known, F.col("key"), rows)
    owned = docs.where(F.octet_length(docs[text]) <= LONGEST_TRAINING_TEXT).select(docs[key].alias("key"), docs[text].alias("text"))
    # The sample is bounded by ``rows``, so it may travel to every task that scans the texts.
    found = owned.join(F.broadcast(chosen), "key").toArrow()
    if not len(found):
        return None
    return train(found["text"], found["label"].to_numpy())


def quality_of(text: Column, model: QualityModel | None) -> Column:
    """Probability that a text is good, from 0 to 1. NULL counts as an empty text.

    A text without features gets the score of the bias alone, and every text
    gets 0.5 if there was nothing to learn from.
    """
    if model is None:
        return F.lit(0.5)
    shared = SparkSession.active().sparkContext.broadcast(vars(model))

    def score(texts: pa.Array) -> pa.Array:
        model = QualityModel(**shared.value)
        hasher = tx.SpanHasher()
        found = [np.zeros(0)]
        for chunk in tx.chunks(texts):
            total, n = np.zeros(len(chunk)), np.zeros(len(chunk))
            for buckets, firsts in _buckets(chunk, hasher):
                s, k = tx.text_means(model.margins[buckets], firsts)
                total, n = total + s, n + k
            found.append(1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + model.bias, -50, 50))))
        return pa.array(np.concatenate(found))

    return F.arrow_udf(score, "double")(text)


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model that never saw labels of the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train_quality_model(docs, labels.where(~held_out(labels["doc_id"])))
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), quality_of(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
