"""Language identification.

A sparse multinomial logistic regression on TF-IDF weights of character
n-grams. It is trained by the follow-the-regularised-leader rule with an
elastic-net penalty, which leaves most weights at exactly zero, and its scores
are calibrated with one temperature fitted on rows kept apart from training.

Document frequencies come from all rows that may be learned from; the weights
are fitted on a bounded sample for each language, so that rare ones are learned too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.sampling import LONGEST_TRAINING_TEXT, held_out, sample_groups

BITS = 15
ORDERS = (1, 2, 3)
#: Rows to learn from, shared out among the languages, but no fewer than so many for each that has them.
TRAINING_ROWS = 3000
LEAST_ROWS = 50
UNKNOWN = "und"


def _text_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the bucket of every character n-gram in it."""
    for chunk in tx.chunks(texts):
        codes, firsts = tx.code_points(chunk)
        grams = [tx.ngrams(codes, n, BITS) for n in ORDERS]
        for a, b in zip(firsts[:-1], firsts[1:]):
            yield np.concatenate([g[a : max(a, b - n + 1)] for n, g in zip(ORDERS, grams)])


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(1 << BITS, np.int64)
    rows = 0
    for batch in batches:
        rows += batch.num_rows
        for buckets in _text_buckets(batch.column(0)):
            seen = np.zeros(1 << BITS, bool)
            seen[buckets] = True
            found += seen
    at = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(at, -1), pa.int32()), pa.array(np.append(found[at], rows), pa.int64())], ["bucket", "n"]
    )


def _inverse_frequencies(texts: DataFrame) -> np.ndarray:
    rows = texts.mapInArrow(_count_documents, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = {r[0]: r[1] for r in rows}
    total = counts.pop(-1, 0)
    idf = np.full(1 << BITS, np.log(1.0 + total) + 1.0)
    for bucket, n in counts.items():
        idf[bucket] = np.log((1.0 + total) / (1.0 + n)) + 1.0
    return idf.astype(np.float32)


def _weigh(buckets: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of one text and their TF-IDF weights, scaled to length one."""
    counts = np.bincount(buckets, minlength=1 << BITS)
    at = np.flatnonzero(counts)
    w = counts[at] * idf[at]
    return at, w / max(1e-9, float(np.sqrt(w @ w)))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, buckets: np.ndarray) -> np.ndarray:
        at, w = _weigh(buckets, self.idf)
        return w @ self.weights[at]


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
    epochs: int = 3,
    seed: int = 7,
) -> np.ndarray:
    """Follow the regularised leader, one row at a time, over shuffled rows."""
    z = np.zeros((1 << BITS, classes))
    n = np.zeros((1 << BITS, classes))

    def leader(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0, (np.sign(own) * l1 - own) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = leader(at)
            error = _softmax(x @ w)
            error[labels[i]] -= 1.0
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return leader(slice(None)).astype(np.float32)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels of rows kept apart are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 5.0, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def train_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", rows: int = TRAINING_ROWS
) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a language and a text.

    Every language among them is learned, each from an equal share of ``rows`` or
    all it has, chosen by a hash of ``key``; a fifth of these set the temperature.
    Without any such row the model knows no language.
    """
    known = docs.where(docs[text].isNotNull() & docs[lang].isNotNull())
    sample = sample_groups(
        known.where(F.octet_length(known[text]) <= LONGEST_TRAINING_TEXT).select(
            known[text].alias("text"), known[lang].alias("lang"), known[key].alias("key")
        ),
        "lang",
        "key",
        rows,
        LEAST_ROWS,
    ).toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.ones(1 << BITS, np.float32), np.zeros((1 << BITS, 0), np.float32))
    idf = _inverse_frequencies(known.select(known[text]))
    labels = np.array([languages.index(x) for x in sample["lang"].to_pylist()])
    rows_ = [_weigh(b, idf) for b in _text_buckets(sample["text"])]
    # Every fifth row of each language, so that the first ones of a rare language are fitted.
    apart = np.zeros(len(labels), bool)
    for k in range(len(languages)):
        apart[np.flatnonzero(labels == k)[4::5]] = True
    fit = [r for r, a in zip(rows_, apart) if not a]
    model = LanguageModel(languages, idf, fit_weights(fit, labels[~apart], len(languages)))
    scores = np.array([w @ model.weights[at] for (at, w), a in zip(rows_, apart) if a])
    model.temperature = fit_temperature(scores, labels[apart])
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score``, the calibrated probability of that language.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.
    """
    shared = SparkSession.active().sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.Array:
        model = LanguageModel(**shared.value)
        best, top = [], []
        for buckets in _text_buckets(texts):
            p = _softmax(model.scores(buckets) / model.temperature)
            best.append(model.languages[int(p.argmax())])
            top.append(float(p.max()))
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(top, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    guess = F.arrow_udf(predict, "lang string, score double")(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), guess).otherwise(unknown)


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_language_model(docs.where(~held_out(docs["doc_id"])))
    found = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), language_of(docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def drop_unidentified(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose text is ``und`` to a model of the languages that ``docs`` names.

    These are NULL texts and texts without a letter. If no row names a language,
    the same rows go.
    """
    model = train_language_model(docs, text, lang, key)
    if not model.languages:
        return docs.where(F.coalesce(docs[text].rlike(r"\p{L}"), F.lit(False)))
    return docs.where(language_of(docs[text], model)["lang"] != UNKNOWN)
