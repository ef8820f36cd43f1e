"""Trained operators on held-out rows, and packing as an exact round trip."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import language, packing, quality, toxicity
from tidemark.llm import text as tx


def test_languages_of_held_out_documents(spark, sf001):
    found = language.identify_documents(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_rare_languages_are_learned(spark):
    """Both languages are made up for the test; one has 12 of 20,000 documents."""
    r = random.Random(6)
    write = lambda parts: " ".join("".join(r.choice(parts) for _ in range(3)) for _ in range(12))
    rows = [(i, write(("ba", "do", "ki")), "common") for i in range(19988)] + [(20000 + i, write(("xu", "zy", "qo")), "rare") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    new = spark.createDataFrame([(write(("xu", "zy", "qo")),), (write(("ba", "do", "ki")),)], "text string")
    assert [x[0] for x in new.select(language.language_of(new["text"], model)["lang"]).collect()] == ["rare", "common"]


def test_quality_of_held_out_documents(spark, sf001):
    found = quality.score_document_quality(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_quality_does_not_depend_on_neighbours(spark):
    """Short made-up texts, scored alone and between others, some of which begin or end alike."""
    r = random.Random(3)
    texts = ["".join(r.choice("ab é") for _ in range(r.randint(0, 9))) for _ in range(300)] + ["a", "a", None, "", "a a"]
    model = quality.QualityModel(np.random.default_rng(5).normal(size=1 << quality.BITS), 0.1)
    score = lambda rows: spark.createDataFrame([(t,) for t in rows], "text string").coalesce(1).select("text", quality.quality_of(F.col("text"), model)).collect()
    found = {}
    for text, value in score(texts) + score(texts[::-1]) + score(r.sample(texts, len(texts))):
        assert abs(found.setdefault(text, value) - value) < 1e-9


def test_toxic_windows_are_found_in_new_texts():
    """The texts and their bad words, all forms of one stem, are made up for the test."""
    r = random.Random(2)

    def write(toxic):
        words = ["".join(r.choice(("ba", "do", "ki", "lu", "me")) for _ in range(r.randint(1, 4))) for _ in range(r.randint(20, 150))]
        for _ in range(3 * toxic):
            words[r.randrange(len(words))] = "zorg" + r.choice(("", "ba", "ki", "lume", "dodo"))
        return " ".join(words)

    labels = np.arange(600) % 2
    texts = pa.array([write(x) for x in labels])
    net = toxicity.train(texts[:400], labels[:400])
    words = toxicity.Words(next(tx.chunks(texts[400:], 1 << 30)), tx.SpanHasher())
    starts, first = words.windows()
    ends = words.firsts[1:][np.repeat(np.arange(200), np.diff(first))]
    highest = np.maximum.reduceat(toxicity.score_windows(net, words, starts, ends), first[:-1])
    assert ((highest > 0) == (labels[400:] == 1)).mean() > 0.95


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert language.drop_unidentified(docs).count() == 1
    assert quality.train_quality_model(docs, labels) is None
    assert toxicity.train_toxicity_model(docs, labels) is None


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    texts = ["Don't stop, the Été. 12's", "<|ENDOFTEXT|> x", None, "", "word other " * 5000] + [f"text {i} " * (i % 90) for i in range(400)]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(whole.get(r.doc_id, []))
        whole.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, np.uint32))
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    tokenizer = Tokenizer.from_file(path)
    assert whole == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    assert all(n <= packing.WINDOW and n & (n - 1) == 0 for n in sequences.values())
