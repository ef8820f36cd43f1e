"""Ranked search for many queries at once, over an index divided by terms.

Documents are indexed in segments of bounded size. In a segment, each term has
the places of its documents and its occurrences there. Terms are dealt out to
owners by how common they are. Bundles of items pass the owners one after
another, rarest terms first. A bundle carries what its documents have scored so
far, by item and document; each owner adds whole-number contributions of its own
terms. So few documents travel between owners, and the most common terms, which
touch nearly every document, come last, where only the best ones leave.

Every bundle visits every segment, and the best of all segments meet at the end.
Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.components import saved

BEST = 10
#: Weight of a document's length, in percent.
LENGTH_PERCENT = 75
#: Each owner but the last holds the terms that are in up to this share of all documents.
OWNERS = (0.002, 0.02)
SEGMENT_DOCS = 8192
BUNDLE_ITEMS = 128
#: Words of documents are looked up in so many bits of the terms asked for.
FILTER_BITS = 20

BREAKS = np.zeros(256, bool)
BREAKS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

_INDEX = "segment long, term long, docs array<long>, places array<int>, counts array<int>"
_SCORES = "segment long, bundle long, docs array<long>, lengths array<int>, items array<long>, places array<int>, scores array<long>"
_RANKED = "item long, doc long, score long"


def _terms(chunk: tx.Chunk, hasher: tx.SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of the chunk, and where each text's terms begin."""
    folded = tx.Chunk(tx.FOLD[chunk.data], chunk.offsets)
    starts, ends, firsts = tx.word_spans(folded, BREAKS)
    hasher.load(folded.data)
    return hasher.spans(starts, ends), firsts


def _counted(terms: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct term of each text and how often it occurs, by term and text."""
    order = np.lexsort((texts, terms))
    terms, texts = terms[order], texts[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (texts[1:] != texts[:-1])
    first = np.flatnonzero(new)
    return terms[first], texts[first], np.diff(np.append(first, len(terms)))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = tx.SpanHasher()
    for batch in batches:
        items, done = batch.column(0).to_numpy(zero_copy_only=False), 0
        for chunk in tx.chunks(batch.column(1)):
            terms, firsts = _terms(chunk, hasher)
            terms, texts, n = _counted(terms, np.repeat(np.arange(len(chunk)), np.diff(firsts)))
            yield pa.RecordBatch.from_arrays([pa.array(items[done + texts]), pa.array(terms.view(np.int64)), pa.array(n, pa.int64())], ["item", "term", "n"])
            done += len(chunk)


def _slots(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _index(asked, size: int):
    """Segments of the documents: a row without term for the documents and their lengths, and a row for each term that may be asked for."""

    def rows(part: int, docs: list[np.ndarray], lengths: list[np.ndarray], found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        def batch(terms, edges, places, counts, docs=None):
            lists = lambda x, kind: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x, kind))
            n = len(edges) - 1
            columns = [pa.array(np.full(n, part), pa.int64()), terms, pa.nulls(n, pa.list_(pa.int64())) if docs is None else lists(docs, pa.int64())]
            return pa.RecordBatch.from_arrays([*columns, lists(places, pa.int32()), lists(counts, pa.int32())], ["segment", "term", "docs", "places", "counts"])

        docs, lengths = np.concatenate(docs), np.concatenate(lengths)
        yield batch(pa.nulls(1, pa.int64()), [0, len(docs)], np.arange(len(docs)), lengths, docs)
        terms, places, counts = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(terms, kind="stable")
        terms, places, counts = terms[order], places[order], counts[order]
        first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[: len(terms)])
        yield batch(pa.array(terms[first].view(np.int64)), np.append(first, len(terms)), places, counts)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        hasher, segment = tx.SpanHasher(), TaskContext.get().partitionId() << 32
        docs, lengths, found, n = [], [], [], 0
        for batch in batches:
            own, done = batch.column(0).to_numpy(zero_copy_only=False), 0
            for chunk in tx.chunks(batch.column(1)):
                if n and n + len(chunk) > size:
                    yield from rows(segment, docs, lengths, found)
                    segment, docs, lengths, found, n = segment + 1, [], [], [], 0
                terms, firsts = _terms(chunk, hasher)
                places = np.repeat(np.arange(n, n + len(chunk)), np.diff(firsts))
                wanted = asked.value[_slots(terms)]
                found.append(_counted(terms[wanted], places[wanted]))
                docs.append(own[done : done + len(chunk)])
                lengths.append(np.diff(firsts))
                done, n = done + len(chunk), n + len(chunk)
        if n:
            yield from rows(segment, docs, lengths, found)

    return index


def _owner(documents: int, tokens: int, best: int | None):
    """What one owner does with a bundle: add its terms' contributions, then pass all scores on, or the ``best`` ones at the last owner."""

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        values = lambda table, name, i: table[name][i].values.to_numpy()
        docs, lengths = values(bundle, "docs", 0), values(bundle, "lengths", 0)
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths.astype(np.int64) * documents // max(1, tokens)
        carried = values(bundle, "items", 0)
        asking = [postings["asking"][i].values for i in range(len(postings))]
        items = np.unique(np.concatenate([carried, *[a.field("item").to_numpy() for a in asking]]))
        scores = np.zeros((len(items), len(docs)), np.int64)
        scores[np.searchsorted(items, carried), values(bundle, "places", 0)] = values(bundle, "scores", 0)
        for i, own in enumerate(asking):
            places, n = values(postings, "places", i), values(postings, "counts", i).astype(np.int64)
            gain = 1_000_000_000 * n // (1000 * n + 8 * length[places])
            for row, weight in zip(np.searchsorted(items, own.field("item").to_numpy()), own.field("weight").to_numpy()):
                scores[row, places] += weight * gain
        if best is None:
            row, place = np.nonzero(scores)
            one = lambda x, kind: pa.array([x], pa.list_(kind))
            lists = [one(docs, pa.int64()), one(lengths, pa.int32()), one(items[row], pa.int64()), one(place, pa.int32()), one(scores[row, place], pa.int64())]
            return pa.Table.from_arrays([bundle["segment"], bundle["bundle"], *lists], ["segment", "bundle", "docs", "lengths", "items", "places", "scores"])
        ranked = []
        for row, item in enumerate(items):
            at = np.flatnonzero(scores[row])
            if len(at) > best:
                at = at[scores[row, at] >= np.partition(scores[row, at], len(at) - best)[len(at) - best]]
            at = at[np.lexsort((docs[at], -scores[row, at]))][:best]
            ranked.append((np.full(len(at), item), docs[at], scores[row, at]))
        columns = [np.concatenate(x) for x in zip(*ranked)] if ranked else [np.zeros(0, np.int64)] * 3
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc", "score"])

    return add


def search(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id", best: int = BEST) -> DataFrame:
    """The ``best`` documents of each item: ``item_key``, ``rank``, ``doc_id`` and ``score``.

    NULL and empty texts have no terms: such documents are never found, and such
    items find nothing. Equal scores are ranked by ascending id, and what scores
    nothing is left out. Documents that share an id are ranked each on its own;
    those with a NULL id are left out altogether. Items that share id and text are
    one; those that share only the id are ranked each on its own.
    """
    spark = docs.sparkSession
    numbered = items.select(items[item_key].alias("item_id"), items[item_text].alias("text")).distinct()
    numbered = saved(numbered.withColumn("item", F.monotonically_increasing_id()), "items")
    asked = saved(numbered.select("item", "text").mapInArrow(_item_terms, "item long, term long, n long"), "item-terms")
    bits = np.zeros(1 << FILTER_BITS, bool)
    slot = F.shiftrightunsigned("term", 64 - FILTER_BITS)
    bits[asked.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True  # one row for each bit at most

    owned = docs.where(docs[key].isNotNull()).select(docs[key].cast("long").alias("doc"), docs[text].alias("text"))
    index = saved(owned.mapInArrow(_index(spark.sparkContext.broadcast(bits), SEGMENT_DOCS), _INDEX), "term-index")
    segments = index.where("term is null").select("segment", "docs", F.col("counts").alias("lengths"))
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n)
    documents, tokens = segments.agg(F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.sum(total)).first()
    documents, tokens = documents or 0, tokens or 0

    bundles = max(1, math.ceil(numbered.count() / BUNDLE_ITEMS))
    held = index.where("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("held"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("held") + 1)))
    owner = sum((F.col("held") > share * documents).cast("int") for share in OWNERS)
    asking = asked.join(held, "term").groupBy("term", F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle"), owner.alias("owner"))
    asking = asking.agg(F.collect_list(F.struct("item", (F.col("n") * weight).alias("weight"))).alias("asking"))
    postings = index.where("term is not null").join(asking, "term").select(
        F.col("segment").alias("at"), F.col("bundle").alias("by"), "owner", "places", "counts", "asking"
    )

    none = lambda kind: F.array().cast(f"array<{kind}>")
    visits = segments.select(
        "segment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))).alias("bundle"), "docs", "lengths",
        none("long").alias("items"), none("int").alias("places"), none("long").alias("scores"),
    )
    for turn in range(len(OWNERS) + 1):
        last = turn == len(OWNERS)
        own = postings.where(F.col("owner") == turn)
        visits = visits.groupBy("segment", "bundle").cogroup(own.groupBy("at", "by")).applyInArrow(
            _owner(documents, tokens, best if last else None), _RANKED if last else _SCORES
        )
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = visits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(numbered, "item").select(F.col("item_id").alias(item_key), "rank", F.col("doc").alias("doc_id"), "score")


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, among all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return search(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
