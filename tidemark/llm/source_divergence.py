"""How far the sources of a language differ in their words, from exact joint tables of word counts.

A language keeps the terms that enough of its documents hold. In each source, a
kept term has a share of all kept words, slightly smoothed; two sources differ by
the sum of the differences of these shares over all terms.

The share depends on nothing but the source and the number of occurrences there,
and thousands of terms occur equally often. So terms are not compared one by one.
Each source gets one indicator column for each number of occurrences, its levels.
The columns of one source, transposed, times those of another count the terms at
every pair of levels: their joint table. Pricing each cell once gives the sum.

Terms are multiplied in blocks of about the same frequency, in which few levels
occur, and the prices of all blocks are added up. Counts and prices are whole
numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.components import saved

LEAST_DOCUMENTS = 30
SMOOTHING = 5
SHARE = 1_000_000_000
TERMS = 50

BLOCK_TERMS = 1024
BLOCK_SOURCES = 64

#: Words that may be frequent enough are marked in so many bits of their hash. Rare ones, which are most, are not counted by source.
FILTER_BITS = 22
#: Counts of so many chunks of text, of so many bytes each, are merged in memory.
MERGED_CHUNKS = 16
CHUNK_BYTES = 1 << 19

BREAKS = np.zeros(256, bool)
BREAKS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def _words(texts: pa.Array, langs: np.ndarray, hasher: tx.SpanHasher) -> Iterator[tuple]:
    """Per chunk of texts: its folded bytes, first and end byte of each word, the number of its text, and a hash of language and word."""
    done = 0
    for chunk in tx.chunks(texts, CHUNK_BYTES):
        folded = tx.Chunk(tx.FOLD[chunk.data], chunk.offsets)
        starts, ends, firsts = tx.word_spans(folded, BREAKS)
        hasher.load(folded.data)
        text = np.repeat(np.arange(done, done + len(chunk)), np.diff(firsts))
        yield folded.data, starts, ends, text, tx.mix(hasher.spans(starts, ends) + langs[text])
        done += len(chunk)


def _counted(text: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct combination of ``keys``: the place of one of its words, their number, and the number of their texts."""
    order = np.lexsort((text, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    new_text = new.copy()
    new_text[1:] |= text[order[1:]] != text[order[:-1]]
    edges = np.append(np.flatnonzero(new), len(order))
    return order[edges[:-1]], np.diff(edges), np.diff(np.append(0, np.cumsum(new_text))[edges])


def _added(words: list[np.ndarray], docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``words`` of several chunks with their documents added up."""
    words, docs = np.concatenate(words), np.concatenate(docs)
    order = np.argsort(words)
    words = words[order]
    firsts = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
    return words[firsts], np.add.reduceat(docs[order], firsts) if len(firsts) else docs


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a language, by its hash, the number of documents in the batch that hold it."""
    hasher = tx.SpanHasher()
    for batch in batches:
        words, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
        for *_, text, word in _words(batch.column(1), batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), hasher):
            first, _, n = _counted(text, word)
            words.append(word[first])
            docs.append(n.astype(np.int32))
            if len(words) > MERGED_CHUNKS:
                words, docs = ([x] for x in _added(words, docs))
        words, docs = _added(words, docs)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(docs.astype(np.int64))], ["word", "docs"])


def _term_counts(frequent):
    """Occurrences and documents of the ``frequent`` words in each group of a batch."""

    def merged(parts: list[pa.Table]) -> list[pa.RecordBatch]:
        found = pa.concat_tables(parts).group_by(["group", "term"]).aggregate([("n", "sum"), ("docs", "sum")]).combine_chunks()
        return found.set_column(1, "term", found["term"].cast(pa.string())).rename_columns(["group", "term", "n", "docs"]).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tx.SpanHasher()
        for batch in batches:
            langs, groups = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            parts = []
            for data, starts, ends, text, word in _words(batch.column(1), langs.view(np.uint64), hasher):
                chosen = np.flatnonzero(frequent.value[(word >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                text, word = text[chosen], word[chosen]
                first, n, docs = _counted(text, word, groups[text])
                data, at = data.tobytes(), chosen[first]
                terms = [data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                parts.append(pa.table({"group": groups[text[first]], "term": pa.array(terms, pa.binary()), "n": n, "docs": docs}))
                if len(parts) == MERGED_CHUNKS:
                    yield from merged(parts)
                    parts = []
            if parts:
                yield from merged(parts)

    return count


def _share(n: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a term that occurs ``n`` times, in parts of ``SHARE``. Decimals keep it exact at any size."""
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SHARE).cast("decimal(10,0)")
    return F.call_function("div", above, (total + SMOOTHING * kept).cast("decimal(20,0)")) + 1


def _differences(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """For each two sources of a block of terms, the differences of their shares, summed.

    Rows without a term give the share of a source's absent terms, and the number
    of terms in the block, some of which none of these sources may hold. If there
    are two sides of sources, only pairs across them are wanted.
    """
    sources, source = np.unique(rows["group"].to_numpy(), return_inverse=True)
    absent = rows["term"].is_null().to_numpy()
    known, term = np.unique(rows["term"].drop_null().to_numpy(), return_inverse=True)
    share, side = rows["share"].to_numpy(), np.zeros(len(sources), np.int64)
    side[source] = rows["side"].to_numpy()
    shares = np.zeros((len(sources), rows["terms"].to_numpy().max()), np.int64)
    shares[source[absent]] = share[absent][:, None]
    shares[source[~absent], term] = share[~absent]
    levels, columns = [], []
    for own in shares:
        price, level = np.unique(own, return_inverse=True)
        levels.append(price)
        columns.append(level[:, None] == np.arange(len(price)))
    one_side, found = key[-2] == key[-1], []
    for i in range(len(sources)):
        turned = columns[i].T.astype(np.float32)
        for k in range(i + 1, len(sources)):
            if one_side or side[i] != side[k]:
                joint = (turned @ columns[k].astype(np.float32)).astype(np.int64)
                found.append((sources[i], sources[k], (joint * np.abs(levels[i][:, None] - levels[k])).sum()))
    a, b, value = zip(*found) if found else ((), (), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "value": pa.array(value, pa.int64())})


def _pair_differences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``value`` for every two groups of a language that keeps any term."""
    band, size = F.length(F.bin("everywhere")), lambda n, limit: F.ceil(n / limit).cast("long")
    terms = counts.select("lang", band.alias("band"), F.xxhash64("term").alias("id")).distinct()
    bands = terms.groupBy("lang", "band").agg(size(F.count("*"), BLOCK_TERMS).alias("parts"))
    sides = groups.groupBy("lang").agg(size(F.count("*"), BLOCK_SOURCES).alias("sides"))
    groups = groups.join(sides, "lang").select("lang", "group", "total", "kept", "sides", F.pmod("group", "sides").alias("side"))

    block, part = ["lang", "band", "part"], F.pmod("id", "parts").alias("part")
    blocks = terms.join(bands, ["lang", "band"]).groupBy("lang", "band", part).agg(F.count("*").alias("terms"))
    share = lambda n: _share(n, F.col("total"), F.col("kept")).alias("share")
    absent = blocks.join(groups, "lang").select(*block, "group", F.lit(None).cast("long").alias("term"), "terms", share(F.lit(0)), "side", "sides")
    placed = counts.select("lang", "group", "n", band.alias("band"), F.xxhash64("term").alias("id")).join(bands, ["lang", "band"])
    present = placed.join(groups.drop("lang"), "group").select(
        "lang", "band", part, "group", F.col("id").alias("term"), F.lit(0).cast("long").alias("terms"), share(F.col("n")), "side", "sides"
    )
    every = present.unionByName(absent).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)))
    every = every.select(*block, "group", "term", "terms", "share", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    found = every.groupBy(*block, "low", "high").applyInArrow(_differences, "a long, b long, value long")
    return found.groupBy("a", "b").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = LEAST_DOCUMENTS, terms: int = TERMS
) -> DataFrame:
    """Per ``lang`` and ``source``, the distance to every other source and the terms that it uses most beyond its language.

    ``part`` is ``pair`` or ``term``, ``item`` the other source or the term, and
    ``value`` the difference in billionths; ``rank`` counts from the largest.
    A language keeps the terms that at least ``least`` of its documents hold, and
    each source reports up to ``terms`` of them. NULL counts as an empty text or
    name. Repeated rows count each time. Sources without kept terms are compared
    like others; in a language without any, all distances are 0.
    """
    name = lambda c: F.coalesce(docs[c].cast("string"), F.lit(""))
    own = docs.select(name(lang).alias("lang"), name(source).alias("source"), docs[text].alias("text")).withColumn("group", F.xxhash64("lang", "source"))
    groups = saved(own.select("group", "lang", "source").distinct(), "groups")
    own = own.select(F.xxhash64("lang").alias("lang"), "text", "group")
    held = own.select("lang", "text").mapInArrow(_document_counts, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    frequent = np.zeros(1 << FILTER_BITS, bool)
    slot = F.shiftrightunsigned("word", 64 - FILTER_BITS)
    frequent[held.where(F.col("docs") >= least).select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    counts = own.mapInArrow(_term_counts(docs.sparkSession.sparkContext.broadcast(frequent)), "group long, term string, n long, docs long")
    counts = saved(counts.groupBy("group", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    counts = counts.join(groups.select("group", "lang"), "group")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("everywhere"), F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs")
    counts = saved(counts.drop("docs").join(kept, ["lang", "term"]), "kept-counts")

    totals = counts.groupBy("group").agg(F.sum("n").alias("total"))
    per_lang = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("kept"))
    groups = groups.join(totals, "group", "left").join(per_lang, "lang", "left").fillna(0, ["total", "lang_total", "kept"])
    groups = saved(groups, "groups")

    mine, whole = _share(F.col("n"), F.col("total"), F.col("kept")), _share(F.col("everywhere"), F.col("lang_total"), F.col("kept"))
    beyond = counts.drop("lang").join(groups, "group").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (mine - whole).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = beyond.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= terms)

    found = _pair_differences(counts, groups)
    both = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("group").alias("b"))
    pairs = groups.select("lang", "source", F.col("group").alias("a")).join(others, "lang").where("a <> b").join(both, ["a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)


def audit_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ, over all documents."""
    return audit_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
