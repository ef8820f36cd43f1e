"""Removal of passages that an earlier document also holds, with a count-min sketch in front.

A word goes if it lies in a window of 50 consecutive words that also starts in a
document with a smaller id. White space between the words does not matter.

Few windows are repeated, so a first pass only estimates how often each one
occurs. A window is counted under its key, the smallest hash of the 25-word runs
in it: equal windows have equal keys, and neighbours mostly share theirs. Every
batch of documents fills a count-min sketch; merged, the sketches never count a
key too low. A second pass groups only the windows whose keys were estimated to
occur twice, so no repeat is lost, whatever the load of the sketch. A sketch that
is too small for its table lets more windows through to the second pass; it
changes the cost and not the result.

Neighbouring windows with one key are first grouped as one stretch. Only where
stretches of one key differ, at the ends of passages, are single windows grouped.

Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.components import saved

LENGTH = 50
LEAD = 25

#: Rows of the sketch, cells of a row, and cells that are merged together. Merged, it takes 16 MB at any size of the table.
DEPTH = 2
CELL_BITS = 26
BLOCK_BITS = 20

_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_COLUMNS = ["key", "same", "doc", "body", "start", "last"]
_ROW = ", ".join(f"{c} long" for c in _COLUMNS)
_SKETCH = "block int, cells array<int>"


class WordRuns:
    """Hashes of runs of words, given a hash of each word."""

    def __init__(self, words: np.ndarray) -> None:
        powers = lambda base: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(len(words), base, np.uint64)]))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE)[:-1], dtype=np.uint64)])
        self.inverses = powers(_BASE_INVERSE)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return tx.mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def _least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """For each place but the last ones, the smallest of the ``reach`` values from there on."""
    width = 1
    while width < reach:
        step = min(width, reach - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def stretches(chunk: tx.Chunk, hasher: tx.SpanHasher, length: int, lead: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one key: key, number of the text, first and last window.

    Windows are numbered by their first word among all words of the chunk. Where
    each text's words begin, and their hashes, come last.
    """
    starts, ends, firsts = tx.word_spans(chunk, tx.SPACE)
    hasher.load(chunk.data)
    runs = WordRuns(hasher.spans(starts, ends))
    none = np.zeros(0, np.int64)
    if len(starts) < length:
        return none.astype(np.uint64), none, none, none, firsts, runs
    leads = np.arange(len(starts) - lead + 1)
    keys = _least_in_reach(runs.hashes(leads, leads + lead), length - lead + 1)
    text = np.repeat(np.arange(len(chunk)), np.diff(firsts))
    at = np.arange(len(keys))
    at = at[text[at] == text[at + length - 1]]
    keys, text = keys[at], text[at]
    new = np.ones(len(at), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    return keys[first], text[first], at[first], at[last], firsts, runs


def _cells(keys: np.ndarray) -> np.ndarray:
    """The cell of each key in every row of the sketch; rows follow each other."""
    rows = np.arange(DEPTH, dtype=np.uint64)[:, None]
    return (tx.mix(keys + rows * np.uint64(_BASE)) >> np.uint64(64 - CELL_BITS)).astype(np.int64) + (rows.astype(np.int64) << CELL_BITS)


def _counted(keys: np.ndarray) -> pa.RecordBatch:
    """A sketch of ``keys``: per block its filled cells, those filled more than once twice."""
    cells, n = np.unique(_cells(keys), return_counts=True)
    cells = np.repeat(cells, np.minimum(n, 2))
    edges = np.searchsorted(cells, np.arange((DEPTH << CELL_BITS - BLOCK_BITS) + 1) << BLOCK_BITS)
    blocks = np.flatnonzero(np.diff(edges))
    lists = pa.ListArray.from_arrays(pa.array(np.append(edges[blocks], len(cells)), pa.int32()), pa.array(cells & (1 << BLOCK_BITS) - 1, pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), lists], ["block", "cells"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, one bit per cell: whether all sketches together filled it twice."""
    once, twice = {}, {}
    for batch in batches:
        for block, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            if block not in once:
                once[block], twice[block] = np.zeros((2, 1 << BLOCK_BITS), bool)
            cells = cells.values.to_numpy()
            again = cells[1:][cells[1:] == cells[:-1]]
            twice[block][cells[once[block][cells]]] = True
            twice[block][again] = True
            once[block][cells] = True
    for block, cells in twice.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(cells, bitorder="little").tobytes()])], ["block", "bits"])


def _repeated(sketches: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for keys: whether ``sketches``, merged, say that one occurs twice. Fits in fixed memory."""
    merged = sketches.repartition("block").mapInArrow(_merge, "block int, bits binary").toArrow()
    bits = np.zeros(DEPTH << CELL_BITS - 3, np.uint8)
    for block, own in zip(merged["block"].to_pylist(), merged["bits"].to_pylist()):
        bits[block << BLOCK_BITS - 3 : block + 1 << BLOCK_BITS - 3] = np.frombuffer(own, np.uint8)
    shared = sketches.sparkSession.sparkContext.broadcast(bits)

    def test(keys: np.ndarray) -> np.ndarray:
        cells = _cells(keys)
        return (shared.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).all(0)

    return test


def _sketch_windows(length: int, lead: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tx.SpanHasher()
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for chunk in tx.chunks(batch.column(0)):
                keys, text, *_ = stretches(chunk, hasher, length, lead)
                order = np.lexsort((keys, text))
                keys, text = keys[order], text[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
                found.append(keys[new])
            yield _counted(np.concatenate(found))

    return sketch


def _sketch_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _counted(np.repeat(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), 2))


def _find(length: int, lead: int, test: Callable[[np.ndarray], np.ndarray], single: bool):
    """The stretches whose keys pass ``test``, or every single window of them, placed by their first word in the text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tx.SpanHasher()
        for batch in batches:
            docs, bodies = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            done = 0
            for chunk in tx.chunks(batch.column(2)):
                keys, text, first, last, begins, runs = stretches(chunk, hasher, length, lead)
                chosen = test(keys)
                keys, text, first, last = keys[chosen], text[chosen], first[chosen], last[chosen]
                if single:
                    n = last - first + 1
                    keys, text = np.repeat(keys, n), np.repeat(text, n)
                    first = last = np.repeat(first - np.cumsum(n) + n, n) + np.arange(len(text))
                same, base = runs.hashes(first, last + length), begins[text]
                columns = [keys.view(np.int64), same.view(np.int64), docs[done + text], bodies[done + text], first - base, last - base]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _COLUMNS)
                done += len(chunk)

    return find


def _held_earlier(found: DataFrame) -> DataFrame:
    """The rows of ``found`` whose words a document with a smaller id holds too."""
    first = found.groupBy("same").agg(F.min("doc").alias("first"), F.max("doc").alias("other")).where("first < other")
    return found.join(first, "same").where("doc > first").select("doc", "body", "start", "last")


def _cut(length: int):
    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, parts.to_pylist()):
            words = (text.as_py() or "").encode().split()
            total = len(words)
            if own:
                gone = np.zeros(total + 1, np.int64)
                np.add.at(gone, [p["start"] for p in own], 1)
                np.add.at(gone, [p["last"] + length for p in own], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0)]
            rows.append((total, total - len(words), b" ".join(words).decode()))
        kinds = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))

    return cut


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH, lead: int = LEAD) -> DataFrame:
    """For each row its ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by single spaces.

    A NULL text has no words, and a text of fewer than ``length`` words loses
    none. What a text repeats of itself stays. Rows that share a key are no
    repeats of each other. Rows with a NULL key stay whole and remove nothing
    elsewhere.
    """
    own = docs.select(docs[key].cast("long").alias("doc"), F.xxhash64(docs[text]).alias("body"), docs[text].alias("text"))
    known = own.where("doc is not null")
    twice = _repeated(known.select("text").mapInArrow(_sketch_windows(length, lead), _SKETCH))
    whole = saved(known.mapInArrow(_find(length, lead, twice, False), _ROW), "stretches")
    differ = whole.groupBy("key").agg(F.min("same").alias("low"), F.max("same").alias("high")).where("low < high")
    open_ = _repeated(differ.select("key").mapInArrow(_sketch_keys, _SKETCH))
    single = saved(known.mapInArrow(_find(length, lead, open_, True), _ROW), "windows")
    repeats = _held_earlier(whole).unionByName(_held_earlier(single))
    parts = repeats.groupBy("doc", "body").agg(F.collect_list(F.struct("start", "last")).alias("parts"))
    done = own.join(parts, ["doc", "body"], "left")
    cut = F.arrow_udf(_cut(length), "n_words long, n_removed long, kept_text string")("text", "parts")
    return done.select(F.col("doc").alias("doc_id"), cut.alias("cut")).select("doc_id", "cut.*")


def report_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words an earlier document also holds, and a hash of the others."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    cut = remove_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
