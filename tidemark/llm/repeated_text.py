"""Removal of text that occurs earlier in the corpus, by sorting suffixes.

A byte goes if it lies in a string of 100 bytes that also starts earlier, in a
document with a smaller id or further up in the same one.

Not every suffix is sorted. In each 100 bytes one place is marked by the
smallest hash of the 50 bytes that start there, so equal strings have their mark
at the same spot, and only suffixes at marks count. Sampled splitters deal them
out in ranges of their leading bytes, and each range is sorted on its own. A
suffix whose surroundings, all strings that its mark stands for, equal those of
one sorted before it is repeated as a whole. Where only the leading bytes agree,
every single string is sorted in a second round. Comparing the first entry of a
range with the last of the range before closes the gaps between ranges.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.components import saved

LENGTH = 100
LEAD = 50

#: A place is one number: 22 bits of a checksum of the text, 31 of the first string's start, 10 of how many more start after it.
MORE_BITS, START_BITS, TEXT_BITS = 10, 31, 22

_ROW = "lead long, same long, doc long, place long"
_NAMES = ["lead", "same", "doc", "place"]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64), pa.int64())


def _text_code(data: bytes | np.ndarray) -> int:
    return (zlib.crc32(data) & ((1 << TEXT_BITS) - 1)) << (START_BITS + MORE_BITS)


def _places(codes: np.ndarray | int, start: np.ndarray, last: np.ndarray) -> np.ndarray:
    return codes | start << MORE_BITS | last - start


def _stretches(places: list[int] | None, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and last string start of the ``places`` that lie in the text ``data``, not in another one of the same key."""
    found = np.array(places or (), np.int64)
    if len(found):
        found = found[found >> (START_BITS + MORE_BITS) == _text_code(data) >> (START_BITS + MORE_BITS)]
    start = found >> MORE_BITS & ((1 << START_BITS) - 1)
    return start, start + (found & ((1 << MORE_BITS) - 1))


def marked_suffixes(chunk: tx.Chunk, hasher: tx.SpanHasher, length: int, lead: int) -> tuple[np.ndarray, ...]:
    """For each mark: hash of its leading bytes, hash of its surroundings, text number, first and last string start.

    Starts count from the beginning of the text.
    """
    hasher.load(chunk.data)
    n, span = len(chunk.data), length - lead + 1
    at = np.arange(max(0, n - lead + 1))
    hashes = hasher.spans(at, at + lead)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        width += step
    text = np.repeat(np.arange(len(chunk)), np.diff(chunk.offsets))
    starts = np.arange(max(0, n - length + 1))
    starts = starts[text[starts] == text[starts + length - 1]]
    marks = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (text[starts[1:]] != text[starts[:-1]])
    first = np.flatnonzero(new)
    low, high = starts[first], starts[np.append(first[1:], len(starts)) - 1] if len(first) else starts
    mark = marks[first]
    same = tx.mix(hasher.spans(low, high + length) + (mark - low).astype(np.uint64))
    base = chunk.offsets[text[low]]
    return hashes[mark], same, text[low], low - base, high - base


def _marks(length: int, lead: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tx.SpanHasher()
        for batch in batches:
            docs, at = batch.column(0).to_numpy(zero_copy_only=False), 0
            for chunk in tx.chunks(batch.column(1)):
                leads, same, text, low, high = marked_suffixes(chunk, hasher, length, lead)
                codes = np.array([_text_code(chunk.data[a:b]) for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:])], np.int64)
                places = _places(codes[text], low, high)
                yield pa.RecordBatch.from_arrays([_signed(leads), _signed(same), pa.array(docs[at + text], pa.int64()), pa.array(places)], _NAMES)
                at += len(chunk)

    return find


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over one sorted range: ``state`` 1 for rows equal to an earlier one, 0 for first ones whose lead is not theirs alone.

    What a batch or range cannot decide counts as 0. The first and last rows of
    the range come once more, with states 2 and 3, and only these with their hashes.
    """
    part, held, tail = TaskContext.get().partitionId(), None, None

    def out(columns: list[np.ndarray], state: np.ndarray) -> pa.RecordBatch:
        hashes = [pa.array(c, pa.int64(), mask=state < 2) for c in columns[:2]]
        others = [pa.array(c, pa.int64()) for c in (*columns[2:], state, np.full(len(state), part))]
        return pa.RecordBatch.from_arrays([*hashes, *others], [*_NAMES, "state", "part"])

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is None:
            yield out([c[:1] for c in columns], np.array([2]))
        joined = [np.concatenate([[h], c]) for h, c in zip(held, columns)] if held else columns
        lead, same, doc, place = joined
        new_lead = np.ones(len(lead), bool)
        new_lead[1:] = lead[1:] != lead[:-1]
        new_same = new_lead.copy()
        new_same[1:] |= same[1:] != same[:-1]
        first = np.maximum.accumulate(np.where(new_same, np.arange(len(lead)), 0))
        again = (doc != doc[first]) | (place != place[first])
        group = np.cumsum(new_lead) - 1
        kinds = np.bincount(group, weights=new_same)
        kinds[[0, -1]] = 2
        state = np.where(again, 1, np.where(kinds[group] > 1, 0, -1))
        skip = 1 if held else 0
        chosen = np.flatnonzero(state >= 0)
        chosen = chosen[chosen >= skip]
        yield out([c[chosen] for c in joined], state[chosen])
        held = [c[first[-1]] for c in joined]
        tail = [c[-1:] for c in joined]
    if tail:
        yield out(tail, np.array([3]))


def sorted_repeats(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` dealt out in ranges by sampled splitters, sorted and scanned."""
    ranges = rows.repartitionByRange(*_NAMES).sortWithinPartitions(*_NAMES)
    return saved(ranges.mapInArrow(_scan, f"{_ROW}, state long, part long"), name)


def _across_ranges(scanned: DataFrame) -> DataFrame:
    """First rows of ranges that repeat the last row of the range before. There are two rows for each range to look at."""
    ends = scanned.where("state >= 2")
    before = Window.orderBy("part", "state")
    lag = lambda c: F.lag(c).over(before)
    equal = lambda c: lag(c) == F.col(c)
    looked = ends.withColumn("again", equal("lead") & equal("same") & ~(equal("doc") & equal("place")))
    return looked.where("state = 2 and again").select("doc", "place")


def _strings(length: int):
    """Every single string of the given stretches of a text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tx.SpanHasher()
        for batch in batches:
            for doc, text, parts in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                first, last = _stretches(parts.as_py(), data)
                if not len(first):
                    continue
                hasher.load(np.frombuffer(data, np.uint8))
                at = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)]))
                same = _signed(hasher.spans(at, at + length))
                none = pa.array(np.zeros(len(at), np.int64))
                places = _places(_text_code(data), at, at)
                yield pa.RecordBatch.from_arrays([same, none, pa.array(np.full(len(at), doc.as_py()), pa.int64()), pa.array(places)], _NAMES)

    return find


def _cut(length: int, keep_text: bool):
    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.to_pylist(), parts.to_pylist()):
            data = (text or "").encode()
            gone = np.zeros(len(data) + 1, np.int64)
            first, last = _stretches(own, data)
            np.add.at(gone, first, 1)
            np.subtract.at(gone, last + length, 1)
            gone = np.cumsum(gone)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return cut


def remove_repeated_text(
    docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH, lead: int = LEAD, keep_text: bool = True
) -> DataFrame:
    """For each row its ``doc_id`` and a struct ``cut``: sizes, number of removed runs, and hash and bytes of what is kept.

    A NULL text counts as empty. Rows that share a key and text do not count as
    repeats of each other; with different texts they are documents of their own,
    in an order set by their texts. Texts shorter than ``length`` lose nothing. Rows with a
    NULL key stay whole and remove nothing elsewhere. What is kept is bytes, as a
    run may end within a character.
    """
    if length - lead >= 1 << MORE_BITS:
        raise ValueError(f"length may exceed lead by less than {1 << MORE_BITS}")
    own = docs.select(docs[key].cast("long").alias("doc"), docs[text].alias("text"))
    known = own.where("doc is not null")
    marks = sorted_repeats(known.mapInArrow(_marks(length, lead), _ROW), "marks")
    gather = lambda rows: rows.groupBy("doc").agg(F.collect_list("place").alias("parts"))
    open_ = gather(marks.where("state = 0 or state = 2"))
    strings = known.join(open_, "doc").select("doc", "text", "parts").mapInArrow(_strings(length), _ROW)
    single = sorted_repeats(strings, "strings")
    repeats = marks.where("state = 1").select("doc", "place")
    repeats = repeats.unionByName(single.where("state = 1").select("doc", "place")).unionByName(_across_ranges(single))
    parts = gather(repeats).withColumnRenamed("doc", "at")
    done = own.join(parts, own["doc"] == parts["at"], "left")
    kind = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return done.select(F.col("doc").alias("doc_id"), F.arrow_udf(_cut(length, keep_text), kind)("text", "parts").alias("cut"))


def report_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many bytes occur earlier in the corpus, and a hash of the others."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_text(docs, keep_text=False).select("doc_id", "cut.*").drop("kept")
