"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles. Each register of its sketch
holds the logarithm, cut to a whole number, of the smallest of many exponentially
spread hash values; registers of a union are the larger ones of its parts, and
two sets agree in a register about as often as they overlap. Runs of registers
are the bands: documents that agree in a whole band are neighbours in its bucket,
ordered by the registers that follow, so that the most alike stand side by side.

Neighbours become candidates, candidates are estimated by the likelihood of the
registers of both, and those that may reach the threshold are verified on their
full sets. Documents with equal sets are one class from the start. Each document
is first tried with its best partner; only what this leaves in different groups
is tried further, so a group of thousands of copies costs a few links for each.

In a small bucket every two documents are candidates. In a large one each is only
tried with the one before it, which is enough to join many copies to one group.
Where a large bucket still holds several groups, such as unlike documents that
share one long passage, its documents are searched again without sketches: two
sets that are alike must share one of their rarest shingles, so only those are
joined, as many of each set as the sizes of both demand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.components import components, saved

SHINGLE = 5
PERCENT = 75
BANDS = 32
ROWS = 4
BASE = 1.02
#: Texts are cut into shingles about so many bytes at a time; the arrays for that take many times as much memory.
CHUNK_BYTES = 1 << 17
#: Pairs estimated below this are not verified: five standard errors under the threshold.
LEAST_ESTIMATE = 0.55
#: The same for pairs of large buckets, where the search by rare shingles finds the alike ones that this leaves out.
LIKELY_ESTIMATE = 0.7
#: In a bucket of so many documents, all are candidates of each other.
COMPLETE = 4
#: Sets that share a shingle are compared in lists of about so many.
LISTED = 512
#: A pair is dropped at all shingles it shares but the first, as far as the first is among so many of both sets.
REMEMBERED = 16
#: Shingles are counted by so many bits of their hash to tell common ones from rare ones.
COUNT_BITS = 18
#: Ids are marked in so many words of 64 bits to leave out most rows of other ids before a join.
MARK_WORDS = 1 << 18

_FACTORS = np.random.default_rng(31).integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles. A shorter text is one shingle, one without words none."""
    hasher = tx.SpanHasher()
    for chunk in tx.chunks(texts, CHUNK_BYTES):
        folded = tx.Chunk(tx.FOLD[chunk.data], chunk.offsets)
        starts, ends, firsts = tx.word_spans(folded, tx.SPACE)
        hasher.load(folded.data)
        words = hasher.spans(starts, ends)
        n = max(0, len(words) - SHINGLE + 1)
        runs = np.zeros(n, np.uint64)
        for k in range(SHINGLE):
            runs = tx.mix(runs + words[k : k + n] + np.uint64(k + 1))
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= SHINGLE:
                yield np.unique(runs[a : b - SHINGLE + 1])
            elif b > a:
                short = np.zeros(1, np.uint64)
                for k, w in enumerate(words[a:b]):
                    short = tx.mix(short + w + np.uint64(100 + k))
                yield short
            else:
                yield np.zeros(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set that is not empty, as 16-bit numbers."""
    own = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for a in range(0, len(own), 2048):
        least = np.minimum(least, (own[a : a + 2048] * _FACTORS[:, None]).min(1))
    spread = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(spread) / np.log(BASE)) + 100, 0, 65535).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, mixed, bands = [], [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            sums.append(int(s.sum(dtype=np.uint64).astype(np.int64)))
            mixed.append(int(np.bitwise_xor.reduce(tx.mix(s)).astype(np.int64)) if len(s) else 0)
            bands.append(registers(s).view(np.int64) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixed, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n", "sum", "mix", "bands"],
        )


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The likeliest similarity of each pair, from its registers (pairs by registers) and set sizes."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u, v = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    up, down = chance(u - v * j), chance(v - u * j)
    same = np.clip(1 - up - down, 1e-9, 1)
    likelihood = more * np.log(up) + less * np.log(down) + (a.shape[1] - more - less) * np.log(same)
    return j[np.arange(len(j)), likelihood.argmax(1)]


def _estimate(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
    own = lambda x: x.flatten().to_numpy(zero_copy_only=False).view(np.uint16).reshape(len(x), -1)
    size = lambda x: x.to_numpy(zero_copy_only=False).astype(float)
    return pa.array(estimate(own(a), own(b), size(n_a), size(n_b)) if len(a) else np.zeros(0))


def _alike(a: pa.Array, b: pa.Array) -> pa.Array:
    found = []
    for x, y in zip(shingle_sets(a), shingle_sets(b)):
        both = len(np.intersect1d(x, y, assume_unique=True))
        found.append(both > 0 and 100 * both >= PERCENT * (len(x) + len(y) - both))
    return pa.array(found, pa.bool_())


def _rows_of(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``id`` is in one of ``pairs``.

    Each id sets one bit of a table of fixed size that every task gets. Rows
    whose bit is not set are left out where they lie, so few others move.
    """
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    word, bit = F.pmod(F.xxhash64("id"), F.lit(MARK_WORDS)), F.expr("shiftleft(1L, cast(pmod(hash(id), 64) as int))")
    marks = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("marks"))
    marked = table.withColumn("word", word).join(F.broadcast(marks), "word").where(F.col("marks").bitwiseAND(bit) != 0)
    # Not a semi-join: Spark would move that one ahead of the marks.
    return marked.select(table.columns).join(ids, "id")


def _with_ends(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with the columns that ``table`` holds for ``a`` and for ``b``."""
    needed = _rows_of(pairs, table)
    end = lambda name: needed.select(F.col("id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])
    return pairs.join(end("a"), "a").join(end("b"), "b")


def _alike_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full sets are alike."""
    full = _with_ends(saved(pairs, "likely-pairs"), texts, "text")
    return full.where(F.arrow_udf(_alike, "boolean")("a_text", "b_text")).select("a", "b")


def _verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose sketches reach the estimate that they ask for, ``least``, and whose full sets are alike."""
    known = _with_ends(saved(pairs, "tried-pairs"), sketches, "n", "bands")
    likely = known.where(F.arrow_udf(_estimate, "double")("a_bands", "b_bands", "a_n", "b_n") >= F.col("least")).select("a", "b")
    return _alike_pairs(likely, texts)


def _beside(lead: DataFrame) -> DataFrame:
    """Each document in each bucket that it shares: the bucket's size, and the ids that it is to be tried with."""
    dealt = lead.select("id", "bands", F.posexplode("bands").alias("band", "value")).select(
        "id", "band", "value", F.get("bands", (F.col("band") + 1) % BANDS).alias("next")
    )
    whole = Window.partitionBy("band", "value")
    bucket = whole.orderBy("next", "id")
    placed = dealt.select(
        "id", "band", "value", F.lag("id", 1).over(bucket).alias("one"), F.lag("id", 2).over(bucket).alias("two"),
        F.first("id").over(bucket).alias("first"), F.count("*").over(whole).alias("size"),
    ).where("size > 1")
    beside = F.when(F.col("size") > COMPLETE, F.array("one")).otherwise(F.array("one", "two", "first"))
    return placed.select("id", "band", "value", beside.alias("beside"), "size")


def _crowded(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """``id`` and ``group`` of the documents in buckets that hold several groups and were not searched in full."""
    large = buckets.where(F.col("size") > COMPLETE)
    dealt = large.join(groups, large["id"] == groups["node"], "left").select("id", "band", "value", F.coalesce("component", "id").alias("group"))
    mixed = dealt.groupBy("band", "value").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return dealt.join(mixed, ["band", "value"], "left_semi").select("id", "group").distinct()


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for s in shingle_sets(batch.column(0)):
            found += np.bincount((s >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(found))
    at = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(found[at])], ["slot", "n"])


def _alike_by_rare_shingles(texts: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of ``texts`` (``id``, ``group``, ``text``) that are alike and in different groups.

    With the shingles of all sets in one order, the first one that two sets share
    must leave enough behind it in both. ``reach`` is the largest partner for
    which it does. The smaller set of a pair reaches at least its own size, which
    no set does by a common shingle unless it has few others; so the many sets
    that share a passage do not meet each other through it.
    """
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    table = texts.select("text").mapInArrow(_count_shingles, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, s in enumerate(shingle_sets(batch.column(2))):
                n = len(s)
                first = s[np.lexsort((s, shared.value[(s >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]))][: n + 1 + -PERCENT * n // 100]
                place = np.arange(len(first))
                reach = (100 + PERCENT) * (n - place) // PERCENT - n
                same = lambda x: pa.array(np.full(len(first), x, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [same(batch.column(0)[i].as_py()), same(batch.column(1)[i].as_py()), same(n), pa.array(first.view(np.int64)), pa.array(place, pa.int64()), pa.array(reach, pa.int64())],
                    ["id", "group", "n", "shingle", "place", "reach"],
                )

    columns = "id long, group long, n long, shingle long, place long, reach long"
    rare = saved(texts.select("id", "group", "text").mapInArrow(rarest, columns), "rare-shingles")
    small = F.col("reach") >= F.col("n")
    useful = rare.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("group").alias("low"), F.max("group").alias("high"), F.max(small).alias("small"))
    rare = rare.join(useful.where((F.col("low") < F.col("high")) & F.col("small")).select("shingle", "sets"), "shingle")
    rare = rare.withColumn("own", F.count("*").over(Window.partitionBy("shingle", "group")))
    earlier = Window.partitionBy("id").orderBy("place")
    rare = rare.withColumn("turn", F.row_number().over(earlier)).withColumn(
        "before", F.collect_list(F.when(F.col("turn") <= REMEMBERED, F.col("shingle"))).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    )
    # A large group has lists of its own, so that it is not compared with itself; small groups share theirs.
    large = F.col("own") > LISTED
    deal = lambda by, size: F.pmod(F.xxhash64(by), F.ceil(F.col(size) / LISTED))
    listed = lambda sets, name: sets.groupBy(
        "shingle", F.when(large, F.col("group")).alias(f"{name}_group"), F.when(large, deal("id", "own")).otherwise(deal("group", "sets")).alias(f"{name}_part")
    ).agg(F.collect_list(F.struct("id", "group", "n", "reach", "before")).alias(name))
    met = listed(rare.where(small), "x").join(listed(rare, "y"), "shingle").where("x_group is null or y_group is null or x_group <> y_group")
    fits = lambda x, y: (
        (x["group"] != y["group"]) & (x["n"] <= y["n"]) & (y["n"] <= x["reach"]) & (x["n"] <= y["reach"]) & ~F.arrays_overlap(x["before"], y["before"])
    )
    ends = lambda x, y: F.struct(F.least(x["id"], y["id"]).alias("a"), F.greatest(x["id"], y["id"]).alias("b"))
    of = lambda x: F.transform(F.filter("y", lambda y: fits(x, y)), lambda y: ends(x, y))
    pairs = met.select(F.explode(F.flatten(F.transform("x", of))).alias("pair")).select("pair.*")
    return _alike_pairs(pairs.distinct(), texts)


def group_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row its ``id``, ``n_shingles`` and ``component_id``, the smallest id of its group.

    NULL and empty texts have no shingles and stay alone. Rows that share an id
    are one document: all belong to the smallest group that one of them is in.
    A NULL id belongs to nothing and gets no group.
    """
    own = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    sketches = saved(own.mapInArrow(_sketch, "id long, n long, sum long, mix long, bands array<long>"), "sketches")
    some = sketches.where("n > 0 and id is not null")
    classes = some.groupBy("n", "sum", "mix").agg(F.min("id").alias("class"))
    members = some.join(classes, ["n", "sum", "mix"]).select("id", F.col("class"))
    lead = some.join(classes.select(F.col("class").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    lead = saved(lead.select("id", "n", "bands"), "classes")

    buckets = saved(_beside(lead), "buckets")
    least = F.when(F.col("size") > COMPLETE, LIKELY_ESTIMATE).otherwise(LEAST_ESTIMATE)
    near = buckets.select(F.col("id").alias("x"), F.explode("beside").alias("y"), least.alias("least")).where("x <> y")
    near = near.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "least")
    pairs = saved(near.groupBy("a", "b").agg(F.count("*").alias("bands"), F.min("least").alias("least")), "pairs")
    texts = saved(_rows_of(pairs, own).dropDuplicates(["id"]), "texts")

    best = pairs.groupBy("b").agg(F.max_by(F.struct("a", "least"), F.struct("bands", -F.col("a"))).alias("best")).select("best.*", "b")
    links = saved(_verified(best, lead, texts), "links")
    groups = components(links)
    grouped = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    placed = pairs.join(grouped("a"), "a", "left").join(grouped("b"), "b", "left")
    apart = placed.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b", "least").join(best, ["a", "b"], "left_anti")
    # Groups found so far go on as stars, which take fewer turns than the links they came from.
    links = groups.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(_verified(apart, lead, texts))

    same = members.where(F.col("id") != F.col("class")).select(F.col("class").alias("a"), F.col("id").alias("b"))
    groups = components(links.unionByName(same))
    crowded = saved(texts.join(_crowded(buckets, groups), "id"), "crowded")
    if not crowded.isEmpty():
        links = saved(_alike_by_rare_shingles(crowded), "links")
        if not links.isEmpty():
            groups = components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(links))
    found = sketches.join(groups, sketches["id"] == groups["node"], "left")
    return found.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with only the document of the smallest id of each group. Rows with a NULL id stay."""
    groups = group_near_duplicates(docs, text, key).where("id <> component_id").select("id").distinct()
    return docs.join(groups, docs[key] == groups["id"], "left_anti")


def report_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the one to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = group_near_duplicates(docs)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
