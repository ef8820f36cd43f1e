"""Benchmark decontamination.

The word sequences of all benchmark items go into one suffix automaton, which
recognises every stretch of words of any item. Reading a document word by word,
the automaton always knows the longest stretch that ends here and also occurs in
an item. Stretches of at least a window of words are hits.

The benchmark is a given set of queries. It is read in blocks of bounded size,
one automaton for each, so it may grow without one of them outgrowing a worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.spans import replace_spans

WINDOW = 10
BLOCK_WORDS = 500_000
#: A document with a larger share of its words in hits goes; others lose only the hits.
MOST_COVERAGE = 0.5

#: A-Z in lower case; what is no letter, digit or character beyond ASCII becomes a blank.
_WORDS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORDS).split()


class Automaton:
    """States of a suffix automaton over several word sequences; state 0 is the empty match."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.short: dict[int, list[tuple[int, str]]] = {}
        self.items: dict[int, set[str]] = {}
        for item, words in items:
            if 0 < len(words) < window:
                state = 0
                for w in words:
                    state = self.next[state][w]
                self.short.setdefault(state, []).append((len(words), item))
        # A state also ends every short item that its suffixes end.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if above := self.short.get(self.link[state]):
                self.short[state] = self.short.get(state, []) + above
        for item, words in items:
            for _, state, length in self.matches(words):
                if length >= window:
                    self.items.setdefault(self._window_state(state), set()).add(item)

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        """A state of its own for the shorter stretches of ``known``."""
        own = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = own
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = own
            last = self.link[last]
        return own

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest match, at each word that ends a window or a short item."""
        following, link, lengths, window, short = self.next, self.link, self.length, self.window, self.short
        state = length = 0
        for i, w in enumerate(words):
            to = following[state].get(w)
            if to is None:
                while to is None and state:
                    state = link[state]
                    to = following[state].get(w)
                if to is None:
                    length = 0
                    continue
                length = lengths[state]
            state = to
            length += 1
            if length >= window or state in short:
                yield i, state, length

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of hit words, as first and end position, and the items they come from."""
        hits: list[tuple[int, int]] = []
        found: set[str] = set()
        for i, state, length in self.matches(words):
            if length >= self.window:
                hits.append((i + 1 - length, i + 1))
                found |= self.items[self._window_state(state)]
            for n, item in self.short.get(state, ()):
                if n <= length:
                    hits.append((i + 1 - n, i + 1))
                    found.add(item)
        return hits, found


def merge(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same stretches in order, with touching ones as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(hits):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def build_automata(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> list[Automaton]:
    """One automaton for each block of items. Items without words are left out; NULL identifiers count as empty."""
    built, block, size = [], [], 0
    for name, content in benchmark.select(benchmark[item].cast("string"), benchmark[text]).toLocalIterator():
        words = split_words(content)
        if not words:
            continue
        block.append((name or "", words))
        size += len(words)
        if size >= BLOCK_WORDS:
            built.append(Automaton(block, window))
            block, size = [], 0
    return [*built, Automaton(block, window)] if block else built


FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


def find_benchmark_words(text: Column, automata: list[Automaton]) -> Column:
    """How many words a text has, how many lie in a window of a benchmark item, of which items, and where.

    Items are in order of their names, spans in order of place, in characters
    from the first to behind the last hit word. A NULL text has no words.
    """
    context = SparkSession.active().sparkContext
    shared = [context.broadcast((a.window, a.next, a.link, a.length, a.short, a.items)) for a in automata]

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = []
        for b in shared:
            a = Automaton([])
            a.window, a.next, a.link, a.length, a.short, a.items = b.value
            own.append(a)
        for texts in batches:
            rows = []
            for t in texts.to_pylist():
                words = split_words(t)
                hits, items = [], set()
                for a in own:
                    more, names = a.find(words)
                    hits += more
                    items |= names
                spans = []
                if hits:
                    hits = merge(hits)
                    at = [m.span() for m in _WORD.finditer(t)]
                    spans = [{"start": at[a][0], "end": at[b - 1][1]} for a, b in hits]
                rows.append((len(words), sum(b - a for a, b in hits), sorted(items), spans))
            n, hit, items, spans = zip(*rows) if rows else ((), (), (), ())
            place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(hit, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(place))],
                ["n_words", "n_hit", "items", "spans"],
            )

    # To a deterministic function Spark gives every text twice where its result is both filtered by and returned.
    return F.arrow_udf(find, FOUND).asNondeterministic()(text)


def remove_benchmark_text(docs: DataFrame, automata: list[Automaton], text: str = "text", most: float = MOST_COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages: hits are cut out, and a document mostly made of them goes.

    Documents without a hit stay as they are, NULL and empty ones too.
    """
    found = find_benchmark_words(docs[text], automata)
    marked = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), found.alias("found"))
    kept = marked.where(F.col("found.n_hit") <= most * F.col("found.n_words"))
    cleaned = replace_spans(F.col("row")[text], F.col("found.spans"))
    return kept.select(*[(cleaned if c == text else F.col("row")[c]).alias(c) for c in docs.columns])


def report_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and a digest of the items found."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    automata = build_automata(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    found = docs.select("doc_id", find_benchmark_words(docs["text"], automata).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
