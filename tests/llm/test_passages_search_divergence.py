"""Repeated passages, ranked search and source divergence, against plain Python over small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import lexical_search, repeated_passages, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " \n\t ", "x", "Ä ä É é", "12 + 34", "tail " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with shared passages, copies and odd rows, beside columns named like those of the operators."""
    r = random.Random(7)
    words = ["".join(r.choice("abcDé1") for _ in range(r.randint(1, 6))) for _ in range(120)]
    own = lambda n: [r.choice(words) for _ in range(n)]
    passage, texts = own(40), []
    for i in range(60):
        parts = own(r.randint(0, 60)) + (passage[r.randint(0, 9) :] if i % 3 == 0 else []) + own(r.randint(0, 20))
        texts.append(r.choice([" ", "\n", "  "]).join(parts))
    texts += texts[:12] + [t + " more" for t in texts[:6]] + ODD
    rows = [(i, t, r.choice(["en", "fr", None]), r.choice(["a", "b", "ü", None]), 1, "k", 2) for i, t in enumerate(texts)]
    r.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, term string, doc long").repartition(3).cache()


def test_passages_of_earlier_documents_go(docs):
    first, want = {}, {}
    for doc, text in sorted(docs.select("doc_id", "text").collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 11):
            if first.setdefault(tuple(words[i : i + 12]), doc) < doc:
                gone[i : i + 12] = [True] * 12
        want[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = repeated_passages.remove_repeated_passages(docs, length=12, lead=6).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 500


def test_passages_of_rows_that_share_a_key(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(2, " ".join(words)), (2, " ".join(["other", *words[5:]])), (2, " ".join(words)), (1, " ".join(words[:30])), (None, " ".join(words))]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), length=12, lead=6).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 60, 0), (1, 30, 0), (2, 56, 25), (2, 60, 30), (2, 60, 30)]


def test_a_full_sketch_loses_no_passage(docs, monkeypatch):
    """A sketch of 256 cells lets nearly everything through, and the result stays."""
    want = {tuple(r) for r in repeated_passages.remove_repeated_passages(docs, length=12, lead=6).collect()}
    monkeypatch.setattr(repeated_passages, "CELL_BITS", 8)
    monkeypatch.setattr(repeated_passages, "BLOCK_BITS", 6)
    assert {tuple(r) for r in repeated_passages.remove_repeated_passages(docs, length=12, lead=6).collect()} == want


def _best(docs: list, items: list, best: int) -> set:
    words = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER)))
    found = {d: words(t) for d, t in docs}
    length = {d: c.total() for d, c in found.items()}
    n, total, held = sum(x > 0 for x in length.values()), sum(length.values()), Counter(w for c in found.values() for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for w, k in held.items()}
    out = set()
    for item, text in items:
        scores = []
        for d, c in found.items():
            m = 25 + 75 * length[d] * n // total
            scores.append((-sum(k * weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, k in words(text).items() if c[w]), d))
        out |= {(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:best]) if s < 0}
    return out


def test_search_ranks_like_a_full_scan(spark, docs, monkeypatch):
    rows = docs.select("doc_id", "text").collect()
    items = [(f"q{i}", r.text) for i, r in enumerate(rows[:30])] + [("none", None), ("odd", "zzzz"), ("twice", "x x X")]
    table = spark.createDataFrame(items, "item_id string, text string")
    found = lexical_search.search(docs, table.union(table), best=7)
    assert {tuple(r) for r in found.collect()} == _best(rows, items, 7)
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", 5)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 4)
    monkeypatch.setattr(lexical_search, "OWNERS", (0.02, 0.1, 0.4))
    monkeypatch.setattr(lexical_search.tx.chunks, "__defaults__", (400,))
    found = lexical_search.search(docs, table, best=7).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _best(rows, items, 7)


def _audited(rows: list, least: int, terms: int) -> set:
    count, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        count[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = set()
    for lang, docs in held.items():
        kept = [w for w, n in docs.items() if n >= least]
        groups = {s: c for (g, s), c in count.items() if g == lang}
        share = lambda c: {w: 1 + 10**9 * (c[w] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for w in kept}
        shares, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s, own in shares.items():
            pairs = [(-sum(abs(own[w] - other[w]) for w in kept), o.encode(), "pair") for o, other in shares.items() if o != s]
            above = [(whole[w] - own[w], w.encode(), "term") for w in kept if groups[s][w] and own[w] > whole[w]]
            for ranked in (sorted(pairs), sorted(above)[:terms]):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item, part) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("least", [3, 1000])
def test_divergence_equals_term_by_term_sums(docs, least, monkeypatch):
    want = _audited(docs.select("text", "lang", "source").collect(), least, 9)
    assert {tuple(r) for r in source_divergence.audit_sources(docs, least=least, terms=9).collect()} == want
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 10)
    assert {tuple(r) for r in source_divergence.audit_sources(docs, least=least, terms=9).collect()} == want


def test_empty_tables(spark, docs):
    none, items = docs.where("false"), spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0
    assert source_divergence.audit_sources(none).count() == 0


def test_runs_of_words_hash_by_content():
    words = np.array([5, 7, 9, 5, 7, 9, 5], np.uint64)
    runs = repeated_passages.WordRuns(words)
    at = np.arange(5)
    found = runs.hashes(at, at + 3)
    assert found[0] == found[3] and len(set(found.tolist())) == 3
