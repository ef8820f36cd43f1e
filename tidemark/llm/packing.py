"""Packing tokenised documents into fixed-length training sequences.

Documents of at least one full window are cut into full windows. What remains of
each document is sorted into length bins. Shallow combinations of bins that fill
a window are enumerated once; non-negative least squares finds how often to use
each so that together they use up the histogram of a block, and the rounded-down
counts are laid out. The gap that a combination leaves is filled with a cut from
a document left over, and the rest of those follow one another without gaps.

A partition is packed block by block with bounded memory and no shuffle. What is
still open at its end is cut into power-of-two lengths, which need no padding.
"""

from __future__ import annotations

import os
import sys
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

WINDOW = 4096
BINS = 64
DEPTH = 3
BLOCK_TOKENS = 8_000_000
END_OF_DOCUMENT = 2
CACHED_WORDS = 1_200_000

_BLANK = bytes(0x20 if c in b"\t\n\r" else c for c in range(256))
_FOLD = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in _BLANK)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class WordTokenizer:
    """Token ids by a tokenizer that drops white space and folds case, with each distinct word encoded once.

    Such a tokenizer treats the stretches between blanks one by one, so their ids
    can be kept and joined. A stretch of lower-case letters only, the usual case,
    goes straight to the vocabulary's merges, and a full stop or comma after a
    letter is always a token of its own; all others take the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.tokenizer.model)
        self.letters = _byte_letters()
        self.known: dict[bytes, bytes] = {}
        self.marks = {m: self._whole([m])[0] for m in (b".", b",")}

    def _whole(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def _learn(self, words: set[bytes]) -> None:
        known = self.known
        marked = [w for w in words if w[-1:] in self.marks and w[-2:-1].isalpha()]
        words = words.difference(marked).union({w[:-1] for w in marked}).difference(known)
        plain, mapped, other = [], [], []
        for w in words:
            if w.isalpha() and w.islower():
                plain.append(w)
                mapped.append(w.decode())
            elif (t := w.decode()).isalpha() and t == t.lower() and unicodedata.is_normalized("NFC", t):
                plain.append(w)
                mapped.append(w.decode("latin-1").translate(self.letters))
            else:
                other.append(w)
        for a in range(0, len(plain), 5000):
            found = self.merges.encode_batch_fast(mapped[a : a + 5000], add_special_tokens=False)
            known.update(zip(plain[a : a + 5000], [array("I", e.ids).tobytes() for e in found]))
        for a in range(0, len(other), 5000):
            known.update(zip(other[a : a + 5000], self._whole(other[a : a + 5000])))
        for w in marked:
            known[w] = known[w[:-1]] + self.marks[w[-1:]]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        # "<|" may begin a special token, whose letters are not folded.
        words = [t.encode().translate(_BLANK if "<|" in t else _FOLD).split(b" ") for t in (t or "" for t in texts)]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known = self.known
        self._learn({w for text in words for w in text}.difference(known))
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        for text in words:
            yield np.frombuffer(b"".join(map(known.__getitem__, text)) + end, np.uint32)


def worker_tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for a file, which a worker keeps for its next tasks.

    A task clears ``known`` at its end: the words would take memory from whatever the worker does next.
    """
    kept = sys.modules.setdefault("tidemark_tokenizers", ModuleType("tidemark_tokenizers")).__dict__
    if path not in kept:
        kept[path] = WordTokenizer(path)
    return kept[path]


def combinations(bins: int = BINS, depth: int = DEPTH) -> np.ndarray:
    """Every way to fill ``bins`` with at most ``depth`` lengths: one column each, counts of lengths 1 to ``bins``."""
    found: list[list[int]] = []

    def extend(parts: list[int], left: int) -> None:
        if left == 0:
            found.append(parts)
        elif len(parts) < depth:
            for part in range(min(left, parts[-1] if parts else bins), 0, -1):
                extend([*parts, part], left - part)

    extend([], bins)
    return np.array([np.bincount(parts, minlength=bins + 1)[1:] for parts in found], np.float64).T


def solve_counts(ways: np.ndarray, histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How often to use each combination: x >= 0 with the least squares of ``ways @ x - histogram``, rounded down.

    Accelerated projected gradient steps; counts that would use more of a length
    than there is are lowered afterwards.
    """
    square = ways.T @ ways
    step = 1 / max(1e-9, float(np.abs(square).sum(1).max()))
    target = ways.T @ histogram
    x = y = np.zeros(ways.shape[1])
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, y - step * (square @ y - target))
        faster = (1 + np.sqrt(1 + 4 * t * t)) / 2
        x, y, t = new, new + (t - 1) / faster * (new - x), faster
    counts = np.zeros(len(x), np.int64)
    left = histogram.astype(np.int64)
    for c in np.argsort(-x):
        parts = ways[:, c].astype(np.int64)
        used = parts > 0
        most = int((left[used] // parts[used]).min())
        counts[c] = min(most, int(x[c]))
        left -= counts[c] * parts
    return counts


class Packer:
    """Lays out documents as pieces (document, start, length, sequence, offset)."""

    def __init__(self, first_sequence: int, window: int = WINDOW, bins: int = BINS) -> None:
        self.window, self.bins, self.ways = window, bins, combinations(bins)
        self.sequence, self.open, self.filled = first_sequence, [], 0

    def _next(self) -> int:
        self.sequence += 1
        return self.sequence - 1

    def _append(self, doc: int, start: int, length: int, pieces: list) -> None:
        """Continue the open sequence, and begin another whenever it is full."""
        while length:
            n = min(length, self.window - self.filled)
            self.open.append((doc, start, n, self.filled))
            self.filled, start, length = self.filled + n, start + n, length - n
            if self.filled == self.window:
                number = self._next()
                pieces += [(d, s, k, number, o) for d, s, k, o in self.open]
                self.open, self.filled = [], 0

    def add(self, lengths: list[int], first_doc: int = 0) -> list[tuple[int, int, int, int, int]]:
        """Pack one block; pieces of a sequence still open come with a later block or with ``close``."""
        pieces: list = []
        waiting: list[list[tuple[int, int, int]]] = [[] for _ in range(self.bins)]
        for i, n in enumerate(lengths, first_doc):
            whole = n - n % self.window
            pieces += [(i, s, self.window, self._next(), 0) for s in range(0, whole, self.window)]
            if n > whole:
                waiting[-(-(n - whole) * self.bins // self.window) - 1].append((i, whole, n - whole))
        counts = solve_counts(self.ways, np.array([len(w) for w in waiting], np.float64))
        planned = []
        for c in np.flatnonzero(counts):
            parts = np.repeat(np.arange(self.bins), self.ways[:, c].astype(int))
            planned += [[waiting[b].pop() for b in parts] for _ in range(counts[c])]
        rest = [piece for own in waiting for piece in own]
        for group in planned:
            filled = sum(n for _, _, n in group)
            while filled < self.window and rest:
                doc, start, n = rest.pop()
                cut = min(n, self.window - filled)
                group.append((doc, start, cut))
                filled += cut
                if cut < n:
                    rest.append((doc, start + cut, n - cut))
            if filled < self.window:
                for piece in group:
                    self._append(*piece, pieces)
                continue
            number, at = self._next(), 0
            for doc, start, n in group:
                pieces.append((doc, start, n, number, at))
                at += n
        for piece in rest:
            self._append(*piece, pieces)
        return pieces

    def close(self) -> list[tuple[int, int, int, int, int]]:
        """Cut what is open into sequences of power-of-two lengths."""
        pieces, number, at, room = [], 0, 0, 0
        left = self.filled
        for doc, start, n, _ in self.open:
            while n:
                if not room:
                    number, at, room = self._next(), 0, 1 << (left.bit_length() - 1)
                    left -= room
                k = min(n, room)
                pieces.append((doc, start, k, number, at))
                start, n, at, room = start + k, n - k, at + k, room - k
        self.open, self.filled = [], 0
        return pieces


PIECES = (
    "doc_id long, start long, length long, tokens binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def pack_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id", keep_tokens: bool = True) -> DataFrame:
    """One row per piece of a document, with its token ids (unsigned 32-bit, little-endian) and place.

    Every document, a NULL or empty one too, ends with one closing token, so each
    has at least one piece. Rows with the same key are packed separately. Other
    columns are not kept. An empty table gives no rows. ``keep_tokens=False``
    leaves the ids NULL for callers that need only the layout.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path)
        packer = Packer(TaskContext.get().partitionId() << 40)
        held: dict[int, tuple[object, np.ndarray]] = {}
        block: list[int] = []
        first = 0

        def emit(pieces: list) -> pa.RecordBatch:
            ids = [held[d][1][s : s + n].tobytes() for d, s, n, _, _ in pieces]
            columns = [
                pa.array([held[p[0]][0] for p in pieces], pa.int64()),
                pa.array([p[1] for p in pieces], pa.int64()),
                pa.array([p[2] for p in pieces], pa.int64()),
                pa.array(ids if keep_tokens else [None] * len(ids), pa.binary()),
                pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                pa.array([len(held[p[0]][1]) for p in pieces], pa.int64()),
                pa.array([p[3] for p in pieces], pa.int64()),
                pa.array([p[4] for p in pieces], pa.int64()),
            ]
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays(columns, names)

        def flush() -> pa.RecordBatch:
            nonlocal first
            out = emit(packer.add(block, first))
            first += len(block)
            block.clear()
            still = {p[0] for p in packer.open}
            for d in [d for d in held if d not in still]:
                del held[d]
            return out

        tokens = 0
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                for doc, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist())):
                    held[first + len(block)] = (doc, ids)
                    block.append(len(ids))
                    tokens += len(ids)
                    if tokens >= BLOCK_TOKENS:
                        yield flush()
                        tokens = 0
        tokenizer.known.clear()
        yield flush()
        yield emit(packer.close())

    return docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text")).mapInArrow(pack, PIECES)


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its token ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file(), keep_tokens=False).drop("tokens")
