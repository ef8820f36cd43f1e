"""Words and character n-grams of many texts at once, as numpy arrays.

Texts arrive as an Arrow column. Its UTF-8 bytes are used where they lie, in
chunks of whole texts, so memory does not depend on the number of texts. A NULL
text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20260101).integers(1, 1 << 63, 256).astype(np.uint64)


@dataclass
class Chunk:
    """Some whole texts: their bytes, and where each begins (one more entry than texts)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts in order, in runs of about ``size`` bytes; a longer text stands alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if n == 0:
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        to = min(to, n)
        yield Chunk(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def word_spans(chunk: Chunk, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word, and each text's first word (one more entry than texts).

    ``breaks`` says for each byte value whether it separates words.
    """
    inside = ~breaks[chunk.data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = chunk.offsets[chunk.offsets < len(inside)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """64-bit hashes of byte spans: one pass over the bytes, then constant time for each span."""

    def __init__(self) -> None:
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(self.powers) <= len(data):
            n = max(len(data), CHUNK_BYTES) + 1
            for name, base in (("powers", _BASE), ("inverses", _BASE_INVERSE)):
                x = np.full(n, base, np.uint64)
                x[0] = 1
                setattr(self, name, np.multiply.accumulate(x))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.powers[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def ngrams(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A bucket of ``2 ** bits`` for the n-gram that starts at each position but the last n - 1."""
    size = max(0, len(codes) - n + 1)
    h = np.full(size, n * 0x85EBCA6B & 0xFFFFFFFF, np.uint32)
    for k in range(n):
        h = (h ^ codes[k : k + size]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
    return h >> np.uint32(32 - bits)


def code_points(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character, with A-Z in lower case, and where each text's characters begin."""
    data = np.zeros(len(chunk.data) + 3, np.uint8)
    data[:-3] = FOLD[chunk.data]
    follows = (data & 0xC0) == 0x80
    leads = np.flatnonzero(~follows[:-3])
    codes = data[leads].astype(np.uint32)
    more = np.ones(len(leads), bool)
    for k in (1, 2, 3):
        more &= follows[leads + k]
        codes |= np.where(more, data[leads + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return codes, np.searchsorted(leads, chunk.offsets)


def text_means(values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of ``values`` and number of them for each text, given where each text's values begin."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[firsts[1:]] - total[firsts[:-1]], np.diff(firsts)
