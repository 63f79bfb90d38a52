"""Vectorised word splitting and hashing over the UTF-8 bytes of an Arrow text column.

Texts arrive from Spark as Arrow arrays; their bytes are read in place, without
making Python strings. Documents are handled in chunks of about CHUNK_BYTES, so a
task's memory depends on its longest text and not on its number of rows.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)
BASE = 0xD1342543DE82EF95
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII characters that are neither letters nor digits.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    if len(have := _powers.get(base, ())) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


@dataclass
class Chunk:
    """Consecutive documents: their bytes and where each begins (with one end more)."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def lower(self) -> Chunk:
        """The same documents with A-Z in lower case."""
        return Chunk(self.first, LOWER[self.data], self.starts)

    def sums(self) -> np.ndarray:
        """Prefix sums from which ``span_hash`` gets the hash of any span."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * powers(BASE, len(self.data)), out=out[1:])
        return out

    def words(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and document (counted in the chunk) of every maximal run without separators."""
        inside = ~separators[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.starts] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= ~inside[:-1]
        after[:-1] |= ~inside[1:]
        begin = np.flatnonzero(inside & before)
        return begin, np.flatnonzero(inside & after) + 1, np.searchsorted(self.starts, begin, "right") - 1


def span_hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    return mix((sums[end] - sums[begin]) * powers(BASE_INVERSE, len(sums))[begin])


def release_memory() -> None:
    """Give freed memory back to the system, where its C library can; workers live on from one job to the next."""
    pa.default_memory_pool().release_unused()
    if TRIM:
        TRIM(0)


def text_chunks(texts: pa.Array) -> Iterator[Chunk]:
    """The documents of an Arrow text column, null as empty, in chunks of about CHUNK_BYTES."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield Chunk(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to
    release_memory()


def cut_long(chunk: Chunk, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The chunk itself or, if it is one long document, pieces of it of about ``size`` bytes.

    They begin at white space or, where there is none for long, at any character.
    """
    at, end = 0, len(chunk.data)
    while len(chunk) == 1 and end - at > 2 * size:
        ahead = chunk.data[at + size:at + size + 4096]
        stops = np.flatnonzero(WHITE_SPACE[ahead])
        stops = stops if len(stops) else np.flatnonzero((ahead & 0xC0) != 0x80)
        to = at + size + (int(stops[0]) if len(stops) else 0)
        yield Chunk(chunk.first, chunk.data[at:to], np.array([0, to - at]))
        at = to
    yield Chunk(chunk.first, chunk.data[at:], np.array([0, end - at])) if at else chunk


def word_hashes(chunk: Chunk, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every word of a chunk, in order."""
    begin, end, doc = chunk.words(separators)
    return span_hash(chunk.sums(), begin, end), doc


def shingles(words: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of ``n`` words; a document with fewer words gives one run of them all.

    Shorter runs hash apart from runs of ``n`` words. Runs come in order of their
    documents. A document without words gives none.
    """
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(words), np.uint64)
    same = np.ones(len(words), bool)
    for k in range(n):
        left = max(0, len(words) - k)  # words with another one k places on
        here = np.zeros(len(words), bool)
        here[:left] = doc[k:] == doc[:left]
        value = np.zeros(len(words), np.uint64)
        value[:left] = words[k:]
        total += np.where(here, value, np.uint64(k + 1)) * np.uint64(pow(BASE, k + 1, 1 << 64))
        same = here
    first = np.ones(len(words), bool)
    first[1:] = doc[1:] != doc[:-1]
    keep = same | first
    return mix(total[keep]), doc[keep]
