"""Hash the words of many texts at once, straight from Arrow's buffers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
CHUNK_BYTES = 4 << 20

_rng = np.random.default_rng(20240607)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Words end at space, tab, line feed, vertical tab, form feed and carriage return.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Texts(NamedTuple):
    """Some texts' UTF-8 bytes in one array; text i is data[ends[i] : ends[i + 1]]."""

    first: int
    data: np.ndarray
    ends: np.ndarray


def texts_of(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's texts in runs of about ``chunk_bytes``, a longer text alone; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + chunk_bytes, side="right")) - 1)
        yield Texts(first, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


class Words(NamedTuple):
    """Words in text order: where each begins and ends, its hash, and its text's first word."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray


def words_of(texts: Texts, table: np.ndarray = LOWER, in_word: np.ndarray = IN_WORD) -> Words:
    """Words are runs of bytes that ``in_word`` allows, after each byte is replaced by ``table``.

    Text i has the words firsts[i] to firsts[i + 1].
    """
    data, ends = table[texts.data], texts.ends
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = ends[1:-1][ends[1:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    stopped = ~inside
    stopped[edges] = True
    stop_at = np.flatnonzero(stopped)
    stops = stop_at[np.searchsorted(stop_at, starts, side="right")]
    powers = np.full(len(data) + 1, _BASE, dtype=U64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    unshift = np.full(len(data) + 1, _BASE_INVERSE, dtype=U64)
    unshift[0] = 1
    np.multiply.accumulate(unshift, out=unshift)
    hashes = mixed((sums[stops] - sums[starts]) * unshift[starts] + (stops - starts).astype(U64))
    return Words(starts, stops, hashes, np.searchsorted(starts, ends))


def shingles_of(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words; a shorter text is one shingle, an empty one none."""
    h, firsts = words.hashes, words.firsts
    joined = np.zeros(max(0, len(h) - size + 1), dtype=U64)
    for i in range(size):
        joined = mixed(joined + h[i:i + len(joined)] * U64(2 * i + 3))
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= size:
            s = np.sort(joined[a:b - size + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            whole = U64(b - a)
            for x in h[a:b]:
                whole = mixed(np.array([whole]) + x)[0]
            out.append(np.array([whole], dtype=U64))
        else:
            out.append(np.zeros(0, dtype=U64))
    return out
