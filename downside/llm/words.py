"""Words of whole texts as numpy arrays, for use inside Arrow tasks.

Texts are read straight from Arrow buffers in runs of a few megabytes, so a
task's memory does not grow with its partition.  A word is a longest run of
bytes other than space and the control characters 9 to 13; as those are all
ASCII, words of UTF-8 bytes and words of code points are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit values that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1_000_003)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


_BYTE = constants(256, 1)
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.cumprod(factors)
    return _POWERS[0], _POWERS[1]


class Chunk(NamedTuple):
    """Rows ``first`` to ``last`` of a column: their bytes and each text's offset in them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array) -> Iterator[Chunk]:
    """The column in runs of whole texts of about ``CHUNK_BYTES``; null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1)
        yield Chunk(first, last, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes wherever they stand."""
    power, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words(NamedTuple):
    """Words in text order: byte span in the chunk, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # words of text i: firsts[i] to firsts[i + 1]


def words(chunk: Chunk) -> Words:
    n = len(chunk.data)
    edge = np.zeros(n + 1, bool)
    edge[chunk.offsets] = True
    space = SPACE[chunk.data]
    begins, stops = ~space, ~space
    if n:
        begins[1:] &= space[:-1] | edge[1:-1]
        stops[:-1] &= space[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, chunk.offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values, in order."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + len(out)]
    return mix(out)
