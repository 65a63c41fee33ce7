"""Hashes of bytes, substrings and words, computed over whole arrays at once.

A substring's hash is a polynomial in an odd base modulo 2**64, so the hashes of
all windows of a text come from one running sum. ``mix`` scatters the result,
whose low bits are weak on their own.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa

_BYTE_VALUES = np.random.default_rng(20_240_607).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
#: Texts are hashed in pieces of about so many bytes, which bounds the memory of a very long one.
PIECE = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def release_memory() -> None:
    """Give freed memory back to the system: a worker process outlives its tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerProcess:
    """A function that remembers its results, which stay behind when it is sent to a task."""

    def __init__(self, function: Callable, size: int = 4):
        self._plain, self._size = function, size
        self._cached = functools.lru_cache(maxsize=size)(function)

    def __call__(self, *args):
        return self._cached(*args)

    def __reduce__(self):
        return PerProcess, (self._plain, self._size)


@PerProcess
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_BASE), run(pow(_BASE, -1, 2**64))


class Substrings:
    """Hashes of any substrings of ``data``."""

    def __init__(self, data: bytes | np.ndarray):
        raw = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        power, self._inverse = _powers(1 << max(12, len(raw).bit_length()))
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * power[: len(raw)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes at every position that has them."""
        count = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:count]) * self._inverse[:count])


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space) of a byte array."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~SPACE[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None, read_as: bytes = LOWER) -> np.ndarray:
    """One hash for each word of the text, whose bytes are first replaced by ``read_as`` (A-Z by a-z)."""
    data = (text or "").encode("utf-8", "replace").translate(read_as)
    out, at = [], 0
    while at < len(data):
        end = at + PIECE
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        raw = np.frombuffer(data, np.uint8, min(end, len(data)) - at, at)
        starts, ends = word_spans(raw)
        out.append(Substrings(raw).between(starts, ends))
        at = end
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words; a shorter text is one shingle, no words are none."""
    if not len(words):
        return words
    size = min(width, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)
