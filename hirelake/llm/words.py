"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a run of bytes that are not separators. Hashing works on the UTF-8 bytes of a whole
piece of a batch, so no Python code runs per word. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = bytes([32, *range(9, 14)])
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
#: Bytes of text hashed at once; a longer text makes a piece of its own.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; equal salts give equal results everywhere."""
    x = x + np.uint64((salt + 1) * _BASE % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * PIECE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = known = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


@dataclass
class Words:
    """The words of some texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``.

    ``start`` and ``end`` are byte positions in ``data``; ``hash`` is the word's hash.
    """

    data: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text(self, a: int, b: int) -> bytes:
        """The bytes from word ``a`` up to the end of word ``b - 1``."""
        return self.data[self.start[a]:self.end[b - 1]].tobytes()

    def owners(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Find and hash the words of ``texts``; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), empty.astype(np.uint64), empty, empty, np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, 8 * texts.offset)
    low, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, low) if size else np.zeros(0, np.uint8)
    bounds = offsets - low
    blank = np.zeros(256, bool)
    blank[list(separators)] = True
    gap = np.ones(size + 1, bool)
    gap[:size] = blank[data]
    inside = ~gap[:size]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= gap[:size - 1] if size else opens[1:]
    closes &= gap[1:]
    edges = bounds[(bounds > 0) & (bounds < size)]
    opens[edges] |= inside[edges]
    closes[edges - 1] |= inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, size), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers_of(_INVERSE, size)[start])
    return Words(data, hashes, start, end, np.searchsorted(start, bounds))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive values (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += hashes[k:k + n]
    return mix(total, size)


def pieces(batch: pa.RecordBatch, text: str | int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices holding about ``limit`` bytes of text each."""
    column = batch.column(text)
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    group = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
