"""Words, word hashes and word-window hashes of whole Arrow batches, computed on flat numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. The hash of a word is a polynomial in its
bytes modulo 2**64 followed by a mixing step; the hash of ``n`` consecutive
words is a polynomial in the word hashes, mixed again. Both come from prefix
sums, so the cost per byte does not depend on the window length and no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# An odd base has an inverse modulo 2**64, which moves a window's sum back to exponent zero.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown on demand and kept by the worker."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (two multiply and xor-shift steps)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _range_hash(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[first:last] for every pair of bounds."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[last] - sums[first]) * _power(_INVERSE, len(values) + 1)[first])


class Words:
    """The words of several texts: ``start``/``end`` byte bounds, ``hash``, and ``bounds`` of each text's words."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pa.concat_arrays([texts.cast(pa.large_string())]).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.bytes = raw[offsets[0] : offsets[-1]]
        edges = offsets - offsets[0]
        self.edges = edges
        solid = ~_SPACE[self.bytes]
        n = len(solid)
        cut = np.zeros(n + 1, bool)
        cut[edges] = True
        begins, ends = solid.copy(), solid.copy()
        if n:
            begins[1:] &= ~solid[:-1] | cut[1:n]
            ends[:-1] &= ~solid[1:] | cut[1:n]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.start, edges)
        self._lower = lower

    @cached_property
    def hash(self) -> np.ndarray:
        chars = (_LOWER[self.bytes] if self._lower else self.bytes).astype(np.uint64) + np.uint64(1)
        return _range_hash(chars, self.start, self.end)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each position that has so many left in its text, and the positions."""
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.hash))
        at = np.flatnonzero(left >= n)
        return _range_hash(self.hash, at, at + n), at


def slices(batch: pa.RecordBatch, column: str, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``most`` bytes of text each, so that memory stays bounded."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)] if len(batch) else []
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
