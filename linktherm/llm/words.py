"""Word and shingle hashes of text batches, computed on whole byte buffers with NumPy.

Words are runs of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return); A-Z is lower-cased. A polynomial
prefix sum over the batch gives every word's 64-bit hash without a loop over
words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C13  # = 3 mod 8, so that swapped bytes keep different hashes
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (two xor-shift multiplies)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


class WordHasher:
    """Hashes the words of slices of a string column. One instance serves a whole task."""

    def __init__(self, fold_case: bool = True):
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self.values = mix(codes + np.uint64(0x1234567))
        self.space = np.zeros(256, dtype=bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self._grow(SLICE_BYTES)

    def _grow(self, size: int) -> None:
        size += size // 8
        inverse = pow(_BASE, -1, 1 << 64)
        self.power = np.full(size, _BASE, dtype=np.uint64)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        self.inverse = np.full(size, inverse, dtype=np.uint64)
        self.inverse[0] = 1
        np.multiply.accumulate(self.inverse, out=self.inverse)

    def powers(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """At least ``size`` powers of the hash's base, and their inverses."""
        if size > len(self.power):
            self._grow(size)
        return self.power, self.inverse

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of the texts data[bounds[i]:bounds[i + 1]], and each text's range of words.

        A text longer than a slice is hashed in parts cut at white space, so memory beyond the result stays small.
        """
        if len(data) > 2 * SLICE_BYTES and len(bounds) == 2:
            parts, at = [], 0
            while at < len(data):
                stop = min(at + SLICE_BYTES, len(data))
                while stop < len(data) and not self.space[data[stop]]:
                    ahead = np.flatnonzero(self.space[data[stop:stop + SLICE_BYTES]])
                    stop = stop + int(ahead[0]) if len(ahead) else min(stop + SLICE_BYTES, len(data))
                parts.append(self._hashed(data[at:stop], np.array([0, stop - at]))[0])
                at = stop
            found = np.concatenate(parts)
            return found, np.array([0, len(found)])
        return self._hashed(data, bounds)

    def _hashed(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) == 0:
            return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
        self.powers(len(data))
        word = ~self.space[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[bounds] = True
        before = np.empty(len(data), dtype=bool)
        before[0] = False
        before[1:] = word[:-1]
        starts = np.flatnonzero(word & (~before | edge[:-1]))
        after = np.empty(len(data), dtype=bool)
        after[-1] = False
        after[:-1] = word[1:]
        ends = np.flatnonzero(word & (~after | edge[1:])) + 1
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.power[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverse[starts]), np.searchsorted(starts, bounds)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES):
    """Yield (first row, bytes, bounds) for consecutive runs of rows of about ``slice_bytes``; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        stop = min(stop, len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def shingle_sets(hasher: WordHasher, column: pa.Array, width: int = SHINGLE_WORDS):
    """Yield each text's sorted distinct shingle hashes, in row order.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    factors = [np.uint64(pow(_BASE, 2 * j + 1, 1 << 64)) for j in range(width)]
    for _, data, bounds in text_slices(column):
        words, ranges = hasher.words(data, bounds)
        full = max(0, len(words) - width + 1)
        joined = np.zeros(full, dtype=np.uint64)
        for j, factor in enumerate(factors):
            joined += words[j:j + full] * factor
        joined = mix(joined)
        for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
            if b - a >= width:
                found = np.sort(joined[a:b - width + 1])
                keep = np.empty(len(found), dtype=bool)
                keep[0] = True
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif b > a:
                yield mix(np.array([sum(int(w) * int(f) for w, f in zip(words[a:b], factors)) & _MASK],
                                   dtype=np.uint64))
            else:
                yield np.empty(0, np.uint64)
