"""Elias-Fano lists: ascending integers in about two bits each above their low bits."""

from __future__ import annotations

import numpy as np

_BLOCK = 64  # bytes of the upper part counted together for select


class EliasFano:
    """An ascending list of non-negative integers with access to any entry.

    The low bits of each value are packed; the rest is a bit vector with one set bit per
    value.  Counts of set bits per block are made when a list is loaded.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low = n, low_bits, low
        self.high = np.pad(high, (0, -len(high) % _BLOCK)).reshape(-1, _BLOCK)
        ones = np.bitwise_count(self.high).sum(axis=1, dtype=np.int64)
        self.ones_before = np.cumsum(ones) - ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = np.packbits((values[:, None] >> np.arange(low_bits)) & 1) if low_bits else np.empty(0, np.uint8)
        bits = np.zeros((int(values[-1]) >> low_bits) + n + 1 if n else 0, np.uint8)
        bits[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, low, np.packbits(bits))

    def select(self, first: int, last: int) -> np.ndarray:
        """Values number ``first`` up to but not including ``last``."""
        last = min(last, self.n)
        if first >= last:
            return np.empty(0, np.int64)
        start, end = np.searchsorted(self.ones_before, [first, last - 1], "right") - 1
        at = np.flatnonzero(np.unpackbits(self.high[start:end + 1].ravel())) + int(start) * _BLOCK * 8
        skip = first - int(self.ones_before[start])
        values = (at[skip:skip + last - first] - np.arange(first, last)) << self.low_bits
        if self.low_bits:
            begin = first * self.low_bits
            bits = np.unpackbits(self.low[begin // 8:-(-last * self.low_bits // 8)])[begin % 8:][:(last - first) * self.low_bits]
            values |= bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return values

    def parts(self) -> tuple[bytes, bytes]:
        return self.low.tobytes(), self.high.tobytes()
