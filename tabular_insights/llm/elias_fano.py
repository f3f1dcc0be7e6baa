"""Elias-Fano encoding of non-decreasing integers, with select and its inverse.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of every
value are packed side by side. The high parts are written in unary: value ``i`` sets bit
``high + i``. A small directory with the number of set bits before every 512-bit block
finds any value without decoding the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 64


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``low`` and ``high`` are what is stored in files."""

    count: int
    low_bits: int
    low: bytes
    high: bytes

    @staticmethod
    def encode(values: np.ndarray) -> EliasFano:
        """Encode non-negative, non-decreasing integers."""
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        if not n:
            return EliasFano(0, 0, b"", b"")
        low_bits = max(0, int(values[-1]) // n).bit_length()
        places = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> places & np.uint64(1)).astype(np.uint8), bitorder="little")
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1, dtype=np.uint8)
        high[at] = 1
        return EliasFano(n, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes())

    def _low(self, start: int, stop: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(stop - start, dtype=np.int64)
        first, last = start * self.low_bits, stop * self.low_bits
        raw = np.frombuffer(self.low, np.uint8)[first // 8 : -(-last // 8)]
        bits = np.unpackbits(raw, bitorder="little")[first % 8 : first % 8 + last - first]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (ones - np.arange(self.count) << self.low_bits) + self._low(0, self.count)

    def directory(self) -> np.ndarray:
        """Set bits of ``high`` before each block of 64 bytes."""
        ones = np.bitwise_count(np.frombuffer(self.high, np.uint8)).astype(np.int64)
        return np.r_[0, np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), BLOCK_BYTES)))]

    def select(self, i: int, directory: np.ndarray | None = None) -> int:
        """The value at position ``i``. Pass ``directory()`` when asking repeatedly."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        before = self.directory() if directory is None else directory
        block = int(np.searchsorted(before, i, "right")) - 1
        raw = np.frombuffer(self.high, np.uint8)[block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES]
        ones = np.flatnonzero(np.unpackbits(raw, bitorder="little"))
        at = block * BLOCK_BYTES * 8 + int(ones[i - int(before[block])])
        return (at - i << self.low_bits) + int(self._low(i, i + 1)[0])
