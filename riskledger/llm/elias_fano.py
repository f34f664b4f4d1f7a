"""Elias-Fano code of a non-decreasing sequence, with select by sampled positions.

Each value is split: its low bits are stored as they are, its high bits as
ones in a bit vector, at position high + index. That takes about
2 + log2(largest / count) bits a value. The position of every 256th one is
kept, so reading one value scans a few bytes instead of the whole vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE = 256


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """values: non-decreasing, from 0 up."""
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(int(values[-1]) // n).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        return cls(n, low_bits, low.tobytes(), high.tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low parts of the values first to last, last excluded."""
        if not self.low_bits:
            return np.zeros(last - first, dtype=np.int64)
        start, end = first * self.low_bits, last * self.low_bits
        raw = np.frombuffer(self.low, dtype=np.uint8)[start // 8 : (end + 7) // 8]
        bits = np.unpackbits(raw, bitorder="little")[start % 8 :][: end - start]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))

    def select(self, index: int) -> int:
        """The value at one index."""
        start = int(np.frombuffer(self.samples, dtype="<u4")[index // SAMPLE])
        high = np.frombuffer(self.high, dtype=np.uint8)
        ones_left, byte, skip = index % SAMPLE, start // 8, start % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(high[byte : byte + 64], bitorder="little")[skip:])
            if len(ones) > ones_left:
                position = byte * 8 + skip + int(ones[ones_left])
                return ((position - index) << self.low_bits) + int(self._low(index, index + 1)[0])
            ones_left, byte, skip = ones_left - len(ones), byte + 64, 0

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, dtype=np.uint8), bitorder="little"))
        return ((ones - np.arange(self.count)) << self.low_bits) + self._low(0, self.count)
