"""Elias-Fano codes: rising numbers in close to the least possible space, each readable on its own.

``n`` numbers up to ``u`` take about ``2 + log2(u / n)`` bits each.  The low
``l`` bits of every number are stored side by side; the high parts are written
in unary into one bit string, in which the ``i``-th set bit stands at
``high + i``.  ``select`` finds that bit from a sample of set-bit positions and
a count over the few bytes after it, so no table of 64-bit offsets is needed.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

HEADER = struct.Struct("<QBQ")   # how many numbers, low bits of each, bytes of the high part
SAMPLE = 256                     # a position is kept for every so many set bits
ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    sampled: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode non-negative numbers that never fall."""
        v = np.asarray(values, np.int64)
        if len(v) == 0:
            return cls(0, 0, np.empty(0, np.uint8), np.empty(0, np.uint8), np.empty(0, np.uint32))
        if v[0] < 0 or (np.diff(v) < 0).any():
            raise ValueError("Elias-Fano codes hold non-negative numbers in rising order")
        bits = max(0, int(v[-1] // len(v)).bit_length() - 1)
        low = ((v[:, None] >> np.arange(bits)) & 1).astype(np.uint8)
        ones = (v >> bits) + np.arange(len(v))
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(len(v), bits, np.packbits(low.ravel(), bitorder="little"), np.packbits(high, bitorder="little"),
                   ones[::SAMPLE].astype(np.uint32))

    def to_bytes(self) -> bytes:
        return (HEADER.pack(self.count, self.low_bits, len(self.high)) + self.high.tobytes()
                + self.sampled.tobytes() + self.low.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, bits, size = HEADER.unpack_from(data)
        raw = np.frombuffer(data, np.uint8, offset=HEADER.size)
        samples = 4 * -(-count // SAMPLE)
        return cls(count, bits, raw[size + samples:], raw[:size], raw[size:size + samples].copy().view(np.uint32))

    def select(self, i: int) -> int:
        """The ``i``-th number, without decoding the others."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, left = int(self.sampled[i // SAMPLE]), i % SAMPLE
        byte, before = at // 8, int(ONES[self.high[at // 8] & ((1 << at % 8) - 1)])
        left += before
        while left >= ONES[self.high[byte]]:
            left -= int(ONES[self.high[byte]])
            byte += 1
        bit = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[left]
        first = i * self.low_bits
        piece = np.unpackbits(self.low[first // 8:(first + self.low_bits + 7) // 8], bitorder="little")
        piece = piece[first % 8:first % 8 + self.low_bits].astype(np.int64)
        return (byte * 8 + int(bit) - i << self.low_bits) | int((piece << np.arange(self.low_bits)).sum())

    def decode(self) -> np.ndarray:
        """All numbers at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        low = np.unpackbits(self.low, bitorder="little")[:self.count * self.low_bits]
        low = low.reshape(self.count, self.low_bits).astype(np.int64) << np.arange(self.low_bits)
        return ((ones - np.arange(self.count)) << self.low_bits) | low.sum(1)
