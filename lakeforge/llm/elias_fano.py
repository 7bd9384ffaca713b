"""Elias-Fano coding of rising numbers: about 2 + log2(range / count) bits each, any of them readable alone."""

from __future__ import annotations

import numpy as np

SAMPLE = 256


class EliasFano:
    """``count`` non-decreasing numbers from 0 to 2^64 - 1.

    The lower ``low_bits`` bits of each number are stored as they are.  The upper
    parts are a bit vector in which the i-th one stands at ``upper + i``; the
    places of every ``SAMPLE``-th one are kept, so finding the i-th scans a short stretch.
    """

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values).astype(np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def select(self, i: int) -> int:
        """The i-th number, from a stretch of the vector between two samples."""
        start = int(self.samples[i // SAMPLE])
        end = int(self.samples[i // SAMPLE + 1]) if i // SAMPLE + 1 < len(self.samples) else len(self.high) * 8
        bits = np.unpackbits(self.high[start // 8:end // 8 + 1], bitorder="little")
        bits[:start % 8] = 0
        place = start // 8 * 8 + int(np.flatnonzero(bits)[i % SAMPLE])
        at = i * self.low_bits
        part = np.unpackbits(self.low[at // 8:(at + self.low_bits + 7) // 8], bitorder="little")
        part = part[at % 8:at % 8 + self.low_bits].astype(np.uint64)
        return ((place - i) << self.low_bits) | int((part << np.arange(self.low_bits, dtype=np.uint64)).sum())

    def decode(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        bits = np.unpackbits(self.low, bitorder="little")[:self.count * self.low_bits]
        low = (bits.reshape(self.count, self.low_bits).astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1)
        return ((ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)) | low

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.low_bits, len(self.low), len(self.high), len(self.samples)], dtype="<i8")
        return b"".join(x.tobytes() for x in (head, self.low, self.high, self.samples))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, low, high, samples = (int(x) for x in np.frombuffer(data, "<i8", 5))
        return cls(count, low_bits, np.frombuffer(data, np.uint8, low, 40), np.frombuffer(data, np.uint8, high, 40 + low),
                   np.frombuffer(data, "<u4", samples, 40 + low + high))
