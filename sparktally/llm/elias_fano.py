"""Elias-Fano coding of a non-decreasing sequence of non-negative integers.

Each value is split: its low bits stand in a packed array, its high part in a
bit vector in unary. That takes about 2 + log2(largest / count) bits a value.
``select`` finds the i-th one-bit from a sampled position, so a single value is
read without decoding the ones before it. A position takes 32 bits, and one in 64 is
stored.
"""

from __future__ import annotations

import struct

import numpy as np

#: Every so many one-bits, the position of one is stored.
SAMPLE = 64
_HEAD = struct.Struct("<QQB")
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class EliasFano:
    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count = len(values)
        largest = int(values[-1]) if count else 0
        low_bits = max(0, (largest // max(count, 1)).bit_length() - 1)
        places = np.arange(low_bits)
        low = np.packbits((values[:, None] >> places & 1).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> low_bits) + np.arange(count)
        bits = np.zeros((largest >> low_bits) + count + 1, np.uint8)
        bits[ones] = 1
        return cls(count, low_bits, low, np.packbits(bits, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def _select(self, i: int) -> int:
        """Position of the i-th one-bit of the high part."""
        at = int(self.samples[i // SAMPLE])
        left, byte = i % SAMPLE, at >> 3
        current = int(self.high[byte]) >> (at & 7) << (at & 7)
        while (ones := int(_ONES[current])) <= left:
            left, byte = left - ones, byte + 1
            current = int(self.high[byte])
        for _ in range(left):
            current &= current - 1
        return byte * 8 + (current & -current).bit_length() - 1

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        start = i * self.low_bits
        end = start + self.low_bits
        low = int.from_bytes(self.low[start >> 3 : (end + 7) >> 3].tobytes(), "little") >> (start & 7)
        return (self._select(i) - i) << self.low_bits | low & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little")
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(self.count)) << self.low_bits) + low

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.count, len(self.high), self.low_bits) + b"".join(
            x.tobytes() for x in (self.samples, self.high, self.low)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, n_high, low_bits = _HEAD.unpack_from(data)
        n_samples = -(-count // SAMPLE)
        samples = np.frombuffer(data, "<u4", n_samples, _HEAD.size)
        at = _HEAD.size + 4 * n_samples
        return cls(count, low_bits, np.frombuffer(data, np.uint8, offset=at + n_high), np.frombuffer(data, np.uint8, n_high, at), samples)
