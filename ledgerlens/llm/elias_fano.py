"""Elias-Fano coding of ascending whole numbers.

Each of n numbers up to u is split: its low log2(u/n) bits are stored as they
are, the rest as the distance to the previous one in unary.  That takes about
2 + log2(u/n) bits a number.  The place of every 256th number within the unary
bits is kept too, so that single numbers are found without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLED = 256
_HEAD = struct.Struct("<QBQ")


def encode(values: np.ndarray) -> bytes:
    """Code of ascending unsigned 64-bit numbers; equal ones are fine."""
    values = np.asarray(values, np.uint64)
    count = len(values)
    low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    shifts = np.arange(low_bits, dtype=np.uint64)
    low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
    places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    unary = np.zeros(places[-1] + 1 if count else 0, np.uint8)
    unary[places] = 1
    high = np.packbits(unary, bitorder="little")
    samples = places[::SAMPLED].astype("<u4")
    return _HEAD.pack(count, low_bits, len(high)) + low.tobytes() + high.tobytes() + samples.tobytes()


class EliasFano:
    """Numbers read from their code."""

    def __init__(self, code: bytes):
        self.count, self.low_bits, high_length = _HEAD.unpack_from(code)
        data = np.frombuffer(code, np.uint8, offset=_HEAD.size)
        low_length = -(-self.count * self.low_bits // 8)
        self.low, self.high = data[:low_length], data[low_length : low_length + high_length]
        self.samples = data[low_length + high_length :].view("<u4")

    def _low(self, first: int, count: int) -> np.ndarray:
        start = first * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : -(-(start + count * self.low_bits) // 8)], bitorder="little")
        rows = bits[start % 8 :][: count * self.low_bits].reshape(count, self.low_bits).astype(np.uint64)
        return (rows << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        """The number at an index, found from the nearest sample before it."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        at = int(self.samples[index // SAMPLED])
        left, byte, span = index % SAMPLED, at // 8, 64
        skipped = at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + span], bitorder="little")[skipped:])
            if left < len(ones):
                place = byte * 8 + skipped + int(ones[left])
                return (place - index) << self.low_bits | int(self._low(index, 1)[0])
            left, byte, span, skipped = left - len(ones), byte + span, 2 * span, 0

    def all(self) -> np.ndarray:
        """All numbers in order."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        high = (places - np.arange(self.count)).astype(np.uint64)
        return high << np.uint64(self.low_bits) | self._low(0, self.count)
