"""Fuzzy hashing of short bit strings with the binary Golay code of length 23.

The code has 4096 codewords, and every 23-bit string lies within three bits of
exactly one of them.  Strings that differ in one bit need not have the same
nearest codeword, but the nearest one of either is always among the codewords
within four bits of the other.  A string has one or six such codewords.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
# Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit strings divided by the generator; codewords have zero."""
    rest = values.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - CHECK_BITS))
    return rest


@cache
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome its lightest error, and all errors of up to four bits (the lightest repeated to fill six places)."""
    patterns = [sum(1 << bit for bit in bits) for weight in range(5) for bits in combinations(range(LENGTH), weight)]
    lists: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(patterns, syndromes(np.array(patterns)), strict=True):
        lists[syndrome].append(pattern)
    near = np.array([(own + own[:1] * 6)[:6] for own in lists])
    return near[:, 0], near


def nearest_codeword(values: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword within three bits of each value."""
    return (values ^ _errors()[0][syndromes(values)]) >> CHECK_BITS


def near_codewords(values: np.ndarray) -> np.ndarray:
    """Indexes of all codewords within four bits of each value, six to a row with repeats."""
    return (values[:, None] ^ _errors()[1][syndromes(values)]) >> CHECK_BITS
