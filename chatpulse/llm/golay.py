"""Fuzzy hash keys from the binary Golay code.

Every 23-bit word lies within 3 bits of exactly one of the code's 4096
codewords. Decoding a word and the words one bit away from it gives one key
for most words near a codeword, six otherwise. Words that differ in one bit
share the key of either word itself; words that differ in two bits share the
key of the word between them.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

LENGTH, CHECKS = 23, 11
GENERATOR = 0b101011100011


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of each word, as a polynomial, by the generator."""
    rest = words.astype(np.uint32)
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        rest ^= (rest >> bit & 1) * np.uint32(GENERATOR << bit - CHECKS)
    return rest


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """The error pattern of at most 3 bits behind each of 2048 remainders."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(LENGTH), n)], np.uint32)
    table = np.zeros(1 << CHECKS, np.uint32)
    table[_remainder(patterns)] = patterns
    return table


def decode(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""
    words = words.astype(np.uint32)
    return (words ^ _errors()[_remainder(words)]) >> CHECKS


def nearby(words: np.ndarray, bits: int = LENGTH) -> list[np.ndarray]:
    """The distinct keys of each word: of itself and of all words that differ
    from it in one of its lowest `bits` bits."""
    flips = np.array([0, *(1 << b for b in range(bits))], np.uint32)
    keys = np.sort(decode(words.astype(np.uint32)[:, None] ^ flips), axis=1)
    first = np.ones(keys.shape, bool)
    first[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.split(keys[first].astype(np.int64), np.cumsum(first.sum(1))[:-1]) if len(words) else []
