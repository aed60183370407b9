"""Keys of 23-bit words from the binary Golay code, so that near words share one.

The code is perfect: every 23-bit word lies within three bits of exactly one
codeword.  Two words one bit apart usually decode to the same codeword.  If they
do not, both lie three bits from their own codeword, and each codeword lies four
bits from the other word.  So the codeword of one word is always among the
nearby codewords of the other: the nearest, and for words three bits off also
the five at distance four.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
LENGTH, CHECK_BITS = 23, 11
NEAR = 6


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of the words divided by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - CHECK_BITS)), rest)
    return rest


def _patterns() -> np.ndarray:
    """Per syndrome the error patterns that lead to nearby codewords; unused places are -1."""
    by_weight = [np.array([sum(1 << i for i in bits) for bits in combinations(range(LENGTH), k)])
                 for k in range(5)]
    table = np.full((1 << CHECK_BITS, NEAR), -1, np.int64)
    for errors in by_weight[:4]:
        table[_syndromes(errors), 0] = errors
    three_off = np.zeros(len(table), bool)
    three_off[_syndromes(by_weight[3])] = True
    found = _syndromes(by_weight[4])
    order = np.argsort(found, kind="stable")
    found, errors = found[order], by_weight[4][order]
    place = np.arange(len(found)) - np.searchsorted(found, found)
    use = three_off[found]
    table[found[use], 1 + place[use]] = errors[use]
    return table


PATTERNS = _patterns()


def nearest(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of each word's codeword."""
    return (words ^ PATTERNS[_syndromes(words), 0]) >> CHECK_BITS


def nearby(words: np.ndarray) -> np.ndarray:
    """The indices of the codewords near each word, one row a word, padded with -1."""
    errors = PATTERNS[_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)
