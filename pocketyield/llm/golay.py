"""Fuzzy keys for 64-bit fingerprints from the perfect binary Golay code.

Every 23-bit word lies within 3 bits of exactly one of the code's 4096
codewords. A word's keys are the indices of the codewords within 4 bits of it,
of which there are 1 or 6. Two words at most 2 bits apart share a key: the
codeword nearest to a word between them lies within 4 bits of both.

A fingerprint has three segments, of 22, 21 and 21 bits. If two fingerprints
differ in at most 4 bits, then either some segment is equal, or every segment
differs and none by more than 2 bits, so that the first two segments each
share a key. ``fingerprint_keys`` gives one key for each equal segment that is
possible, and one for each pair of codewords near the first two segments.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

MOST_BITS = 4
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_WORD = 23


def codewords() -> np.ndarray:
    """All codewords: the multiples of the generator polynomial over two elements."""
    data, words = np.arange(4096, dtype=np.int64), np.zeros(4096, np.int64)
    for bit in range(12):
        words ^= np.where(data >> bit & 1, _GENERATOR << bit, 0)
    return words


@lru_cache(maxsize=1)
def nearest_codeword() -> np.ndarray:
    """For every 23-bit word the index of the one codeword within 3 bits."""
    bits = 1 << np.arange(_WORD)
    pairs = (bits[:, None] | bits)[np.triu_indices(_WORD, 1)]
    triples = np.unique((pairs[:, None] | bits).ravel())
    errors = np.concatenate(([0], bits, pairs, triples[np.bitwise_count(triples) == 3]))
    table = np.empty(1 << _WORD, np.int16)
    table[codewords()[:, None] ^ errors] = np.arange(4096, dtype=np.int16)[:, None]
    return table


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords within 4 bits of each word, one row a word, filled up with -1."""
    table = nearest_codeword()
    # A codeword at distance 4 is the nearest one after some single bit is turned.
    found = np.sort(np.column_stack([table[words], *[table[words ^ (1 << b)] for b in range(_WORD)]]), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return -np.sort(-found, axis=1)[:, :6]


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, and the index of the fingerprint that each key belongs to."""
    values = fingerprints.view(np.uint64)
    segments = [(values >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in ((42, 22), (21, 21), (0, 21))]
    rows = np.arange(len(values))
    first, second = near_codewords(segments[0]), near_codewords(segments[1])
    pairs = np.where((first[:, :, None] >= 0) & (second[:, None, :] >= 0), first[:, :, None].astype(np.int64) << 12 | second[:, None, :], -1)
    pairs = pairs.reshape(len(values), -1)
    row, column = np.nonzero(pairs >= 0)
    keys = [segment | kind << 24 for kind, segment in enumerate(segments)] + [pairs[row, column] | 3 << 24]
    return np.concatenate(keys), np.concatenate([rows, rows, rows, row])
