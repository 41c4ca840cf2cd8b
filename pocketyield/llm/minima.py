"""Sliding minima over byte positions, which pick the same places in equal stretches of text."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order says nothing about the text."""
    values = values * _ODD
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def gram_hashes(data: np.ndarray, doublings: int) -> np.ndarray:
    """Rolling polynomial hash of the 2**doublings bytes from each position (the last ones wrap round)."""
    hashes, factor = data.astype(np.uint64) + np.uint64(1), 0x100000001B3
    for step in range(doublings):
        hashes = hashes * np.uint64(factor) + np.roll(hashes, -(1 << step))
        factor = factor * factor % 2**64
    return hashes


def sliding_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` keys from each position that has so many."""
    size, least = 1, keys
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def minimum_places(ranks: np.ndarray, width: int, block: int = 1 << 23) -> np.ndarray:
    """For each window of ``width`` positions, where its least rank is; the first of equals.

    Ranks must be below 2**40. A place shares 64 bits with its rank, so long
    texts go through in blocks of window starts.
    """
    found = []
    for start in range(0, len(ranks) - width + 1, block):
        part = ranks[start : start + block + width - 1].astype(np.uint64)
        keys = (part << np.uint64(24)) | np.arange(len(part), dtype=np.uint64)
        found.append((sliding_minima(keys, width) & np.uint64(0xFFFFFF)).astype(np.int64) + start)
    return np.concatenate(found)
