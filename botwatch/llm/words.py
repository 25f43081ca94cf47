"""Hashes of words and of runs of words, as NumPy arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers, one for each place in a run of words.
_PLACES = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % 2 ** 64 | 1 for i in range(1, 17)], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly; different numbers stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word; A-Z count as a-z, and only ASCII spaces part words."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; fewer words than that are one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    return mix(sum(words[i:i + count] * _PLACES[i] for i in range(size)))
