"""Document fingerprints by consistent weighted sampling.

A document is a bag of terms: each word with the one before it, weighted by
how often the pair occurs.  For every place of the fingerprint, each term
draws the same gamma-distributed numbers in every document, and the term
with the smallest resulting value is sampled, together with a step that
depends on its weight.  Two documents agree in a place with a probability
equal to their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botwatch.llm import words

PLACES = 64

# A term's random numbers are rows of fixed tables, picked by separate parts of its hash.
_ROWS = 2 ** 16
_BLOCK = 4096


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gamma(2, 1) scales, logarithms of Gamma(2, 1) numbers, and uniform shifts."""
    draw = np.random.Generator(np.random.PCG64(2024)).random
    shape = (_ROWS, PLACES)
    # 1 - random() is never 0; the sum of two exponential numbers is Gamma(2, 1).
    gamma = lambda: -np.log((1 - draw(shape)) * (1 - draw(shape))) + 1e-9
    return (gamma().astype(np.float32), np.log(gamma()).astype(np.float32), draw(shape).astype(np.float32))


def terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of ``text`` and their weights."""
    hashes = np.concatenate([np.zeros(1, np.uint64), words.word_hashes(text)])
    return np.unique(words.runs(hashes, 2), return_counts=True) if len(hashes) > 1 else (hashes[1:], hashes[1:])


def sample(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sampled (term, step) of every place, as 16-bit numbers."""
    scales, logs, shifts = _tables()
    best = np.full(PLACES, np.inf, np.float32)
    chosen = np.zeros(PLACES, np.uint64)
    for at in range(0, len(hashes), _BLOCK):
        h, w = hashes[at:at + _BLOCK], np.log(weights[at:at + _BLOCK]).astype(np.float32)[:, None]
        row = lambda part: (h >> np.uint64(16 * part) & np.uint64(_ROWS - 1)).astype(np.int64)
        scale, shift = scales[row(0)], shifts[row(2)]
        step = np.floor(w / scale + shift)
        value = logs[row(1)] - scale * (step - shift + 1)
        first = value.argmin(axis=0)
        lane = np.arange(PLACES)
        smaller = value[first, lane] < best
        best = np.where(smaller, value[first, lane], best)
        found = words.mix(h[first] + step[first, lane].astype(np.int64).astype(np.uint64))
        chosen = np.where(smaller, found, chosen)
    return (chosen >> np.uint64(48)).astype("<u2")


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text in hexadecimal digits, four for a place.

    Equal texts have equal fingerprints.  Null counts as empty; texts
    without words have the fingerprint of zeros.
    """
    return texts.fillna("").map(lambda text: sample(*terms(text)).tobytes().hex())


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of places in which two fingerprints agree; null if either is null."""
    def share(x: str | None, y: str | None) -> float | None:
        if x is None or y is None:
            return None
        return float((np.frombuffer(bytes.fromhex(x), "<u2") == np.frombuffer(bytes.fromhex(y), "<u2")).mean())

    return pd.Series([share(x, y) for x, y in zip(a, b)], dtype="float64")
