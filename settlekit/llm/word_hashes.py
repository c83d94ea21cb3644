"""Hashes of words and of runs of words, for a whole text at once with numpy.

A run's hash is a polynomial in its items, taken from prefix sums modulo 2**64:
the difference of two prefix sums, divided by the power of the base at its
start.  The base is odd, so that division is a multiplication.
"""

from __future__ import annotations

import numpy as np

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return and space.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the base and of its inverse."""
    global _powers
    if _powers.shape[1] < count:
        size = max(count, 2 * _powers.shape[1])
        factors = np.tile(np.array([[BASE], [INVERSE]]), size)
        factors[:, 0] = 1
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers[0, :count], _powers[1, :count]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def run_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the items from each start to its end."""
    up, down = powers(len(items) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(items * up[:-1], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """Hash of each word between ASCII white space, A-Z as a-z if ``lower``."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if lower:
        data = _LOWER[data]
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return run_hashes(data.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of all words at once if there are fewer; none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    starts = np.arange(len(words) - size + 1)
    return run_hashes(words, starts, starts + size)
