"""Hashed word shingles of whole texts, computed with array operations."""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_UINT = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> _UINT(30))) * _UINT(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _UINT(27))) * _UINT(0x94D049BB133111EB)
    return h ^ (h >> _UINT(31))


def _byte_values() -> np.ndarray:
    """A random value for each byte; A-Z count as a-z, and white space is 0."""
    table = mix(np.arange(1, 257, dtype=_UINT) * _UINT(_ODD))
    table[65:91] = table[97:123]
    table[[32, *range(9, 14)]] = 0
    return table


_VALUES = _byte_values()
_powers = [np.ones(1, _UINT), np.ones(1, _UINT)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        for k, base in enumerate((_ODD, pow(_ODD, -1, 1 << 64))):
            factors = np.full(size, base, _UINT)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    values = _VALUES[data]
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, _UINT), np.cumsum(values * up[:-1], dtype=_UINT)])
    inside = np.concatenate([[False], values != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted hashes of the distinct ``width``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a
    text without words has none.
    """
    words = word_hashes(text)
    size = min(width, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, _UINT)
    for k in range(size):
        total = mix(total) + words[k:len(words) - size + 1 + k]
    return np.unique(mix(total))


def minhash(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The smallest value of each of ``coordinates`` hash functions over a non-empty set.

    The coordinate's number is mixed in, so that values of different
    coordinates never mean the same.
    """
    numbers = np.arange(1, coordinates + 1, dtype=_UINT)
    factor, shift = mix(numbers) | _UINT(1), mix(numbers + _UINT(1 << 20))
    least = np.full(coordinates, np.iinfo(_UINT).max, _UINT)
    rows = max(1, (1 << 18) // coordinates)  # intermediate values stay in the processor's cache
    for at in range(0, len(shingles), rows):
        part = shingles[at:at + rows, None] * factor + shift
        part ^= part >> _UINT(32)
        np.minimum(least, part.min(axis=0), out=least)
    return mix(least + numbers * _UINT(_ODD))
