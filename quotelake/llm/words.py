"""Hashes of words and word shingles for many texts at once, in numpy.

Words are the stretches between ASCII white space, with A to Z in lower case.
"""

from __future__ import annotations

import functools

import numpy as np

SHINGLE_WORDS = 5
_random = np.random.Generator(np.random.PCG64(20260316))
_letters = _random.integers(0, 1 << 64, 256, np.uint64)
_places = _random.integers(0, 1 << 64, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_base = 0x9E3779B97F4A7C15
_space = np.isin(np.arange(256), [32, *range(9, 14)])


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    pair = []
    for base in (_base, pow(_base, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        pair.append(np.cumprod(factors))
    return pair[0], pair[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(factor)
    return values ^ (values >> np.uint64(33))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts in a row, and the number of words of each text."""
    encoded = [t.encode().lower() for t in texts]
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    space = _space[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    powers, inverses = _powers(1 << int(len(data)).bit_length())
    sums = np.cumsum(_letters[data] * powers[:len(data)])
    hashes = mixed((sums[ends - 1] - sums[starts - 1]) * inverses[starts])
    limits = np.cumsum([1, *(len(e) + 1 for e in encoded)])
    return hashes, np.diff(np.searchsorted(starts, limits))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Each text's distinct word shingles as ascending 64-bit hashes. A text with fewer words than a
    shingle has gives all its words as one, a text without words an empty set."""
    hashes, counts = word_hashes(texts)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    runs = mixed(sum(padded[i:i + len(hashes)] * f for i, f in enumerate(_places)))
    sets, start = [], 0
    for n in counts.tolist():
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(runs[start:start + n - SHINGLE_WORDS + 1]))
        else:
            sets.append(mixed(np.sum(hashes[start:start + n] * _places[:n], keepdims=True)) if n else hashes[:0])
        start += n
    return sets
