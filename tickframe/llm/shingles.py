"""Word shingles of a text as hashes."""

from __future__ import annotations

import string

import numpy as np

# Words are what these six ASCII characters separate: tab, line feed, vertical tab, form feed, carriage return, space.
SEPARATORS = b"\x09\x0a\x0b\x0c\x0d\x20"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SEPARATORS)] = True
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, n of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, 2 * n), np.uint64)
        steps[0], steps[1] = _BASE, pow(_BASE, -1, 1 << 64)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word of the text, A-Z lower-cased, in order."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    space = np.ones(len(raw) + 2, bool)
    space[1:-1] = _IS_SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers_to(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of so many words.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total += hashes[k : len(hashes) - width + 1 + k] * factors[k]
    return np.unique(mix(total))


def fingerprint(hashes: np.ndarray) -> int:
    """A signed 64-bit hash of a whole shingle set."""
    with np.errstate(over="ignore"):
        total = mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))
    return int(mix(np.array([total]))[0].astype(np.int64))
