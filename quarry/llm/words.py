"""Word and shingle hashes of many texts at once, computed over the bytes of an Arrow batch."""

from __future__ import annotations

import numpy as np

_BASE, _MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
_MASK = (1 << 64) - 1
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

#: Bytes of words in lower-cased text: digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Bytes of words that end at white space.
SOLID = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2^64, up to exponent ``n`` at least."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(n + 1, 1 << 20)
        out = np.empty((2, size), np.uint64)
        for row, base in zip(out, (_BASE, pow(_BASE, -1, 1 << 64))):
            row[0] = 1
            row[1:] = base
            np.multiply.accumulate(row, out=row)
        _powers = out
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(_MIX)
    return h ^ (h >> np.uint64(29))


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, and the number of the first word of each text (one more closes the last).

    Letters A-Z hash like a-z. ``offsets`` bounds the texts in ``data``; no word spans two texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    step = inside[1:] != inside[:-1]
    starts, ends = np.flatnonzero(step & inside[1:]), np.flatnonzero(step & inside[:-1])
    cut = np.unique(offsets[1:-1])
    cut = cut[inside[cut] & inside[cut + 1]] if len(cut) else cut
    starts, ends = np.sort(np.concatenate((starts, cut))), np.sort(np.concatenate((ends, cut)))
    power, inverse = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLD[data].astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``width`` words within one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.full(n, width, np.uint64)
    for k in range(width):
        h = (h + hashes[k:k + n]) * np.uint64(_BASE)
    whole = np.ones(n + width, bool)
    for k in range(1, width):
        whole[np.maximum(first[1:-1] - k, 0)[first[1:-1] >= k]] = False
    at = np.flatnonzero(whole[:n])
    return mix(h[at]), at
