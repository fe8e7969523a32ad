"""Sets of hashed word shingles, computed for whole texts with numpy.

Words are runs of anything but ASCII white space, A-Z lower-cased.  A set
holds the distinct runs of ``width`` words; a shorter text is one shingle.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes hashed at a time; a longer text is cut between words.
_SLICE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(_BASE, _SLICE + 1), _powers(pow(_BASE, -1, 1 << 64), _SLICE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: bytes) -> np.ndarray:
    out, at = [], 0
    while at < len(data):
        stop = at + _SLICE
        if stop < len(data):
            # Cut after the last white space; a word longer than a slice is hashed by its parts' values.
            stop = max(data.rfind(b" ", at, stop), data.rfind(b"\n", at, stop)) + 1 or stop
        b = np.frombuffer(data, np.uint8, min(stop, len(data)) - at, at)
        inside = ~_SPACE[b]
        edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        start, end = edge[::2], edge[1::2]
        total = np.zeros(len(b) + 1, np.uint64)
        np.cumsum(_BYTE[b] * _UP[: len(b)], out=total[1:])
        out.append((total[end] - total[start]) * _DOWN[start])
        at = stop
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; empty for a text without words."""
    words = _word_hashes((text or "").encode("utf-8", "replace").lower())
    n = len(words) - width + 1
    if n < 1:
        if not len(words):
            return words
        n, width = 1, len(words)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mix(total + words[k : k + n])
    return np.unique(total)
