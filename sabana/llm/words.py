"""Vectorised word splitting and rolling hashes over whole texts.

A text becomes an array of code points; words are its runs between ASCII
white space.  Hashes of words and of runs of words come from one cumulative
sum each, so a text of any length costs a handful of NumPy passes.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        steps = np.full(size, _BASE)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
        steps = np.full(size, _INVERSE)
        steps[0] = 1
        _INVERSES = np.multiply.accumulate(steps)
    return _POWERS[:n], _INVERSES[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


_SPACE = np.isin(np.arange(128), [9, 10, 11, 12, 13, 32])
_PUNCTUATION = np.array([not chr(c).isalnum() for c in range(128)])


def word_spans(points: np.ndarray, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words ``[^\\x20\\x09-\\x0D]+``.

    Without ``punctuation`` the other ASCII signs part words too.
    """
    table = _SPACE if punctuation else _PUNCTUATION
    inside = np.zeros(len(points) + 2, np.int8)
    inside[1:-1] = ~table[np.minimum(points, 127)] | (points > 126)
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``points[start:end]``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(len(points) + 1)
    total = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points + np.uint64(1)) * powers[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive values."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=total[1:])
    return mix((total[length:] - total[:-length]) * inverses[:n])


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch ``hashes[start:end]``; lengths may differ."""
    powers, inverses = _powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def text_word_hashes(text: str | None) -> np.ndarray:
    """The hashes of the words of a whole text; none for null."""
    points = code_points(text or "")
    return word_hashes(points, *word_spans(points))


def plain_word_hashes(text: str | None) -> np.ndarray:
    """As ``text_word_hashes``, but blind to case and punctuation."""
    points = code_points((text or "").lower())
    return word_hashes(points, *word_spans(points, punctuation=False))
