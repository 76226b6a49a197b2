"""64-bit hashes of words and of word windows, computed on a text's UTF-8 bytes with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Every hash depends only on the bytes hashed, so any executor gets the same value.
"""

from __future__ import annotations

import numpy as np

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Powers:
    """Powers of the hash base and of its inverse, extended to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 1 << 16)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, BASE, dtype=np.uint64)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, BASE_INVERSE, dtype=np.uint64)])
        return self.up, self.down


POWERS = Powers()


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~WHITESPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word, from differences of one running sum over all bytes."""
    up, down = POWERS.upto(len(data) + 1)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=running[1:])
    return mix((running[ends] - running[starts]) * down[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words (none if there are fewer words)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + words[k:k + n]
    return mix(total)


def shingles(data: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the word windows in UTF-8 bytes, ASCII capitals lower-cased.

    A text with fewer words than ``width`` counts as one window; one without words has none.
    """
    data = LOWER_ASCII[data]
    words = word_hashes(data, *word_bounds(data))
    found = np.sort(window_hashes(words, min(width, max(1, len(words)))))
    return found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found
