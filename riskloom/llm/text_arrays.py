"""Many texts at once as one array of bytes: where their words are, and hashes of the words."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np

SPACE, BREAK = 32, 10
_BYTES = np.random.default_rng(11).integers(1, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def joined_ranges(texts: Sequence[bytes], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that have up to ``most`` bytes together; a longer text is a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if texts:
        yield start, len(texts)


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs without space and line break start and end."""
    edges = np.flatnonzero(np.diff((data == SPACE) | (data == BREAK), prepend=True, append=True))
    return edges[::2], edges[1::2]


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, _BASE, np.uint64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread what sets hashes apart over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, a polynomial of its bytes."""
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    if not len(sizes):
        return np.empty(0, np.uint64)
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    powers = _powers(1 << int(sizes.max()).bit_length())
    return mixed(np.add.reduceat(_BYTES[data[np.repeat(starts, sizes) + place]] * powers[place], first))
