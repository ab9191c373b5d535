"""Hashes of words and of word sequences for whole batches of texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_RANDOM = np.random.default_rng(41)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
IS_BLANK = np.zeros(256, dtype=bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def scatter(x: np.ndarray) -> np.ndarray:
    """A lighter ``mix``, of which the high bits are good."""
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _STEP), np.full(size, _STEP_BACK)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for every pair, whatever the lengths, from one running sum."""
    up, down = _powers(1 << max(10, int(len(values)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)])])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of several texts: byte ranges, hashes, and the first word of each text."""

    def __init__(self, texts: list[str | None], lower: bool = False):
        self.data = "\n".join([t or "" for t in texts] + [""]).encode()
        raw = np.frombuffer(self.data, dtype=np.uint8)
        raw = LOWER[raw] if lower else raw
        blank = np.concatenate([[True], IS_BLANK[raw]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = range_hashes(_BYTE[raw], self.starts, self.ends)
        sizes = np.array([len((t or "").encode()) + 1 for t in texts], dtype=np.int64)
        self.first = np.searchsorted(self.starts, np.concatenate([[0], np.cumsum(sizes)]))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one text, and the first run of each text."""
        counts = np.diff(self.first)
        runs = np.maximum(counts - size + 1, 0)
        first = np.concatenate([[0], np.cumsum(runs)])
        starts = np.repeat(self.first[:-1] - first[:-1], runs) + np.arange(first[-1])
        return range_hashes(self.hashes, starts, starts + size), first


def shingle_sets(texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of ``size`` consecutive lower-case words of each text.

    A text with fewer words has its whole word sequence as the only member, one without words none.
    """
    words = Words(texts, lower=True)
    hashes, first = words.windows(size)
    short = range_hashes(words.hashes, words.first[:-1], words.first[1:])
    counts = np.diff(words.first)
    return [np.unique(hashes[a:b]) if b > a else short[i : i + 1] if n else hashes[:0] for i, (a, b, n) in enumerate(zip(first[:-1], first[1:], counts))]


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` values; quicker than ``range_hashes``, and others than those."""
    up, down = _powers(1 << max(10, int(len(values)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)])])
    return scatter((sums[size:] - sums[:-size]) * down[: len(values) - size + 1])


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """A fixed random number for each byte."""
    return _BYTE[data]
