"""Stable 64-bit hashes of a text's words and shingles, computed on whole arrays."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
#: A random number per byte value, and an odd base whose powers mark positions.
BYTES = _RANDOM.integers(0, 2**64, 256, np.uint64, endpoint=False)
BASE = int(_RANDOM.integers(0, 2**63)) * 2 + 1
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(which: str, count: int) -> np.ndarray:
    """The first powers of the base ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[which]) < count:
        step = np.full(max(count, 1 << 16), BASE if which == "up" else pow(BASE, -1, 2**64), np.uint64)
        step[0] = 1
        _powers[which] = np.cumprod(step, dtype=np.uint64)
    return _powers[which][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words in order, A-Z taken as a-z; NULL has none."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(LOWER), np.uint8)
    gap = np.concatenate(([True], SPACES[data], [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers("up", len(data)), dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * powers("down", len(data) + 1)[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; of all words as one run if fewer."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = words[:count] + np.uint64(size)
    for k in range(1, size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
    total = mixed(total)
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
