"""Hashes of the words and word shingles of a text, in numpy."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(7)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTES[_SPACE] = 0
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the differences between 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Keeps powers of the hash's base up to the longest text so far."""

    def __init__(self, width: int = 5):
        self.width = width
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        powers = np.full(size, _BASE, dtype=np.uint64)
        inverses = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        powers[0] = inverses[0] = 1
        self.powers, self.inverses = np.cumprod(powers), np.cumprod(inverses)

    def words(self, text: str | None) -> np.ndarray:
        """A hash for each word between ASCII white space."""
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        if len(data) > len(self.powers):
            self._grow(2 * len(data))
        space = _SPACE[data]
        starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(data) else np.zeros(0, dtype=np.int64)
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        return mix(np.add.reduceat(_BYTES[data] * self.powers[: len(data)], starts) * self.inverses[starts])

    def windows(self, words: np.ndarray) -> np.ndarray:
        """A hash for each run of ``width`` words; one for all words if there are fewer."""
        width = min(self.width, len(words))
        if not width:
            return words
        total = np.full(len(words) - width + 1, width, dtype=np.uint64)
        for i in range(width):
            total = mix(total + words[i : len(words) - width + 1 + i])
        return total

    def set(self, text: str | None) -> np.ndarray:
        """The distinct shingles of a text, sorted."""
        return np.unique(self.windows(self.words(text)))
