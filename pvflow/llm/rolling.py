"""Hashes of byte ranges from running sums, for use inside tasks."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(0, 2 ** 64, 256, dtype=np.uint64)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2 ** 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class RangeHash:
    """64-bit hashes of any ranges of an array of bytes or code points; equal ranges have equal hashes, wherever they lie."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        numbers = _BYTES[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(1))
        np.cumsum(numbers * up[:len(data)], dtype=np.uint64, out=self._sums[1:])

    def ranges(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[first]) * self._down[first])

    def every(self, size: int) -> np.ndarray:
        """The hashes of all ranges of one size, in order."""
        n = len(self._sums) - size
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n])
