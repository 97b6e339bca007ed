"""Anchors: positions of a text that equal passages have in common."""

from __future__ import annotations

import numpy as np

GRAM = 40
MULTIPLIER = 0x5851F42D4C957F2D
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)
_INVERSE = pow(MULTIPLIER, -1, 2**64)


def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class RollingHash:
    """Hashes of any substring of ``data`` from one pass over its bytes."""

    _up = _down = np.empty(0, dtype=np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(RollingHash._up) <= len(data):
            RollingHash._up = _powers(MULTIPLIER, len(data) + 1)
            RollingHash._down = _powers(_INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``starts`` up to ``ends``."""
        hashes = (self.sums[ends] - self.sums[starts]) * self._down[starts]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return hashes ^ (hashes >> np.uint64(29))

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` bytes."""
        hashes = (self.sums[size:] - self.sums[:-size]) * self._down[: len(self.sums) - size]
        return hashes ^ (hashes >> np.uint64(31))


def window_anchors(hashes: RollingHash, window: int) -> np.ndarray:
    """For every window of ``window`` bytes, the position of the gram with the
    lowest hash in it, the first of equals. Equal windows have their anchor at the
    same place within them, and neighbouring windows mostly share it."""
    grams = hashes.grams(GRAM)
    width = window - GRAM + 1
    if len(grams) < width:
        return np.empty(0, dtype=np.int64)
    count = len(grams)
    keys = (grams & np.uint64(0xFFFFFFFFFF000000)) | np.arange(count, dtype=np.uint64)
    rows = -(-count // width)
    padded = np.full(rows * width, np.uint64(2**64 - 1))
    padded[:count] = keys
    block = padded.reshape(rows, width)
    left = np.minimum.accumulate(block, axis=1).ravel()
    right = np.minimum.accumulate(block[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(right[: count - width + 1], left[width - 1 : count])
    return (lowest & np.uint64(0xFFFFFF)).astype(np.int64)
