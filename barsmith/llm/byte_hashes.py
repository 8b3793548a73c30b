"""Position-independent 64-bit hashes of many byte ranges of one buffer at once."""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15


def powers(factor: int, count: int) -> np.ndarray:
    """1, factor, factor ** 2, ... modulo 2 ** 64."""
    values = np.full(count, factor, np.uint64)
    values[:1] = 1
    return np.cumprod(values, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def range_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal strings have equal hashes wherever they stand."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(FACTOR, len(raw)), out=sums[1:])
    back = powers(pow(FACTOR, -1, 1 << 64), len(raw) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])
