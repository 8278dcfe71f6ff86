"""64-bit hash steps on numpy arrays; sums and products wrap, as hashing wants."""

from __future__ import annotations

import numpy as np

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each integer."""
    x = values.astype(np.uint64) * _A + np.uint64((seed * 0x9FB21C651E98DF25 + 1) % 2**64)
    x ^= x >> np.uint64(32)
    x *= _B
    x ^= x >> np.uint64(29)
    x *= _A
    x ^= x >> np.uint64(32)
    return x


def join_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of each pair of names; the order of the two counts."""
    x = left * _A
    x ^= right
    x *= _B
    x ^= x >> np.uint64(32)
    return x
