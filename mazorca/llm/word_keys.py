"""Words of many texts at once, as 64-bit numbers that numpy can compare."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 20  # bytes whose keys are computed together


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * _MIX
    return keys ^ (keys >> np.uint64(29))


def chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys of two sequences written one after the other."""
    return mixed(left * np.uint64(_BASE) + right)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base and its inverse to the power of 0 to n - 1, modulo 2**64."""
    out = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, factor, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p))
    return out[0], out[1]


def spans(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where ``letters`` is true."""
    edges = np.flatnonzero(np.diff(letters, prepend=False, append=False))
    return edges[::2], edges[1::2]


def keys_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A key for the bytes of each span. Equal words have equal keys; different ones share a key
    with a chance of about one in 2**64."""
    out, a = np.empty(len(starts), np.uint64), 0
    while a < len(starts):
        low = starts[a]
        b = max(a + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        size = int(ends[b - 1] - low)
        up, down = _powers(max(_BLOCK, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[low:low + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        at = starts[a:b] - low
        out[a:b] = mixed((sums[ends[a:b] - low] - sums[at]) * down[at])
        a = b
    return out
