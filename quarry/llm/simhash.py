"""Votes of hashed terms on the bits of a fingerprint (SimHash), for many runs of terms at once."""

from __future__ import annotations

import numpy as np


def bit_rows(hashes: np.ndarray) -> np.ndarray:
    """The bits of each 64-bit hash as a row of 64 zeros and ones."""
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)


def window_fingerprints(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of every run of ``width`` (at most 127) consecutive hashes; each votes once on every bit.

    Eight counters share a 64-bit number. The difference of two running sums is the exact sum of a
    window even after the running sums wrap, because no counter of a window exceeds 127."""
    n = len(hashes) - width + 1
    out = np.zeros(max(n, 0), dtype=np.uint64)
    if n <= 0:
        return out
    ones, high = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
    lift = np.uint64(127 - width // 2) * ones  # sets a counter's upper bit if it holds more than half the votes
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    for lane in range(8):
        np.cumsum((hashes >> np.uint64(lane)) & ones, out=sums[1:])
        votes = sums[width:] - sums[:-width]
        votes += lift
        votes &= high
        votes >>= np.uint64(7 - lane)
        out |= votes
    return out
