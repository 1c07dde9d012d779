"""A count-min sketch (Cormode and Muthukrishnan, 2005) with small saturating counters."""

import numpy as np

from alsoliked.llm.words import GOLDEN_GAMMA, mix64

_MAX_COUNT = np.iinfo(np.uint8).max
_COUNTERS_PER_KEY = 2


class CountMinSketch:
    """Approximate counts of 32-bit keys. May overestimate, but never underestimates up to 255."""

    def __init__(self, n_keys: int, depth: int = 4) -> None:
        """Size the sketch so that at most about 2% of up to ``n_keys`` keys are overestimated."""
        self._width_bits = max(n_keys * _COUNTERS_PER_KEY - 1, 1).bit_length()
        self._multipliers = (
            mix64(np.arange(1, depth + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
        )
        self._counters = np.zeros((depth, 1 << self._width_bits), dtype=np.uint8)

    def add(self, keys: np.ndarray) -> None:
        """Merge in a sparse sketch, given as an array with one entry per key occurrence."""
        for counters, buckets in self._rows(keys):
            totals = np.bincount(buckets, minlength=len(counters))
            totals += counters
            counters[:] = np.minimum(totals, _MAX_COUNT, out=totals)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the minimum of its counters."""
        return np.minimum.reduce(
            [counters[buckets] for counters, buckets in self._rows(keys)]
        )

    def _rows(self, keys: np.ndarray):
        keys = keys.astype(np.uint64)
        shift = np.uint64(64 - self._width_bits)
        for counters, multiplier in zip(self._counters, self._multipliers, strict=True):
            yield counters, (keys * multiplier >> shift).view(np.int64)
