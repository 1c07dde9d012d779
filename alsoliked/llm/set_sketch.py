"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each register stores the truncated logarithm of the minimum exponential variate drawn for it by any
element. The sketch of a union is the element-wise maximum of the sketches, and the probability that
two sets match in a register approximates their Jaccard similarity.
"""

import math

import numpy as np

from alsoliked.llm.ragged import Ragged
from alsoliked.llm.words import GOLDEN_GAMMA, mix64

N_REGISTERS = 200
REGISTER_DTYPE = np.dtype("<u2")

# The paper's base and rate for 16-bit registers.
_BASE = 1.001
_RATE = 20.0

_MAX_MISS_RATE = 1e-6
# A pair at the threshold exceeds this log-likelihood gap with a probability of about 1e-9.
_MAX_LIKELIHOOD_GAP = 18.0
_REGISTER_BITS = np.uint64(24)


def sketch(sets: Ragged) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. Empty sets yield zeros.

    Each element draws ascending, exponentially spaced points, each assigned to a random register,
    and stops once it can no longer lower any of its set's minima. Large sets need little more than
    one draw per element.
    """
    minima = np.full((len(sets), N_REGISTERS), np.inf)
    elements = sets.values
    set_ids = sets.owners
    last_points = np.zeros(len(sets.values))
    draws = np.ones(1, dtype=np.uint64)
    while len(elements):
        bits = mix64(draws[:, None] * GOLDEN_GAMMA + elements)
        uniform = ((bits >> _REGISTER_BITS) + 0.5) / 2.0 ** (64 - int(_REGISTER_BITS))
        points = last_points - np.cumsum(np.log(uniform), axis=0) / (
            _RATE * N_REGISTERS
        )
        registers = (bits & (1 << _REGISTER_BITS) - 1) * N_REGISTERS >> _REGISTER_BITS
        flat_indices = set_ids * N_REGISTERS + registers.view(np.int64)
        np.minimum.at(minima.ravel(), flat_indices.ravel(), points.ravel())

        active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        draws = np.arange(draws[-1] + 1, 2 * draws[-1] + 1, dtype=np.uint64)
    levels = np.floor(1 - np.log(minima) / math.log(_BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def choose_band_width(threshold: float) -> int:
    """Return the largest LSH band width with a false negative rate of at most 1e-6, else 1."""
    widths = range(1, N_REGISTERS + 1)
    valid = (
        w for w in widths if (1 - threshold**w) ** (N_REGISTERS // w) <= _MAX_MISS_RATE
    )
    return max(valid, default=1)


class JointEstimate:
    """Estimates Jaccard similarity for pairs of non-empty sets from their registers and sizes.

    The counts of greater, lesser and equal registers follow a multinomial distribution whose
    probabilities depend on the similarity and the two set sizes.
    """

    def __init__(
        self, sketch_a: np.ndarray, size_a, sketch_b: np.ndarray, size_b
    ) -> None:
        self._greater = (sketch_a > sketch_b).sum(axis=-1)
        self._lesser = (sketch_a < sketch_b).sum(axis=-1)
        self._ours = size_a / (size_a + size_b)
        self._theirs = size_b / (size_a + size_b)

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood Jaccard estimate, in closed form for a base near 1."""
        u, v = self._ours, self._theirs
        left = u**2 * (N_REGISTERS - self._greater)
        right = v**2 * (N_REGISTERS - self._lesser)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._greater * self._lesser * (u * v) ** 2
        )
        return (left + right - root) / (2 * N_REGISTERS * u * v)

    def log_likelihood(self, similarity) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the registers, up to a constant."""
        p_greater = _register_dominance_probability(
            self._ours - self._theirs * similarity
        )
        p_lesser = _register_dominance_probability(
            self._theirs - self._ours * similarity
        )
        n_equal = N_REGISTERS - self._greater - self._lesser
        outcomes = (self._greater, p_greater), (self._lesser, p_lesser)
        unequal = sum(
            n * np.log(np.maximum(p, np.finfo(float).tiny)) for n, p in outcomes
        )
        return unequal + n_equal * np.log(np.maximum(1 - p_greater - p_lesser, 1e-12))

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of pairs whose similarity could plausibly be at least ``threshold``."""
        estimate = self.similarity()
        gap = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return (estimate >= threshold) | (gap <= _MAX_LIKELIHOOD_GAP)


def _register_dominance_probability(fraction: np.ndarray) -> np.ndarray:
    """Return the probability that this fraction of a union alone determines a register's value."""
    return -np.log1p(-np.maximum(fraction, 0) * (_BASE - 1) / _BASE) / math.log(_BASE)
