"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Every element generates ascending points with exponential spacings and assigns each to a register.
A register stores the truncated logarithm of the minimum point assigned to it. The sketch of a union
is therefore the element-wise maximum of the sketches, and the probability that two sets match in a
register is at least their Jaccard similarity.
"""

import numpy as np

from tillroll.llm.arrays import GOLDEN_GAMMA, mix64, list_parent_indices

# The paper's base and rate for 16-bit registers.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

_PERMUTATION_BITS = 24


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. Empty sets get all-zero registers."""
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    set_ids = list_parent_indices(offsets)
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draws = np.arange(
            num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64
        )[:, None]
        bits = mix64(elements + draws * GOLDEN_GAMMA)
        uniform = ((bits >> _PERMUTATION_BITS).view(np.int64) + 0.5) / (
            1 << 64 - _PERMUTATION_BITS
        )
        points = last_points - np.cumsum(np.log(uniform), axis=0) / (
            RATE * num_registers
        )
        slots = (bits & (1 << _PERMUTATION_BITS) - 1).view(
            np.int64
        ) * num_registers >> _PERMUTATION_BITS
        np.minimum.at(
            minima.ravel(), (set_ids * num_registers + slots).ravel(), points.ravel()
        )
        # Drop an element once its points are too large to update any register of its set.
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_draws += len(draws)
    levels = np.floor(1 - np.log(minima) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge_sketches(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches, one per row, into the sketch of the union of their sets."""
    return sketches.max(axis=0)


class JointEstimate:
    """One-to-many Jaccard similarity estimates from the sketches and sizes of non-empty sets."""

    def __init__(
        self, sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray
    ):
        self._above = np.count_nonzero(sketch > others, axis=1)
        self._below = np.count_nonzero(sketch < others, axis=1)
        self._equal = len(sketch) - self._above - self._below
        self._own_share = size / (size + sizes)
        self._other_share = 1 - self._own_share
        self._size_ratio = np.minimum(size, sizes) / np.maximum(size, sizes)

    def similarity(self) -> np.ndarray:
        """Return maximum likelihood Jaccard estimates, using the closed form for a base near 1."""
        u, v = self._own_share, self._other_share
        u_term = u * u * (self._equal + self._below)
        v_term = v * v * (self._equal + self._above)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        return (u_term + v_term - root) / (
            2 * (self._equal + self._above + self._below) * u * v
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the register comparison counts."""
        p_above = _register_greater_probability(
            self._own_share - self._other_share * similarity
        )
        p_below = _register_greater_probability(
            self._other_share - self._own_share * similarity
        )
        terms = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in terms
        )

    def may_reach(self, threshold: float, min_likelihood_ratio: float) -> np.ndarray:
        """Return a mask of the sets whose similarity could be at least ``threshold``.

        Such a similarity must be possible given the set sizes, and at least
        ``min_likelihood_ratio`` times as likely as the maximum likelihood estimate.
        """
        mle = self.similarity()
        log_ratio = self.log_likelihood(
            np.maximum(mle, threshold)
        ) - self.log_likelihood(mle)
        return (self._size_ratio >= threshold) & (
            log_ratio >= np.log(min_likelihood_ratio)
        )


def _register_greater_probability(p_smaller_min: np.ndarray) -> np.ndarray:
    """Convert P(a register's minimum point is smaller) to P(its stored value is greater)."""
    return -np.log1p(-p_smaller_min * (BASE - 1) / BASE) / np.log(BASE)
