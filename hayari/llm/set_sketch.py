"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each register holds the minimum of one exponentially distributed hash over a set, truncated to a
power of `base`. Similar sets agree in many registers, and the sketch of a union is the element-wise
maximum of the input sketches.
"""

from dataclasses import dataclass

import numpy as np

from hayari.llm.shingles import GOLDEN_GAMMA, mix64

POINTS_PER_STEP = 2**15
LIKELIHOOD_GRID = np.linspace(0, 1, 65)


@dataclass(frozen=True)
class SetSketch:
    """Settings for 16-bit registers. The defaults cover sets of up to 10^18 elements."""

    registers: int = 128
    base: float = 1.001
    rate: float = 20.0

    def of_sets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Build one row of registers per array of 64-bit hashes. An empty set yields all zeros.

        Each element generates ascending points with exponentially distributed gaps, each assigned
        to a random register. Generation stops once a point reaches the set's largest register
        minimum, which for a large set happens at the first point.
        """
        elements = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
        minima = np.full((len(sets), self.registers), np.inf)
        last_points = np.zeros(len(elements))
        num_draws = 0
        while len(elements):
            steps = min(self.registers, POINTS_PER_STEP // len(elements) + 1)
            counters = np.arange(num_draws, num_draws + steps, dtype=np.uint64)[:, None]
            bits = mix64(elements + GOLDEN_GAMMA * counters)
            points = -np.log(((bits >> 24) + 0.5) * 2.0**-40)
            points[0] += last_points
            for step in range(1, steps):
                points[step] += points[step - 1]
            register = (((bits & 0xFFFFFF) * self.registers) >> 24).view(np.int64)
            flat_indices = set_ids * self.registers + register
            np.minimum.at(
                minima.reshape(-1), flat_indices.reshape(-1), points.reshape(-1)
            )
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
            elements = elements[active]
            set_ids = set_ids[active]
            last_points = points[-1, active]
            num_draws += steps
        levels = np.floor(
            1 - np.log(minima / (self.registers * self.rate)) / np.log(self.base)
        )
        return np.clip(levels, 0, 2**16 - 1).astype(np.uint16)

    @staticmethod
    def union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge each pair of sketches into the sketch of their union."""
        return np.maximum(left, right)

    def decode(self, serialized: list[bytes]) -> np.ndarray:
        """Deserialize sketches into rows of registers."""
        return np.frombuffer(b"".join(serialized), np.uint16).reshape(
            -1, self.registers
        )

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> "JointLikelihood":
        """Return the similarity likelihood for sketch pairs of non-empty sets with known sizes."""
        outcomes = [left > right, left < right, left == right]
        counts = [outcome.sum(axis=1)[:, None] for outcome in outcomes]
        left_share = left_sizes / (left_sizes + right_sizes)
        return JointLikelihood(self.base, left_share[:, None], *counts)


@dataclass(frozen=True)
class JointLikelihood:
    """The likelihood of each Jaccard similarity, given the counts of register comparisons."""

    base: float
    left_share: np.ndarray
    greater: np.ndarray
    less: np.ndarray
    equal: np.ndarray

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood similarity within the range its set sizes allow."""
        size_ratio = self.left_share / (1 - self.left_share)
        grid = np.minimum(size_ratio, 1 / size_ratio) * LIKELIHOOD_GRID
        return grid[np.arange(len(grid)), self._log_likelihood(grid).argmax(axis=1)]

    def may_reach(self, threshold: float, risk: float) -> np.ndarray:
        """Run a likelihood-ratio test of whether each pair's similarity may reach `threshold`.

        False only where the estimate is lower, and more likely by a factor above 1 / `risk`.
        """
        estimate = self.estimate()[:, None]
        log_ratio = self._log_likelihood(
            np.maximum(estimate, threshold)
        ) - self._log_likelihood(estimate)
        return log_ratio[:, 0] >= np.log(risk)

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def compute_prob_greater(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = size_fraction - (1 - size_fraction) * similarity
            return np.maximum(
                -np.log1p(-exclusive_fraction * (1 - 1 / self.base))
                / np.log(self.base),
                1e-12,
            )

        p_greater = compute_prob_greater(self.left_share)
        p_less = compute_prob_greater(1 - self.left_share)
        p_equal = np.maximum(1 - p_greater - p_less, 1e-12)
        outcomes = (self.greater, p_greater), (self.less, p_less), (self.equal, p_equal)
        return sum(count * np.log(probability) for count, probability in outcomes)
