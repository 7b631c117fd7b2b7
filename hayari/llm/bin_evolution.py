"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array of each item's bin index, with bins numbered consecutively from 0. The genes
are whole bins: crossover and mutation inherit or eliminate them as a unit.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
MAX_INJECTED_BINS = 24
MAX_DISSOLVED_BINS = 12


@dataclass(frozen=True)
class BinPacking:
    """The problem of packing items of positive `lengths` into the fewest bins of `capacity`."""

    lengths: np.ndarray
    capacity: int

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item length) of each bin."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def fitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Score by fewest bins, then by uneven loads, as near-empty bins are easier to remove."""
        loads = self.fills(packing)
        return -len(loads), int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
        lengths = np.sort(self.lengths)
        prefix_sums = np.concatenate([[0], np.cumsum(lengths)])
        num_small = np.searchsorted(lengths, self.capacity // 2, "right")
        thresholds = np.unique([0, *lengths[:num_small]])
        # Items longer than capacity - threshold cannot share a bin with items >= threshold.
        starts = np.searchsorted(lengths, thresholds)
        ends = np.searchsorted(lengths, self.capacity - thresholds, "right")
        volume_bounds = -((prefix_sums[starts] - prefix_sums[ends]) // self.capacity)
        return int(
            (len(lengths) - ends + np.maximum(ends - num_small, volume_bounds)).max()
        )

    def best_fit(
        self, packing: np.ndarray, rng: np.random.Generator, noise: float
    ) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing, with `noise` perturbing the item order."""
        unplaced = np.flatnonzero(packing == UNPLACED)
        noisy_lengths = self.lengths[unplaced] * (1 + noise * rng.random(len(unplaced)))
        unplaced = unplaced[np.argsort(-noisy_lengths, kind="stable")]
        loads = self.fills(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        # Each sort key holds a bin's free capacity in the high bits and its index in the low 32.
        bin_keys = np.sort(
            (self.capacity - loads[open_bins]) << 32 | open_bins
        ).tolist()
        num_bins, assignments = len(loads), []
        for item_key in (self.lengths[unplaced].astype(np.int64) << 32).tolist():
            index = bisect_left(bin_keys, item_key)
            if index < len(bin_keys):
                bin_key = bin_keys.pop(index)
            else:
                bin_key = self.capacity << 32 | num_bins
                num_bins = num_bins + 1
            assignments.append(bin_key & 0xFFFFFFFF)
            if (bin_key - item_key) >> 32:
                insort(bin_keys, bin_key - item_key)
        packing = packing.copy()
        packing[unplaced] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def founder(self, rng: np.random.Generator, noise: float) -> np.ndarray:
        """Build an initial packing. Without noise this is plain best-fit decreasing."""
        return self.best_fit(np.full(len(self.lengths), UNPLACED, np.int32), rng, noise)

    def cross(
        self, donor: np.ndarray, recipient: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Inject some well-filled `donor` bins into `recipient` and repack its conflicting bins."""
        loads = self.fills(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.isin(
            donor, rng.choice(well_filled, rng.integers(MAX_INJECTED_BINS) + 1)
        )
        child = np.where(
            np.isin(recipient, recipient[is_injected]), UNPLACED, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return self.best_fit(child, rng, noise=0)

    def mutate(self, packing: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Eliminate a few random bins, favouring emptier ones, and reinsert their items."""
        weights = self.capacity - self.fills(packing) + 1
        sampled_bins = rng.choice(
            len(weights),
            rng.integers(MAX_DISSOLVED_BINS) + 2,
            p=weights / weights.sum(),
        )
        return self.best_fit(
            np.where(np.isin(packing, sampled_bins), UNPLACED, packing), rng, noise=1
        )

    def evolve(
        self,
        population: list[np.ndarray],
        size: int,
        generations: int,
        rng: np.random.Generator,
    ) -> list[np.ndarray]:
        """Return the `size` fittest packings, best first, after breeding one child per generation.

        Stops early once the best packing reaches the lower bound on the number of bins.
        """
        lower_bound = self.fewest_bins()
        by_fitness = {self.fitness(packing): packing for packing in population}
        for _ in range(generations):
            top_scores = sorted(by_fitness, reverse=True)[:size]
            if -top_scores[0][0] == lower_bound:
                break
            by_fitness = {fitness: by_fitness[fitness] for fitness in top_scores}
            tournament_winners = rng.integers(len(top_scores), size=(2, 2)).min(axis=1)
            donor, recipient = (
                by_fitness[top_scores[rank]] for rank in tournament_winners
            )
            child = self.cross(donor, recipient, rng)
            for packing in (child, self.mutate(child, rng)):
                by_fitness[self.fitness(packing)] = packing
        return [
            by_fitness[fitness] for fitness in sorted(by_fitness, reverse=True)[:size]
        ]
