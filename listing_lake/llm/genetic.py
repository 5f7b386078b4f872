"""One island of a grouping genetic algorithm for bin packing (Falkenauer, Journal of Heuristics, 1996).

A packing maps each item to a bin id, with ids contiguous from 0. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass
from math import ceil

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 12
_DISSOLVED_BINS = 6
_ORDER_NOISE = 0.1


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given `lengths`, none of which may exceed `capacity`."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population with best-fit decreasing, perturbing the order for all but the first packing."""
        empty_packing = np.full(len(self.lengths), _UNASSIGNED, np.int32)
        return [
            self._best_fit(empty_packing, _ORDER_NOISE if index else 0)
            for index in range(count)
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Breed `num_offspring` packings and return the `population_size` fittest, best first, using elitism."""
        by_fitness = {self.fitness(packing): packing for packing in population}
        for _ in range(num_offspring):
            parent_keys = self._fittest(by_fitness, population_size)
            receiver_key = parent_keys[
                self.random.integers(len(parent_keys), size=2).min()
            ]
            donor_key = parent_keys[self.random.integers(len(parent_keys))]
            child = self.crossover(by_fitness[receiver_key], by_fitness[donor_key])
            by_fitness = {self.fitness(child): child} | {
                fitness: by_fitness[fitness] for fitness in parent_keys
            }
        return [
            by_fitness[fitness]
            for fitness in self._fittest(by_fitness, population_size)
        ]

    def fitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Score a packing. Prefer fewer bins, then uneven loads, since a nearly empty bin is easier to eliminate."""
        loads = self._loads(packing)
        return -len(loads), int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return the tighter of two lower bounds on bin count: by volume (Martello and Toth's L2) and by item count."""
        lengths = np.sort(self.lengths)
        prefix_sums = np.append(0, np.cumsum(lengths, dtype=np.int64))
        # Ignoring items below a threshold, each item that leaves less free space than that threshold needs its own bin.
        thresholds = np.arange(self.capacity // 2 + 1)
        start = np.searchsorted(lengths, thresholds)
        large_start = np.searchsorted(lengths, self.capacity - thresholds, "right")
        volume_bounds = (
            len(lengths)
            - large_start
            + (prefix_sums[large_start] - prefix_sums[start]) / self.capacity
        )
        count_bounds = np.arange(len(lengths), 0, -1) / (
            self.capacity // np.maximum(lengths, 1)
        )
        return ceil(max(volume_bounds.max(), count_bounds.max()))

    def gap(self, population: list[np.ndarray]) -> int:
        """Return the optimality gap: the lowest bin count in `population` minus the lower bound."""
        return (
            min(int(packing.max()) + 1 for packing in population) - self.fewest_bins()
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled `donor` bins, drop overlapping `receiver` bins, and reinsert the freed items by best fit.

        As a mutation, a few of the receiver's lightly loaded bins are dropped and repacked as well.
        """
        is_injected = np.isin(
            donor, self._draw_bins(self._loads(donor), _INJECTED_BINS)
        )
        dropped_bins = self._draw_bins(-self._loads(receiver), _DISSOLVED_BINS)
        child = np.where(
            np.isin(receiver, np.append(receiver[is_injected], dropped_bins)),
            _UNASSIGNED,
            receiver,
        )
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self._best_fit(child, _ORDER_NOISE)

    @staticmethod
    def _fittest(by_fitness: dict, count: int) -> list[tuple[int, int]]:
        return sorted(by_fitness, reverse=True)[:count]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _draw_bins(self, scores: np.ndarray, max_bins: int) -> np.ndarray:
        """Select up to `max_bins` bins by tournament selection, with a tournament size of four."""
        candidates = self.random.integers(
            len(scores), size=(self.random.integers(1, max_bins + 1), 4)
        )
        return candidates[np.arange(len(candidates)), scores[candidates].argmax(axis=1)]

    def _best_fit(self, partial_packing: np.ndarray, noise: float) -> np.ndarray:
        """Put each unassigned item, roughly longest first, into the fullest bin that has enough free space."""
        packing = partial_packing.copy()
        loads = self._loads(partial_packing)
        unassigned = np.flatnonzero(partial_packing == _UNASSIGNED)
        noisy_lengths = self.lengths[unassigned] * self.random.uniform(
            1 - noise, 1 + noise, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-noisy_lengths, kind="stable")]

        bins_by_free_space = defaultdict(list)
        min_length = self.lengths[unassigned].min(initial=self.capacity)
        open_bins = np.flatnonzero((loads > 0) & (loads + min_length <= self.capacity))
        for bin_id, load in zip(open_bins.tolist(), loads[open_bins].tolist()):
            bins_by_free_space[self.capacity - load].append(bin_id)
        free_spaces = sorted(bins_by_free_space)
        next_bin_id = len(loads)
        assignments = []
        for length in self.lengths[unassigned].tolist():
            if (index := bisect_left(free_spaces, length)) < len(free_spaces):
                free_space = free_spaces[index]
                bin_id = bins_by_free_space[free_space].pop()
                if not bins_by_free_space[free_space]:
                    del free_spaces[index]
            else:
                free_space = self.capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            if not bins_by_free_space[free_space - length]:
                insort(free_spaces, free_space - length)
            bins_by_free_space[free_space - length].append(bin_id)
            assignments.append(bin_id)
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]
