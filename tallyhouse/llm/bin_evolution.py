"""A single island of an island-model grouping genetic algorithm for bin packing.

The genes are whole bins, as in Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996).
Crossover copies well-filled bins from one parent, drops the other parent's bins that would duplicate
their items, and reinserts the unassigned items using best fit. A packing is an array that maps each item
to its bin index, with bins numbered from emptiest to fullest.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_INJECTED_BINS, _DISSOLVED_BINS = 4, 3
_ORDER_NOISE = 0.3


class Individual(NamedTuple):
    """A candidate solution. Lower `cost` is better: fewer bins first, then free space concentrated in fewer bins."""

    cost: tuple[int, float]
    packing: np.ndarray


class Island:
    """A population of packings of the same items, initialised from `packings` if given or else from scratch."""

    def __init__(
        self,
        lengths: np.ndarray,
        capacity: int,
        size: int,
        rng: np.random.Generator,
        packings: Iterable = (),
    ):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.size = size
        self.chance = rng
        self.fewest_bins = fewest_bins(self.lengths, capacity)
        self.population: list[Individual] = []
        for packing in packings:
            self._admit(np.asarray(packing))
        if not self.population:
            self._found()

    @property
    def elite(self) -> Individual:
        return self.population[0]

    def evolve(self, num_offspring: int) -> None:
        """Generate up to `num_offspring` offspring, stopping early if the elite reaches the lower bound on bins."""
        for _ in range(num_offspring):
            if self.elite.cost[0] == self.fewest_bins:
                return
            receiver = self.population[
                self.chance.integers(len(self.population), size=3).min()
            ]
            donor = self.population[self.chance.integers(len(self.population))]
            self._admit(
                self.repair(self.mutate(self.cross(receiver.packing, donor.packing)))
            )

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject whole donor bins into the receiver. Items displaced from overlapping receiver bins get bin -1."""
        donor_loads = self._fills(donor)
        # Prefer full donor bins whose items are in underfilled bins in the receiver.
        mean_receiver_loads = np.bincount(
            donor, self._fills(receiver)[receiver]
        ) / np.bincount(donor)
        candidate_bins = np.flatnonzero(
            donor_loads >= donor_loads[len(donor_loads) // 2]
        )
        gain = np.maximum(donor_loads - mean_receiver_loads, 1)[
            candidate_bins
        ] * self.chance.random(len(candidate_bins))
        selected_bins = candidate_bins[
            np.argsort(-gain)[: self.chance.integers(_INJECTED_BINS) + 1]
        ]

        is_injected = np.isin(donor, selected_bins)
        child = np.where(np.isin(receiver, receiver[is_injected]), -1, receiver)
        child[is_injected] = (
            receiver.max()
            + 1
            + np.searchsorted(np.sort(selected_bins), donor[is_injected])
        )
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few random bins, favouring emptier bins."""
        loads = self._fills(packing)
        removal_scores = (
            np.where(loads > 0, self.capacity + 1 - loads, 0)
            * self.chance.random(len(loads)) ** 4
        )
        return np.where(
            np.isin(packing, np.argsort(-removal_scores)[:_DISSOLVED_BINS]), -1, packing
        )

    def repair(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items with shorter assigned ones, then reinsert the rest using best-fit decreasing."""
        self._trade(packing)
        unassigned = np.flatnonzero(packing < 0)
        return self._best_fit(
            packing, unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]
        )

    def _found(self) -> None:
        """Seed the population with best-fit decreasing, so no result is worse, and with noisy variants of its order."""
        for noise in np.linspace(0, _ORDER_NOISE, self.size):
            order = np.argsort(
                -self.lengths * self.chance.lognormal(0, noise, len(self.lengths)),
                kind="stable",
            )
            self._admit(self._best_fit(np.full(len(order), -1), order))

    def _trade(self, packing: np.ndarray) -> None:
        """Swap each unassigned item with a shorter assigned one, choosing the swap that leaves the least free space."""
        free_space = self.capacity - self._fills(packing)
        assigned = np.flatnonzero(packing >= 0)
        swappable = assigned[free_space[packing[assigned]] > 0]
        bins = packing[swappable]
        lengths = self.lengths[swappable]
        for item in self.chance.permutation(np.flatnonzero(packing < 0)):
            load_delta = self.lengths[item] - lengths
            feasible = np.flatnonzero(
                (load_delta > 0) & (load_delta <= free_space[bins])
            )
            if len(feasible):
                best = feasible[
                    np.argmin(free_space[bins[feasible]] - load_delta[feasible])
                ]
                free_space[bins[best]] -= load_delta[best]
                packing[item], packing[swappable[best]] = bins[best], -1
                swappable[best], lengths[best] = item, self.lengths[item]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of `items`, in order, to the fullest bin it fits in, opening a new bin if needed."""
        free_space = self.capacity - self._fills(packing)
        open_bins = np.flatnonzero(free_space)
        num_bins = len(free_space)
        assignments = []
        # Each entry packs a bin's free space into the high bits and its index into the low 32 bits.
        entries = np.sort(free_space[open_bins] << 32 | open_bins).tolist()
        for required_space in (self.lengths[items] << 32).tolist():
            if (index := bisect_left(entries, required_space)) < len(entries):
                entry = entries.pop(index) - required_space
            else:
                entry = (self.capacity << 32 | num_bins) - required_space
                num_bins = num_bins + 1
            assignments.append(entry & 0xFFFFFFFF)
            if entry >> 32:
                insort(entries, entry)
        packing[items] = assignments
        return packing

    def _admit(self, packing: np.ndarray) -> None:
        """Add a packing to the population, replacing any individual of equal cost to preserve diversity."""
        loads = self._fills(packing)
        used_bins = np.argsort(loads, kind="stable")[np.count_nonzero(loads == 0) :]
        new_bin_ids = np.empty(len(loads), np.int32)
        new_bin_ids[used_bins] = np.arange(len(used_bins))
        candidate = Individual(
            (len(used_bins), -float(np.square(loads[used_bins] / self.capacity).sum())),
            new_bin_ids[packing],
        )
        others = [
            individual
            for individual in self.population
            if individual.cost != candidate.cost
        ]
        self.population = sorted(
            [candidate, *others], key=lambda individual: individual.cost
        )[: self.size]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Return Martello and Toth's lower bound on the number of bins.

    For each threshold k, an item longer than capacity - k cannot share a bin with an item of length k or more.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = np.concatenate([[0], np.cumsum(sorted_lengths)])
    thresholds = np.unique(np.append(sorted_lengths[2 * sorted_lengths <= capacity], 0))
    medium_start = np.searchsorted(sorted_lengths, thresholds)
    large_start = np.searchsorted(sorted_lengths, capacity - thresholds, "right")
    volume_bounds = (
        len(sorted_lengths)
        - large_start
        - (prefix_sums[medium_start] - prefix_sums[large_start]) // capacity
    )
    return int(
        max(volume_bounds.max(), np.count_nonzero(2 * sorted_lengths > capacity))
    )
