"""One island of a grouping genetic algorithm for bin packing (after Falkenauer, 1996).

A packing is an array that maps each item to its bin. Its genes are whole bins: crossover injects
well-filled bins from one parent into the other, removes the bins that now contain duplicates, and
reinserts the displaced items by best fit.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNASSIGNED = -1
# Crossover and mutation change only a few bins, since well-filled ones are hard to rebuild.
_MAX_INJECTED_BINS = 8
_MAX_REMOVED_BINS = 4


class Island:
    """Evolves a population of packings for one list of item lengths."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]) -> None:
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        # Lower bound: the total length must fit, and items over half a bin cannot share one.
        self._fewest_bins = max(
            -(-self._lengths.sum() // capacity), (2 * self._lengths > capacity).sum()
        )

    def found(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, with increasing sort-order noise."""
        empty_packing = np.full(len(self._lengths), _UNASSIGNED)
        return [
            self._best_fit(empty_packing, blur)
            for blur in np.linspace(0, 0.2, population_size)
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the top ``population_size``, best first."""
        population = sorted(map(self._rated, packings), key=lambda entry: entry[0])[
            :population_size
        ]
        for _ in range(generations):
            if population[0][0][0] <= self._fewest_bins:
                break
            parent_indices = self._random.integers(len(population), size=(2, 2)).min(
                axis=1
            )
            child = self._rated(
                self.mutate(self.cross(*(population[i][1] for i in parent_indices)))
            )
            if all(child[0] != cost for cost, _ in population):
                insort(population, child, key=lambda entry: entry[0])
                del population[population_size:]
        return [packing for _, packing in population]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting random bins from the donor's fuller half into the receiver."""
        loads = self._fills(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.isin(
            donor, self._random.choice(well_filled, self._up_to(_MAX_INJECTED_BINS))
        )
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self._best_fit(self._exchange(child))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack the emptiest bin and a few others, sampled in proportion to unused capacity."""
        waste = self._capacity - self._fills(packing) + 0.1
        sampled_bins = self._random.choice(
            len(waste), self._up_to(_MAX_REMOVED_BINS), p=waste / waste.sum()
        )
        is_removed = np.isin(packing, [*sampled_bins, waste.argmax()])
        return self._best_fit(
            self._exchange(np.where(is_removed, _UNASSIGNED, packing)), blur=0.1
        )

    def _exchange(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unassigned item with the shorter one that gives the tightest fit, if any."""
        lengths = self._lengths
        assigned = np.flatnonzero(packing != _UNASSIGNED)
        slack = self._capacity - self._fills(packing)
        assigned = assigned[slack[packing[assigned]] > 0]
        bins = packing[assigned]
        for item in self._longest_loose_first(packing):
            new_slack = slack[bins] + lengths[assigned] - lengths[item]
            candidates = np.flatnonzero(
                (new_slack >= 0) & (lengths[assigned] < lengths[item])
            )
            if len(candidates):
                best = candidates[new_slack[candidates].argmin()]
                packing[item], packing[assigned[best]] = bins[best], _UNASSIGNED
                assigned[best], slack[bins[best]] = item, new_slack[best]
        return packing

    def _best_fit(self, partial: np.ndarray, blur: float = 0.0) -> np.ndarray:
        """Put each unassigned item in the tightest bin that fits, then renumber the bins from 0."""
        packing = partial.copy()
        loads = self._fills(partial)
        unfilled = np.flatnonzero(loads < self._capacity)
        open_bins = sorted(
            zip((self._capacity - loads[unfilled]).tolist(), unfilled.tolist())
        )
        unassigned = self._longest_loose_first(partial, blur)
        assignments = []
        num_bins = len(loads)
        for length in self._lengths[unassigned].tolist():
            index = bisect_left(open_bins, (length, 0))
            if index < len(open_bins):
                slack, bin_id = open_bins.pop(index)
            else:
                slack = self._capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            assignments.append(bin_id)
            if slack > length:
                insort(open_bins, (slack - length, bin_id))
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _longest_loose_first(
        self, packing: np.ndarray, blur: float = 0.0
    ) -> np.ndarray:
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        noisy_lengths = self._lengths[unassigned] * self._random.uniform(
            1 - blur, 1 + blur, len(unassigned)
        )
        return unassigned[np.argsort(-noisy_lengths, kind="stable")]

    def _rated(self, packing: np.ndarray) -> tuple[tuple[int, int], np.ndarray]:
        """Return ``(cost, packing)``, preferring fewer bins and then uneven loads.

        Uneven loads are better because a nearly empty bin is easier to eliminate.
        """
        loads = self._fills(packing)
        return (len(loads), -int(loads @ loads)), packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _up_to(self, maximum: int) -> int:
        return self._random.integers(1, maximum + 1)
