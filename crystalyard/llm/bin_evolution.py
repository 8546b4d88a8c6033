"""A single island of a grouping genetic algorithm for bin packing.

See Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (Journal of Heuristics, 1996).
A *genome* maps each item to a bin ID, numbered consecutively from 0. Crossover operates on whole bins.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 6
_ELIMINATED_BINS = 4


@dataclass(frozen=True)
class Island:
    """An island's item sizes, each at most ``capacity``, and its own random number generator."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomly perturbed variants of it.

        Including the unperturbed solution guarantees a result no worse than best-fit decreasing.
        """
        orders = (
            np.argsort(-self.sizes * self.random.normal(1, 0.01 * k, len(self.sizes)))
            for k in range(count)
        )
        return [
            self._best_fit(np.full(len(self.sizes), _UNASSIGNED), order)
            for order in orders
        ]

    def evolve(
        self, genomes: Sequence[np.ndarray], population_size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Run ``n_offspring`` crossovers and return the top ``population_size`` genomes, best first.

        Stops early once a genome is provably optimal.
        """
        ranked = sorted(
            ((self.cost(genome), genome) for genome in genomes), key=_get_cost
        )[:population_size]
        lower_bound = self.fewest_bins()
        for _ in range(n_offspring):
            if _get_cost(ranked[0])[0] == lower_bound:
                break
            recipient, donor = (
                ranked[rank][1]
                for rank in sorted(self.random.integers(len(ranked), size=2))
            )
            child = self.crossover(recipient, donor)
            if (cost := self.cost(child)) not in map(_get_cost, ranked):
                insort(ranked, (cost, child), key=_get_cost)
                del ranked[population_size:]
        return [genome for _, genome in ranked]

    def cost(self, genome: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, since a nearly empty bin is easier to eliminate."""
        loads = self._loads(genome)
        return len(loads), -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return a lower bound on the number of bins.

        For any k, an item that leaves less than k free cannot share a bin with an item of size k or more.
        """
        sizes = np.sort(self.sizes)
        prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
        thresholds = np.arange(self.capacity // 2 + 1)
        start = np.searchsorted(sizes, thresholds)
        end = np.searchsorted(sizes, self.capacity - thresholds, "right")
        bounds = (
            len(sizes)
            - end
            + np.ceil((prefix_sums[end] - prefix_sums[start]) / self.capacity)
        )
        return int(max(bounds.max(), np.count_nonzero(2 * sizes > self.capacity)))

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, drop recipient bins that share their items, and repack displaced items.

        As a mutation, a few more bins are eliminated at random, favouring emptier ones.
        """
        loads = self._loads(donor)
        free_space = self.capacity - self._loads(recipient)
        injected = np.isin(
            donor,
            self.random.choice(
                np.flatnonzero(loads >= np.median(loads)), _INJECTED_BINS
            ),
        )
        eliminated = np.argsort(
            free_space * self.random.exponential(size=len(free_space))
        )[-_ELIMINATED_BINS:]
        child = np.where(
            np.isin(recipient, np.concatenate([recipient[injected], eliminated])),
            _UNASSIGNED,
            recipient,
        )
        child[injected] = len(free_space) + donor[injected]
        self._trade_up(child)
        displaced = np.flatnonzero(child == _UNASSIGNED)
        return self._best_fit(child, displaced[np.argsort(-self.sizes[displaced])])

    def _trade_up(self, genome: np.ndarray) -> None:
        """Swap each unassigned item with a smaller packed one, choosing the largest load gain that fits.

        Smaller items are easier to repack.
        """
        free_space = np.append(self.capacity - self._loads(genome), 0)
        for item in np.flatnonzero(genome == _UNASSIGNED):
            gains = self.sizes[item] - self.sizes
            gains[gains > free_space[genome]] = 0
            if gains[evicted := gains.argmax()] > 0:
                free_space[genome[evicted]] -= gains[evicted]
                genome[item], genome[evicted] = genome[evicted], _UNASSIGNED

    def _best_fit(self, genome: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item, in order, to the fullest bin that fits it, opening a new bin if none does."""
        free_space = (self.capacity - self._loads(genome)).tolist()
        n_bins = len(free_space)
        open_bins = sorted(
            (free, bin_id) for bin_id, free in enumerate(free_space) if free
        )
        for item, size in zip(items.tolist(), self.sizes[items].tolist()):
            pos = bisect_left(open_bins, (size, 0))
            free, bin_id = (
                open_bins.pop(pos) if pos < len(open_bins) else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            genome[item] = bin_id
            if free > size:
                insort(open_bins, (free - size, bin_id))
        return (np.cumsum(np.bincount(genome) > 0) - 1)[genome]

    def _loads(self, genome: np.ndarray) -> np.ndarray:
        return np.bincount(genome - _UNASSIGNED, self.sizes)[1:].astype(np.int64)


def _get_cost(entry: tuple[tuple[int, int], np.ndarray]) -> tuple[int, int]:
    return entry[0]
