"""Grouping genetic algorithm (Falkenauer, 1996) run by each island of the bin packer.

A *packing* maps each item to a bin, with bins numbered consecutively from 0. The bins are the
genes: crossover and mutation keep or remove whole bins instead of editing a single assignment.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

Packing = np.ndarray

_MAX_CROSSOVER_BINS = 24
_MAX_MUTATION_BINS = 12


class Island:
    """A population of packings of the same items into bins of size ``capacity``."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self._random = np.random.default_rng(seed)
        num_large_items = np.count_nonzero(2 * self.sizes > capacity)
        self._fewest_bins = max(-(-int(self.sizes.sum()) // capacity), num_large_items)

    def founders(self, count: int) -> list[Packing]:
        """Build the initial population from best-fit decreasing and increasingly noisy variants."""
        unassigned = np.full(len(self.sizes), -1)
        population = [self._best_fit(unassigned, disorder=0)]
        while len(population) < count and not self.is_optimal(population[0]):
            population.append(
                self._best_fit(unassigned, disorder=0.01 * len(population))
            )
        return population

    def evolve(
        self, population: Sequence[Packing], size: int, max_iter: int
    ) -> list[Packing]:
        """Run up to ``max_iter`` iterations and return the ``size`` fittest, best first."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population), key=_cost_key
        )
        for _ in range(max_iter):
            if self.is_optimal(ranked[0][1]):
                break
            recipient, donor = self._random.integers(len(ranked), size=(2, 2)).min(
                axis=1
            )
            child = self.crossover(ranked[recipient][1], ranked[donor][1])
            for packing in (
                child,
                self.mutate(child),
                self.mutate(ranked[recipient][1]),
            ):
                cost = self.cost(packing)
                if all(cost != existing_cost for existing_cost, _ in ranked):
                    insort(ranked, (cost, packing), key=_cost_key)
            del ranked[size:]
        return [packing for _, packing in ranked[:size]]

    def is_optimal(self, packing: Packing) -> bool:
        """Return whether the packing meets a lower bound on the number of bins."""
        return packing.max() < self._fewest_bins

    def cost(self, packing: Packing) -> tuple[int, int]:
        """Return a cost favoring fewer bins, then fuller ones, as the rest are easier to empty."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, recipient: Packing, donor: Packing) -> Packing:
        """Inject whole, well-filled bins from the donor into a copy of the recipient.

        Recipient bins that contain an injected item are removed to avoid duplicating it. Their
        remaining items are reinserted using best fit.
        """
        loads = self._loads(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        injected = np.isin(
            donor, self._some_of(well_filled, _MAX_CROSSOVER_BINS), kind="table"
        )
        child = np.where(
            np.isin(recipient, recipient[injected], kind="table"), -1, recipient
        )
        child[injected] = recipient.max() + 1 + donor[injected]
        return self._best_fit(child, disorder=0)

    def mutate(self, packing: Packing) -> Packing:
        """Remove a few of the emptiest bins and a few random ones, then repack using best fit."""
        by_load = np.argsort(self._loads(packing), kind="stable")
        emptiest = self._some_of(by_load[: 2 * _MAX_MUTATION_BINS], _MAX_MUTATION_BINS)
        removed_bins = np.concatenate(
            [emptiest, self._some_of(by_load, _MAX_MUTATION_BINS)]
        )
        partial = np.where(np.isin(packing, removed_bins, kind="table"), -1, packing)
        return self._best_fit(self._trade_up(partial), disorder=0.1)

    def _trade_up(self, packing: Packing) -> Packing:
        """Swap each unassigned item with a smaller packed item where the bin has room for it."""
        slack = np.append(self.capacity - self._loads(packing), 0)
        for item in np.flatnonzero(packing < 0):
            gain = self.sizes[item] - self.sizes
            candidate = np.argmax(gain * (gain <= slack[packing]))
            if 0 < gain[candidate] <= slack[packing[candidate]]:
                slack[packing[candidate]] -= gain[candidate]
                packing[item], packing[candidate] = packing[candidate], -1
        return packing

    def _best_fit(self, partial: Packing, disorder: float) -> Packing:
        """Place each unassigned item (bin -1) in the tightest bin that fits, large items first."""
        packing = partial.copy()
        items = np.flatnonzero(partial < 0)
        weights = self.sizes[items] * (
            1 + disorder * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-weights, kind="stable")]
        loads = self._loads(partial)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_slack = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        assignments, next_bin = [], len(loads)
        for size in self.sizes[items].tolist():
            best_index = bisect_left(bins_by_slack, (size, 0))
            if best_index < len(bins_by_slack):
                slack, target_bin = bins_by_slack.pop(best_index)
            else:
                slack = self.capacity
                target_bin = next_bin
                next_bin = next_bin + 1
            if slack > size:
                insort(bins_by_slack, (slack - size, target_bin))
            assignments.append(target_bin)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _loads(self, packing: Packing) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def _some_of(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        return self._random.choice(bins, self._random.integers(1, max_count + 1))


def _cost_key(member: tuple[tuple[int, int], Packing]) -> tuple[int, int]:
    return member[0]
