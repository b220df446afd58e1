"""A grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A packing is an array of each item's bin index, with bins numbered contiguously from 0. The genes
are whole bins: a child inherits well-filled bins rather than individual item assignments.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_BIN_BITS = 32
_INJECTED_BINS = 3
_ELIMINATED_BINS = 2
_MUTATION_RATE = 0.5


@dataclass(frozen=True)
class BinPacker:
    """A bin packing solver. ``sizes`` must be in descending order, with none exceeding ``capacity``."""

    sizes: np.ndarray
    capacity: int

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item size in each bin."""
        return np.bincount(packing, self.sizes).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that favors fewer bins, then uneven loads, which make a bin easier to empty."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def least_bins(self) -> int:
        """Return the Martello-Toth L2 lower bound on the number of bins."""
        capacity = self.capacity
        counts = np.bincount(self.sizes, minlength=self.capacity + 2)
        suffix_counts = np.cumsum(counts[::-1])[::-1]
        suffix_volumes = np.cumsum((counts * np.arange(len(counts)))[::-1])[::-1]
        min_small = np.arange(capacity // 2 + 1)
        min_large = capacity - min_small + 1
        bounds = (
            suffix_counts[min_large]
            - (suffix_volumes[min_large] - suffix_volumes[min_small]) // capacity
        )
        return int(max(bounds.max(), suffix_counts[capacity // 2 + 1]))

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Remove ``items`` and reinsert each, in order, into the fullest bin that fits it or a new bin."""
        retained_sizes = self.sizes.copy()
        retained_sizes[items] = 0
        free_space = self.capacity - np.bincount(packing, retained_sizes).astype(
            np.int64
        )
        min_size = int(self.sizes[items].min(initial=self.capacity))
        n_bins = len(free_space)
        open_bins = np.flatnonzero(free_space >= min_size)
        bin_keys = np.sort(free_space[open_bins] << _BIN_BITS | open_bins).tolist()
        assigned_keys = []
        for size in self.sizes[items].tolist():
            index = bisect_left(bin_keys, size << _BIN_BITS)
            if index == len(bin_keys):
                bin_keys.append(self.capacity << _BIN_BITS | n_bins)
                n_bins += 1
            assigned_keys.append(bin_keys.pop(index) - (size << _BIN_BITS))
            if assigned_keys[-1] >> _BIN_BITS >= min_size:
                insort(bin_keys, assigned_keys[-1])
        repacked = packing.copy()
        repacked[items] = np.array(assigned_keys, np.int64) % (1 << _BIN_BITS)
        return (np.cumsum(np.bincount(repacked) > 0) - 1)[repacked]

    def founder(self, rng: np.random.Generator, blur: float) -> np.ndarray:
        """Build an initial packing by best-fit decreasing, jittering sizes by up to ``blur * capacity``."""
        jittered = self.sizes + rng.random(len(self.sizes)) * blur * self.capacity
        return self.best_fit(
            np.zeros(len(self.sizes), np.int64), np.argsort(-jittered, stable=True)
        )

    def cross(
        self, receiver: np.ndarray, donor: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Cross over by injecting a few well-filled donor bins where the receiver wastes the most space.

        Receiver bins that contain injected items are removed, along with a few underfilled bins as a
        mutation, and the displaced items are reinserted by best fit. To escape local optima, some children
        are perturbed further: they also lose random, possibly full bins and reinsert items in random order.
        """
        loads = self.loads(receiver)
        donor_loads = self.loads(donor)
        gain = np.bincount(donor, donor_loads[donor] - loads[receiver]).clip(0)
        gain *= donor_loads >= donor_loads.mean()
        injected = _weighted_sample_mask(gain, _INJECTED_BINS, rng)[donor]
        removed = _weighted_sample_mask(self.capacity - loads, _ELIMINATED_BINS, rng)
        removed[receiver[injected]] = True
        should_perturb = rng.random() < _MUTATION_RATE
        if should_perturb:
            removed[rng.integers(len(loads), size=_ELIMINATED_BINS)] = True
        child = np.where(injected, len(loads) + donor, receiver)
        displaced = np.flatnonzero(removed[receiver] & ~injected)
        return self.best_fit(
            child, rng.permutation(displaced) if should_perturb else displaced
        )

    def evolve(
        self,
        population: list[np.ndarray],
        max_iterations: int,
        rng: np.random.Generator,
    ) -> list[np.ndarray]:
        """Evolve the population and return it best first. Each child replaces its receiver unless worse."""
        population, costs, min_bins = (
            list(population),
            [self.cost(p) for p in population],
            self.least_bins(),
        )
        for _ in range(max_iterations):
            if min(costs)[0] == min_bins:
                break
            *candidates, donor = rng.integers(len(population), size=3)
            receiver = min(candidates, key=costs.__getitem__)
            child = self.cross(population[receiver], population[donor], rng)
            if (cost := self.cost(child)) <= costs[receiver]:
                population[receiver], costs[receiver] = child, cost
        return [population[i] for i in sorted(range(len(costs)), key=costs.__getitem__)]


def _weighted_sample_mask(
    weights: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask of up to ``n_samples`` indices, sampled with replacement in proportion to ``weights``."""
    cum_weights = np.cumsum(weights)
    mask = np.zeros(len(weights) + 1, bool)
    mask[
        np.searchsorted(cum_weights, rng.random(n_samples) * cum_weights[-1], "right")
    ] = True
    return mask[:-1]
