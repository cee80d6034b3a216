"""A grouping genetic algorithm for bin packing, run on each island between migrations.

A *packing* is an array that maps each item to a bin, numbered consecutively from 0. The genes are
whole bins, so a child inherits groups of items that are known to fit well together.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_INJECTED_BINS = 8
_ELIMINATED_BINS = 12
_ORDER_NOISE = 0.02


class Island:
    """A small population of packings of the same items."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]) -> None:
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        self._fewest_bins = bin_count_lower_bound(self._sizes, capacity)

    def evolve(
        self, packings: Sequence[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Generate ``children`` offspring and return the ``size`` fittest packings, best first.

        Missing members are initialised with best fit. The search stops early once a packing
        reaches the lower bound on the bin count.
        """
        population = sorted(
            ((self.cost(packing), packing) for packing in packings), key=_get_cost
        )
        for _ in range(max(size - len(population), 0) + children):
            if population and int(population[0][0]) <= self._fewest_bins:
                break
            if len(population) < size:
                child = self._found(_ORDER_NOISE * len(population))
            else:
                receiver, donor = (
                    population[self._tournament(size)][1] for _ in range(2)
                )
                child = self.mutate(self.cross(receiver, donor))
            insort(population, (self.cost(child), child), key=_get_cost)
            del population[size:]
        return [packing for _, packing in population[:size]]

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count plus a fraction that favours concentrating free space in few bins."""
        fill_ratios = self._loads(packing) / self._capacity
        return len(fill_ratios) + 0.5 * (1 - float(np.mean(fill_ratios**2)))

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, drop overlapping bins and repack displaced items.

        A donor bin counts as well filled if its items are in emptier bins in the receiver.
        """
        gain = np.bincount(
            donor, self._loads(donor)[donor] - self._loads(receiver)[receiver]
        )
        injected = np.isin(donor, self._some(np.flatnonzero(gain > 0), _INJECTED_BINS))
        displaced = np.isin(receiver, receiver[injected]) & ~injected
        child = np.where(injected, receiver.max() + 1 + donor, receiver)
        return self._best_fit(child, np.flatnonzero(displaced))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Eliminate some of the emptiest bins, swap their items for smaller ones, and repack."""
        packing, loads = packing.copy(), self._loads(packing)
        eliminated_bins = self._some(
            np.argsort(loads)[: 4 * _ELIMINATED_BINS], _ELIMINATED_BINS
        )
        is_unassigned = np.isin(packing, eliminated_bins)
        for item in np.flatnonzero(is_unassigned):
            self._trade_down(item, packing, loads, is_unassigned)
        return self._best_fit(packing, np.flatnonzero(is_unassigned))

    def _trade_down(
        self,
        item: int,
        packing: np.ndarray,
        loads: np.ndarray,
        is_unassigned: np.ndarray,
    ) -> None:
        """Swap an unassigned item with a smaller assigned one; repeat while a bin's load grows."""
        while True:
            gain = self._sizes[item] - self._sizes
            gain[is_unassigned | (loads[packing] + gain > self._capacity)] = 0
            other = gain.argmax()
            if gain[other] <= 0:
                return
            loads[packing[other]] += gain[other]
            packing[item], is_unassigned[item], is_unassigned[other] = (
                packing[other],
                False,
                True,
            )
            item = other

    def _found(self, noise: float) -> np.ndarray:
        return self._best_fit(
            np.zeros_like(self._sizes), np.arange(len(self._sizes)), noise
        )

    def _best_fit(
        self, packing: np.ndarray, unassigned: np.ndarray, noise: float = 0.0
    ) -> np.ndarray:
        """Put each ``unassigned`` item, roughly largest first, into the fullest bin it fits in."""
        assignments = np.delete(packing, unassigned)
        loads = np.bincount(assignments, np.delete(self._sizes, unassigned)).astype(
            np.int64
        )
        open_bins = np.flatnonzero(
            (np.bincount(assignments) > 0) & (loads < self._capacity)
        )
        bins_by_space = sorted(
            zip((self._capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        jitter = 1 + noise * self._random.standard_normal(len(unassigned))
        unassigned = unassigned[
            np.argsort(-self._sizes[unassigned] * jitter, kind="stable")
        ]

        target_bins, new_bin = [], len(loads)
        for size in self._sizes[unassigned].tolist():
            best_index = bisect_left(bins_by_space, (size, 0))
            if best_index < len(bins_by_space):
                free_space, target = bins_by_space.pop(best_index)
            else:
                free_space = self._capacity
                target = new_bin
                new_bin = new_bin + 1
            insort(bins_by_space, (free_space - size, target))
            target_bins.append(target)
        packing = packing.copy()
        packing[unassigned] = target_bins
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._sizes).astype(np.int64)

    def _tournament(self, size: int) -> int:
        return self._random.integers(size, size=2).min()

    def _some(self, values: np.ndarray, max_count: int) -> np.ndarray:
        return self._random.permutation(values)[
            : self._random.integers(1, max_count + 1)
        ]


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed.

    For any threshold up to half the capacity, an item that leaves less free space than the
    threshold cannot share a bin with items of at least that size, so it counts as a whole bin.
    """
    sorted_sizes = np.sort(sizes)
    prefix_sums = np.concatenate([[0], np.cumsum(sorted_sizes)])
    thresholds = np.unique(np.append(sorted_sizes[2 * sorted_sizes <= capacity], 0))
    starts = np.searchsorted(sorted_sizes, thresholds)
    ends = np.searchsorted(sorted_sizes, capacity - thresholds, "right")
    bounds = (
        len(sorted_sizes) - ends - (prefix_sums[starts] - prefix_sums[ends]) // capacity
    )
    return int(max(bounds.max(), np.count_nonzero(2 * sorted_sizes > capacity)))


def _get_cost(member: tuple[float, np.ndarray]) -> float:
    return member[0]
