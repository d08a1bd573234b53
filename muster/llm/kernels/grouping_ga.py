"""A grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A *packing* maps each item to a bin id, with ids contiguous from 0. Genes are whole bins, because
offspring benefit from inheriting well-filled bins rather than individual item assignments.
"""

from bisect import bisect_left, bisect_right, insort

import numpy as np

_N_EMPTIEST_BINS_REMOVED = 24
_N_RANDOM_BINS_REMOVED = 24
_N_PAIRS_TRIED = 40


class Island:
    """Evolves a population of packings for one list of items, using its own random generator."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: list[int]) -> None:
        self.sizes, self.capacity = sizes, capacity
        self.random = np.random.default_rng(seed)
        self.lower_bound = bin_count_lower_bound(sizes, capacity)

    def fitness(self, packing: np.ndarray) -> tuple[int, float]:
        """Score a packing, preferring fewer bins and then more uneven loads.

        Uneven loads are preferred because a nearly empty bin is the easiest to eliminate.
        """
        loads = self._fills(packing)
        return -len(loads), float(loads @ loads)

    def founders(self, n_packings: int) -> list[np.ndarray]:
        """Build the initial population: one best-fit decreasing packing, the rest bin by bin."""
        unassigned = np.full(len(self.sizes), -1, np.int32)
        greedy_packings = (self._complete(unassigned) for _ in range(n_packings - 1))
        return [self._best_fit(unassigned), *greedy_packings]

    def evolve(self, population: list[np.ndarray], n_children: int) -> list[np.ndarray]:
        """Replace the worst packings with fitter children and return the population, best first.

        Stops early if a packing reaches the lower bound on the bin count.
        """
        ranked = sorted(
            ((self.fitness(p), p) for p in population), key=lambda pair: pair[0]
        )
        for _ in range(n_children):
            if -ranked[-1][0][0] <= self.lower_bound:
                break
            receiver = ranked[self.random.integers(len(ranked), size=2).max()][1]
            donor = ranked[self.random.integers(len(ranked))][1]
            child = max(self.crossover(receiver, donor), receiver, key=self.fitness)
            child = max(self.mutate(child), child, key=self.fitness)
            fitness = self.fitness(child)
            if fitness > ranked[0][0] and all(fitness != other for other, _ in ranked):
                del ranked[0]
                insort(ranked, (fitness, child), key=lambda pair: pair[0])
        return [packing for _, packing in reversed(ranked)]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting a few whole, well-filled donor bins into the receiver.

        A donor bin is a candidate if one of its items is in a less full bin in the receiver.
        Receiver bins that would duplicate an injected item are removed, and their remaining items
        are reinserted by best fit.
        """
        donor_loads = self._fills(donor)
        gains = donor_loads[donor] - self._fills(receiver)[receiver]
        is_well_filled = donor_loads >= np.median(donor_loads)
        candidates = np.unique(donor[(gains > 0) & is_well_filled[donor]])
        injected = np.isin(
            donor, self.random.permutation(candidates)[: self.random.integers(1, 4)]
        )
        child = np.where(np.isin(receiver, receiver[injected]), -1, receiver)
        return self._best_fit(np.where(injected, donor + receiver.max() + 1, child))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack the items from some of the emptiest bins and some randomly sampled bins."""
        loads = self._fills(packing)
        weighted_slack = (self.capacity - loads) * self.random.random(len(loads)) ** 2
        emptiest = np.argsort(weighted_slack)[-_N_EMPTIEST_BINS_REMOVED:]
        sampled = self.random.choice(packing, _N_RANDOM_BINS_REMOVED)
        return self._complete(
            np.where(np.isin(packing, np.append(emptiest, sampled)), -1, packing)
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:]

    def _unplaced(self, packing: np.ndarray) -> list[int]:
        items = np.flatnonzero(packing < 0)
        return items[np.argsort(self.sizes[items], kind="stable")].tolist()

    def _best_fit(self, partial: np.ndarray) -> np.ndarray:
        """Pack the unassigned items using best-fit decreasing."""
        packing = partial.copy()
        loads = self._fills(partial).astype(np.int64)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        by_slack = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        items = self._unplaced(partial)[::-1]
        n_bins = len(loads)
        assignments = []
        for size in self.sizes[items].tolist():
            idx = bisect_left(by_slack, (size,))
            slack, bin_id = (
                by_slack.pop(idx) if idx < len(by_slack) else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            assignments.append(bin_id)
            insort(by_slack, (slack - size, bin_id))
        packing[items] = assignments
        return _renumber_bins(packing)

    def _complete(self, partial: np.ndarray) -> np.ndarray:
        """Greedily fill new bins one at a time with the best-fitting unassigned item or pair."""
        packing = partial.copy()
        items = self._unplaced(partial)
        sizes = self.sizes[items].tolist()
        bin_id = int(partial.max())
        slack = -1
        jitters = iter(self.random.random(len(items)).tolist())
        while items:
            if sizes[0] > slack:
                bin_id, slack = bin_id + 1, self.capacity
            indices = [bisect_right(sizes, slack) - 1]
            if 2 * sizes[0] <= slack < self.capacity and sizes[indices[0]] < slack:
                indices = (
                    _find_better_pair(sizes, slack, sizes[indices[0]], next(jitters))
                    or indices
                )
            for idx in indices:
                slack -= sizes.pop(idx)
                packing[items.pop(idx)] = bin_id
        return _renumber_bins(packing)


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990).

    For each threshold, smaller items are ignored, and items that leave less free space than the
    threshold count as a full bin.
    """
    sorted_sizes = np.sort(sizes)
    prefix_sums = np.append(0, np.cumsum(sorted_sizes))
    thresholds = np.append(0, sorted_sizes[2 * sorted_sizes <= capacity])
    starts = np.searchsorted(sorted_sizes, thresholds)
    ends = np.searchsorted(sorted_sizes, capacity - thresholds, "right")
    bounds = len(sizes) - ends - (prefix_sums[starts] - prefix_sums[ends]) // capacity
    return max(int(bounds.max()), np.count_nonzero(2 * sorted_sizes > capacity))


def _find_better_pair(
    sizes: list[int], slack: int, best_total: int, jitter: float
) -> list[int]:
    """Sample pairs from the sorted ``sizes`` and find the one that best fills ``slack``.

    Returns its indices, higher first, or an empty list if no sampled pair exceeds ``best_total``.
    """
    n_lower = bisect_right(sizes, slack // 2)
    best_pair = []
    stride = n_lower // _N_PAIRS_TRIED + 1
    for lower in range(n_lower - 1 - int(jitter * stride), -1, -stride):
        higher = bisect_right(sizes, slack - sizes[lower]) - 1
        if higher > lower and sizes[lower] + sizes[higher] > best_total:
            best_total = sizes[lower] + sizes[higher]
            best_pair = [higher, lower]
            if best_total == slack:
                break
    return best_pair


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]
