"""A grouping genetic algorithm for bin packing (Falkenauer, 1996). Each task evolves one island (subpopulation).

A *packing* maps each item to its bin, with bins numbered consecutively from 0. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

BINS_INJECTED = 4
BINS_ELIMINATED = 3
EVICTIONS_PER_ITEM = 3


@dataclass(frozen=True)
class PackingProblem:
    lengths: np.ndarray
    capacity: int

    @property
    def fewest_bins(self) -> int:
        """Lower bound on the number of bins. A packing that reaches it is optimal."""
        volume_bound = -(-int(self.lengths.sum()) // self.capacity)
        return max(1, volume_bound, np.count_nonzero(2 * self.lengths > self.capacity))

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the token count of each bin, ignoring unassigned items (bin -1)."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then uneven loads, which are closer to freeing a bin."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Place the unassigned `items` in order, each in the fullest bin that fits it, or in a new bin if none does."""
        loads = self.fills(packing)
        open_bins = np.flatnonzero(
            loads + self.lengths[items].min(initial=self.capacity) <= self.capacity
        )
        bins_by_free_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        num_bins, assignments = len(loads), []
        for length in self.lengths[items].tolist():
            best_index = bisect_left(bins_by_free_space, (length, 0))
            if best_index == len(bins_by_free_space):
                bins_by_free_space.append((self.capacity, num_bins))
                num_bins += 1
            free_space, bin_id = bins_by_free_space.pop(best_index)
            insort(bins_by_free_space, (free_space - length, bin_id))
            assignments.append(bin_id)
        new_packing = packing.copy()
        new_packing[items] = assignments
        return (np.cumsum(np.bincount(new_packing) > 0) - 1)[new_packing]

    def founder(self, noise_scale: float, rng: np.random.Generator) -> np.ndarray:
        """Build an initial packing by best-fit decreasing, perturbing the sort order with log-normal noise.

        A `noise_scale` of 0 gives standard best-fit decreasing.
        """
        order = np.argsort(
            -self.lengths * rng.lognormal(0, noise_scale, len(self.lengths)),
            kind="stable",
        )
        return self.best_fit(np.full(len(self.lengths), -1), order)

    def _oust(
        self, packing: np.ndarray, free_space: np.ndarray, items: list[int]
    ) -> int | None:
        """Replace one shorter item with the unassigned `items`, choosing the swap that leaves the tightest fit.

        Updates `packing` and `free_space` in place. Returns the evicted item, or None if no swap is possible.
        """
        gains = self.lengths[items].sum() - self.lengths
        slack = free_space[packing] - gains
        candidates = np.flatnonzero((gains > 0) & (slack >= 0))
        if not len(candidates):
            return None
        evicted = candidates[slack[candidates].argmin()]
        free_space[packing[evicted]] = slack[evicted]
        packing[items], packing[evicted] = packing[evicted], -1
        return evicted

    def _refit(self, packing: np.ndarray) -> np.ndarray:
        """Repair a partial packing by reinserting its unassigned items.

        Each item, paired with the shortest pending item or alone, first tries to evict another to fill a bin more
        tightly. The remaining items are placed by best fit.
        """
        free_space = np.append(self.capacity - self.fills(packing), 0)
        pending = sorted(np.flatnonzero(packing < 0), key=self.lengths.__getitem__)
        for _ in range(EVICTIONS_PER_ITEM * len(pending)):
            if not pending:
                break
            longest = pending.pop()
            if (
                pending
                and (evicted := self._oust(packing, free_space, [longest, pending[0]]))
                is not None
            ):
                del pending[0]
            else:
                evicted = self._oust(packing, free_space, [longest])
            if evicted is not None:
                insort(pending, evicted, key=self.lengths.__getitem__)
        unassigned = np.flatnonzero(packing < 0)
        return self.best_fit(
            packing, unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]
        )

    def cross(
        self, receiver: np.ndarray, donor: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, drop receiver bins with duplicate items, then repair."""
        loads = self.fills(donor)
        injected = np.isin(
            donor, rng.choice(np.flatnonzero(loads >= np.median(loads)), BINS_INJECTED)
        )
        child = np.where(np.isin(receiver, receiver[injected]), -1, receiver)
        child[injected] = (
            receiver.max() + 1 + np.unique(donor[injected], return_inverse=True)[1]
        )
        return self._refit(child)

    def mutate(self, packing: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Eliminate the least-loaded bin and a few random bins, then reinsert their items."""
        loads = self.fills(packing)
        eliminated_bins = np.append(
            rng.choice(len(loads), BINS_ELIMINATED), loads.argmin()
        )
        return self._refit(np.where(np.isin(packing, eliminated_bins), -1, packing))

    def evolve(
        self,
        population: list[np.ndarray],
        population_size: int,
        num_offspring: int,
        rng: np.random.Generator,
    ) -> list[np.ndarray]:
        """Fill the population with randomized initial packings, then generate `num_offspring` children.

        Returns up to `population_size` packings, best first. The best packing is always retained (elitism), and the
        search stops early once it reaches the lower bound.
        """
        packings_by_cost = {
            self.cost(packing): packing
            for packing in population or [self.founder(0, rng)]
        }
        lower_bound = self.fewest_bins
        for step in range(
            min(len(packings_by_cost) - population_size, 0), num_offspring
        ):
            costs = sorted(packings_by_cost)[:population_size]
            if costs[0][0] <= lower_bound:
                return [packings_by_cost[costs[0]]]
            if step < 0:
                child = self.founder(rng.uniform(0, 0.5), rng)
            else:
                receiver, donor = (
                    packings_by_cost[costs[rng.integers(len(costs), size=2).min()]]
                    for _ in range(2)
                )
                child = self.mutate(self.cross(receiver, donor, rng), rng)
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]
