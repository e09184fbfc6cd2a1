"""Bin completion (Korf, 2003): branch and bound over whole bins, for one shard of document chunks.

Items are represented by size and equal sizes are interchangeable, so the cost of a search node
depends on the capacity rather than the number of items.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]

_REPAIRS = 6
_FULL_BINS_PER_REPAIR = 1000


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in decreasing size order, placing each in the fullest bin that can hold it."""
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    residuals: list[int] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, size)
        residual, items = capacity, ()
        if index < len(residuals):
            residual = residuals[index]
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append((*items, size))
    return [items for residual in residuals for items in bins_by_residual[residual]]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on bins from total size plus unavoidable waste beside large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= residual:
            carry += small_sizes.pop()
        waste += max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack positive `sizes` of at most `capacity` into the fewest bins the search can find.

    Best fit gives the initial incumbent. Depth-first search rarely recovers from poor early
    choices, so it runs up to twice, with opposite tie-breaking among equally full bins. The result
    is optimal unless both searches exhaust `max_steps`, in which case half as many steps are spent
    repairing the incumbent. The result is never worse than best fit.
    """
    best = best_fit_decreasing(sizes, capacity)
    for even_first in (False, True):
        unpacked = _UnpackedItems(sizes, max_steps, even_first)
        best = _branch_and_bound(best, unpacked, capacity)
        if unpacked.steps_left > 0:
            return best
    return _repair_packing(
        best, bin_count_lower_bound(sizes, capacity), capacity, max_steps // 2
    )


def _repair_packing(
    best: list[Bin], lower_bound: int, capacity: int, max_steps: int
) -> list[Bin]:
    """Repack the partially filled bins together with a random sample of full bins.

    This revisits early choices that backtracking through thousands of bins would never reach.
    """
    rng = random.Random(0)
    for attempt in range(_REPAIRS):
        if len(best) <= lower_bound:
            break
        full_bins = [items for items in best if sum(items) == capacity]
        rng.shuffle(full_bins)
        to_repack = [items for items in best if sum(items) < capacity]
        to_repack += full_bins[:_FULL_BINS_PER_REPAIR]
        sizes = (size for items in to_repack for size in items)
        unpacked = _UnpackedItems(
            sizes, max_steps // _REPAIRS, even_first=attempt % 2 == 0
        )
        best = (
            _branch_and_bound(to_repack, unpacked, capacity)
            + full_bins[_FULL_BINS_PER_REPAIR:]
        )
    return best


def _branch_and_bound(
    best: list[Bin], unpacked: _UnpackedItems, capacity: int
) -> list[Bin]:
    """Search for a packing of `unpacked` with fewer bins than the incumbent `best`.

    Each level completes one bin containing the largest remaining item. A branch is pruned once it
    has wasted too much capacity to beat the incumbent.
    """
    sizes = [size for items in best for size in items]
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    closed_bins: list[Bin] = []
    waste = 0

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total_size - waste

    branches = [unpacked.fillings(capacity, get_waste_budget())]
    while branches and len(best) > lower_bound and unpacked.steps_left > 0:
        if len(closed_bins) == len(branches):
            waste -= capacity - sum(closed_bins.pop())
        completion = next(branches[-1], None)
        if completion is None:
            branches.pop()
            continue
        closed_bins.append(completion)
        waste += capacity - sum(completion)
        if get_waste_budget() < 0:
            continue
        if unpacked.sizes:
            branches.append(unpacked.fillings(capacity, get_waste_budget()))
        else:
            best = list(closed_bins)
    return best


class _UnpackedItems:
    """Multiset of unpacked items. Items yielded by a generator stay removed until it resumes."""

    def __init__(self, sizes: Iterable[int], max_steps: int, even_first: bool):
        self._counts = Counter(sizes)
        self._even_first = even_first
        self.sizes = sorted(self._counts)
        self.steps_left = max_steps

    def fillings(self, capacity: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, by least waste then fewest items."""
        largest = self.sizes[-1]
        residual = capacity - largest
        self._take(largest)
        if self._counts[residual]:
            # An item that fits exactly dominates every other completion.
            self._take(residual)
            yield largest, residual
            self._put_back(residual)
        elif not self._has_size_between(1, residual):
            yield (largest,)
        else:
            for load in self._loads(residual, max_waste):
                for count in range(
                    -(-load // self.sizes[-1]), load // self.sizes[0] + 1
                ):
                    for subset in self._subsets(load, count, load):
                        if not self._is_dominated(subset, residual - load):
                            yield (largest, *subset)
        self._put_back(largest)

    def _loads(self, residual: int, max_waste: int) -> Iterator[int]:
        """Yield the residual capacity, then smaller subset sums within `max_waste`, descending."""
        yield residual
        reachable, mask = 1, (1 << residual) - 1
        for size in self.sizes[: bisect_left(self.sizes, residual)]:
            for _ in range(min(self._counts[size], residual // size)):
                reachable |= (reachable << size) & mask
                self.steps_left -= 1
        for load in range(residual - 1, max(residual - max_waste, 1) - 1, -1):
            self.steps_left -= 1
            if reachable >> load & 1:
                yield load

    def _subsets(self, load: int, count: int, max_size: int) -> Iterator[Bin]:
        """Yield subsets of `count` items up to `max_size` summing to `load`, largest item first."""
        self.steps_left -= 1
        if load == count == 0:
            yield ()
        if not (load and count and self.sizes):
            return
        low = -(-load // count)
        high = min(max_size, load - (count - 1) * self.sizes[0])
        indices = range(bisect_left(self.sizes, low), bisect_left(self.sizes, high + 1))
        for index in indices if self._even_first else reversed(indices):
            self.steps_left -= 1
            if self.steps_left <= 0:
                return
            size = self.sizes[index]
            if count == 2 and not self._counts[load - size]:
                continue
            # Take equal-sized items together to limit recursion depth with many small items.
            for copies in range(min(self._counts[size], count, load // size), 0, -1):
                self.steps_left -= 1
                self._take(size, copies)
                for rest in self._subsets(
                    load - copies * size, count - copies, size - 1
                ):
                    yield (size,) * copies + rest
                self._put_back(size, copies)

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Check if an unpacked item can be added, or replace some `items` without adding waste."""
        self.steps_left -= len(items)
        if any(self._has_size_between(size + 1, size + waste) for size in {0, *items}):
            return True
        subset_sums = multi_item_sums = 0
        for item in items:
            multi_item_sums |= subset_sums << item
            subset_sums |= multi_item_sums | 1 << item
        while multi_item_sums:
            total = multi_item_sums.bit_length() - 1
            if self._has_size_between(total, total + waste):
                return True
            multi_item_sums ^= 1 << total
            self.steps_left -= 1
        return False

    def _has_size_between(self, low: int, high: int) -> bool:
        index = bisect_left(self.sizes, low)
        return index < len(self.sizes) and self.sizes[index] <= high

    def _take(self, size: int, copies: int = 1) -> None:
        self._counts[size] -= copies
        if not self._counts[size]:
            del self.sizes[bisect_left(self.sizes, size)]

    def _put_back(self, size: int, copies: int = 1) -> None:
        if not self._counts[size]:
            insort(self.sizes, size)
        self._counts[size] += copies
