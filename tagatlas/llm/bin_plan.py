"""Plan a bin packing from a histogram of item lengths.

Items of the same length are interchangeable, so the plan works on runs of identical bins. Its size
and cost depend only on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Slots(NamedTuple):
    """``per_bin`` contiguous slots for items of the same ``length`` in each of ``bins`` bins.

    The slots are assigned to items of that length in order, starting at index ``first_item``.
    """

    length: int
    first_item: int
    per_bin: int
    first_bin: int
    bins: int
    offset: int


class _UnpackedItems:
    """Counts, by length, of the items that are not packed yet."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def take(self, length: int, num_items: int) -> None:
        self.counts[length] -= num_items
        if not self.counts[length]:
            self.lengths.remove(length)

    def longest(self, limit: int, *excluded: int) -> int:
        """Return the largest length up to ``limit``, ignoring ``excluded`` items; 0 if none."""
        for index in reversed(range(bisect_right(self.lengths, limit))):
            if self.counts[length := self.lengths[index]] > excluded.count(length):
                return length
        return 0

    def fit(
        self, num_items: int, longer_than: int, free_space: int, excluded: int
    ) -> bool:
        """Check whether ``num_items`` items over ``longer_than`` fit together in ``free_space``.

        One item of length ``excluded`` is ignored.
        """
        first = bisect_right(self.lengths, longer_than)
        shortest = [
            length
            for length in self.lengths[first : first + num_items + 1]
            for _ in range(min(num_items, self.counts[length] - (length == excluded)))
        ]
        return len(shortest) >= num_items and sum(shortest[:num_items]) <= free_space


def _find_dominant_set(
    unpacked: _UnpackedItems, item: int, capacity: int
) -> tuple[int, ...] | None:
    """Find a bin of ``item`` and at most two others that dominates every other bin with ``item``.

    Bin A dominates bin B if B's items can be grouped so that each group fits in the space of one
    of A's items. Some optimal packing then contains the dominant bin (Martello and Toth, 1990).
    """
    free_space = capacity - item
    second = unpacked.longest(free_space, item)
    if not second:
        return (item,)
    if second == free_space or not unpacked.fit(2, 0, free_space, item):
        return item, second
    if unpacked.fit(3, 0, free_space, item):
        return None

    # At most two more items fit, and neither can be longer than ``second``.
    if third := unpacked.longest(free_space - second, item, second):
        return (
            None if unpacked.fit(2, third, free_space, item) else (item, second, third)
        )
    for shorter in unpacked.lengths[: bisect_right(unpacked.lengths, free_space // 2)]:
        available = unpacked.counts[shorter] > (shorter == item)
        if (
            available
            and shorter + unpacked.longest(free_space - shorter, item, shorter) > second
        ):
            return None
    return item, second


def reduce_instance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], Counter]:
    """Reduce the instance by fixing dominant bins until none remain.

    Return the fixed bins as (item lengths, bin count) pairs, and the remaining item counts.
    """
    unpacked = _UnpackedItems(counts)
    fixed_bins = []
    prev_num_fixed = -1
    while len(fixed_bins) > prev_num_fixed:
        prev_num_fixed = len(fixed_bins)
        for item in unpacked.lengths[::-1]:
            while unpacked.counts[item] and (
                lengths := _find_dominant_set(unpacked, item, capacity)
            ):
                # Removing items adds no alternatives, so the set dominates while enough items remain.
                required = Counter(lengths)
                num_bins = min(
                    unpacked.counts[length] // per_bin
                    for length, per_bin in required.items()
                )
                for length, per_bin in required.items():
                    unpacked.take(length, per_bin * num_bins)
                fixed_bins.append((lengths, num_bins))
    return fixed_bins, +unpacked.counts


class _Plan:
    """Accumulates slot assignments and tracks the next item and bin indices."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.slots = []
        self._bins = 0
        self._placed = Counter()

    def open(self, num_bins: int) -> int:
        """Add empty bins and return the index of the first."""
        self._bins += num_bins
        return self._bins - num_bins

    def place(
        self, length: int, per_bin: int, first_bin: int, num_bins: int, free_space: int
    ) -> int:
        """Place items in bins that each have ``free_space`` and return the space left per bin."""
        offset = self.capacity - free_space
        self.slots.append(
            Slots(length, self._placed[length], per_bin, first_bin, num_bins, offset)
        )
        self._placed[length] += per_bin * num_bins
        return free_space - per_bin * length


def _best_fit_decreasing(plan: _Plan, counts: Mapping[int, int]) -> None:
    # Runs of consecutive bins as (free space, first bin, bin count), least free space first.
    runs: list[tuple[int, int, int]] = []
    for length, num_items in sorted(counts.items(), reverse=True):
        while num_items:
            if (best_fit_idx := bisect_left(runs, (length,))) < len(runs):
                free_space, first_bin, num_bins = runs.pop(best_fit_idx)
            else:
                num_bins = -(-num_items // (plan.capacity // length))
                free_space = plan.capacity
                first_bin = plan.open(num_bins)
            # A bin remains the best fit until it cannot hold another item of this length.
            per_bin = min(free_space // length, num_items)
            filled = min(num_bins, num_items // per_bin)
            insort(
                runs,
                (
                    plan.place(length, per_bin, first_bin, filled, free_space),
                    first_bin,
                    filled,
                ),
            )
            if filled < num_bins:
                insort(runs, (free_space, first_bin + filled, num_bins - filled))
            num_items -= per_bin * filled


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan slots for ``counts[length]`` items per length: dominant bins first, then best fit."""
    plan = _Plan(capacity)
    fixed_bins, remaining = reduce_instance(counts, capacity)
    for lengths, num_bins in fixed_bins:
        first_bin = plan.open(num_bins)
        free_space = capacity
        for length in lengths:
            free_space = plan.place(length, 1, first_bin, num_bins, free_space)
    _best_fit_decreasing(plan, remaining)
    return plan.slots
