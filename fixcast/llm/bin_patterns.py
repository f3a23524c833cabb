"""Bin packing on a histogram of lengths: Martello and Toth's reduction (1990), then best-fit decreasing.

Items of equal length are interchangeable, so both steps assign them in bulk. Time and memory depend only on the
capacity, not on the number of items.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``n_bins`` identical bins. ``contents`` lists the ``(length, count)`` pairs packed in each."""

    contents: tuple[tuple[int, int], ...]
    n_bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return at most ``4 * capacity`` bin patterns that pack exactly the items counted in ``histogram``."""
    fixed_patterns, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bin patterns that belong to some optimal packing, and the histogram of the remaining items.

    One feasible set for an item's bin dominates another if the other can be partitioned into groups, each no longer
    than a distinct item of the first. Swapping them never worsens a packing, so a set that dominates all others can
    be fixed. Removing items only eliminates alternatives, so the set is repeated as long as enough items remain.
    """
    pool, fixed_patterns = _ItemPool(histogram), []
    while True:
        previous_count = len(fixed_patterns)
        for length in pool.lengths[::-1]:
            while pool.counts[length] and (
                dominant_set := _find_dominant_filling(pool, length, capacity)
            ):
                fixed_patterns.append(pool.take_all(Counter(dominant_set)))
        if len(fixed_patterns) == previous_count:
            return fixed_patterns, dict(+pool.counts)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack each item, longest first, into the fullest bin with enough free space."""
    bins_by_space: list[tuple[int, BinPattern]] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            best_index = bisect.bisect_left(bins_by_space, (length,))
            is_new = best_index == len(bins_by_space)
            free_space, pattern = (
                (capacity, BinPattern((), n_remaining))
                if is_new
                else bins_by_space.pop(best_index)
            )
            # The selected bin remains the best fit until it cannot hold another item of this length.
            copies = min(free_space // length, n_remaining)
            n_used = min(pattern.n_bins, n_remaining // copies)
            bisect.insort(
                bins_by_space,
                (
                    free_space - copies * length,
                    BinPattern((*pattern.contents, (length, copies)), n_used),
                ),
            )
            if n_used < pattern.n_bins and not is_new:
                bisect.insort(
                    bins_by_space,
                    (free_space, BinPattern(pattern.contents, pattern.n_bins - n_used)),
                )
            n_remaining -= n_used * copies
    return [pattern for _, pattern in bins_by_space]


class _ItemPool:
    """Multiset of unassigned items. Lookups skip the ``excluded`` items, which are already in the current bin."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def longest(self, max_length: int, excluded: list[int]) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        indices = range(bisect.bisect_right(self.lengths, max_length) - 1, -1, -1)
        return next(self._items(indices, excluded), 0)

    def some_fit(
        self, n_items: int, free_space: int, excluded: list[int], longer_than: int = 0
    ) -> bool:
        """Return whether any ``n_items`` items with lengths above ``longer_than`` fit in ``free_space`` together."""
        indices = range(
            bisect.bisect_right(self.lengths, longer_than), len(self.lengths)
        )
        shortest = list(itertools.islice(self._items(indices, excluded), n_items))
        return len(shortest) == n_items and sum(shortest) <= free_space

    def take_all(self, contents: Counter) -> BinPattern:
        n_bins = min(
            self.counts[length] // copies for length, copies in contents.items()
        )
        for length, copies in contents.items():
            self.counts[length] -= n_bins * copies
            if not self.counts[length]:
                self.lengths.remove(length)
        return BinPattern(tuple(contents.items()), n_bins)

    def _items(self, indices: range, excluded: list[int]) -> Iterator[int]:
        for length in map(self.lengths.__getitem__, indices):
            yield from itertools.repeat(
                length, self.counts[length] - excluded.count(length)
            )


def _find_dominant_filling(
    pool: _ItemPool, item: int, capacity: int
) -> list[int] | None:
    """Find up to three items, including ``item``, that provably dominate every other feasible set for its bin."""
    free_space = capacity - item
    second_item = pool.longest(free_space, [item])
    if not second_item:
        return [item]
    if second_item == free_space or not pool.some_fit(2, free_space, [item]):
        return [item, second_item]
    if pool.some_fit(3, free_space, [item]):
        return None
    # The only remaining alternatives are pairs whose longer item is no longer than ``second_item``.
    if third_item := pool.longest(free_space - second_item, [item, second_item]):
        return (
            None
            if pool.some_fit(2, free_space, [item], longer_than=third_item)
            else [item, second_item, third_item]
        )
    for shorter in itertools.takewhile(
        lambda length: 2 * length <= free_space, pool.lengths
    ):
        is_available = pool.counts[shorter] > (shorter == item)
        if (
            is_available
            and shorter + pool.longest(free_space - shorter, [item, shorter])
            > second_item
        ):
            return None
    return [item, second_item]
