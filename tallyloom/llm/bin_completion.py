"""Bin packing for a bounded pool of item lengths, using bin completion (Korf, 2002).

Best-fit decreasing provides the initial incumbent. A depth-first search then completes one bin at
a time, starting from the longest remaining item. It tries only undominated completions, fullest
first, and prunes a branch once it wastes too much space to use fewer bins than the incumbent.

For large pools, the step budget runs out long before the search can backtrack to an early choice.
The search then repacks a few bins at a time, consolidating their free space until one is empty.

Sets of lengths and subset sums are stored as integer bitsets.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import zip_longest

import numpy as np

Bin = tuple[int, ...]

# Each repacking round samples this many bins by free space, and as many by squared item count.
_REPACK_SAMPLE_BINS = 12
_STEPS_PER_REPACKED_ITEM = 3


def pack_bins(lengths: Sequence[int], capacity: int, steps_per_item: int) -> list[Bin]:
    """Pack lengths from 1 to ``capacity`` into the fewest bins found within the step budget.

    The packing is optimal if the search finishes within budget. Otherwise, repacking runs with a
    fresh budget of the same size. The result is never worse than best-fit decreasing.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    max_steps = steps_per_item * len(lengths)
    search = _BinCompletionSearch(lengths, capacity, max_steps)
    bins = search.fewer_than(len(incumbent)) or incumbent
    return (
        bins
        if search.steps_left > 0
        else _repack_bins(bins, capacity, search.fewest, max_steps)
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin that can hold it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_bits = 0
    for length in sorted(lengths, reverse=True):
        if feasible_bits := residual_bits >> length:
            residual = length + (feasible_bits & -feasible_bits).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bits ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        residual_bits |= 1 << (residual - length)
    return [tuple(items) for items in bins]


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth L2 lower bound on bins, which accounts for unavoidable waste."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    volume = counts * np.arange(capacity + 1)
    residuals = np.arange((capacity + 1) // 2)
    min_waste = np.cumsum(
        counts[capacity - residuals] * residuals - volume[residuals]
    ).max()
    return -(-int(volume.sum() + min_waste) // capacity)


def _repack_bins(
    bins: list[Bin], capacity: int, min_bins: int, steps_left: int
) -> list[Bin]:
    """Repack sampled bins, accepting results that save a bin or do not increase fragmentation."""
    bins, rng = list(bins), np.random.default_rng(0)
    loads, item_counts = (
        np.array([metric(items) for items in bins]) for metric in (sum, len)
    )

    def sample_bins(weights: np.ndarray) -> np.ndarray:
        cum_weights = np.cumsum(weights)
        return np.searchsorted(
            cum_weights,
            rng.integers(cum_weights[-1], size=_REPACK_SAMPLE_BINS),
            "right",
        )

    while steps_left > 0 and np.count_nonzero(loads) > min_bins:
        sampled = np.union1d(
            sample_bins(-loads % capacity), sample_bins(item_counts**2)
        )
        lengths = [length for index in sampled for length in bins[index]]
        max_steps = _STEPS_PER_REPACKED_ITEM * len(lengths)
        steps_left -= max_steps
        repacked = _BinCompletionSearch(lengths, capacity, max_steps).fewer_than(
            len(sampled) + 1
        )
        is_no_worse = (
            sum(sum(items) ** 2 for items in repacked) >= (loads[sampled] ** 2).sum()
        )
        if is_no_worse or 0 < len(repacked) < len(sampled):
            for index, items in zip_longest(sampled, repacked, fillvalue=()):
                bins[index], loads[index], item_counts[index] = (
                    items,
                    sum(items),
                    len(items),
                )
    return [items for items in bins if items]


class _BinCompletionSearch:
    """Branch-and-bound search that tracks the unpacked items and the space wasted so far."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.volume = sum(lengths)
        self.fewest = lower_bound(lengths, capacity)
        self.waste = self.allowed_waste = 0
        for length in lengths:
            self._put_back(length)

    def fewer_than(self, num_bins: int) -> list[Bin]:
        """Return the best packing found with fewer than ``num_bins`` bins, or an empty list."""
        best: list[Bin] = []
        path: list[Bin] = []
        stack = [self._next_bins()]
        while stack and num_bins > self.fewest and self.steps_left > 0:
            self.allowed_waste = (num_bins - 1) * self.capacity - self.volume
            del path[len(stack) - 1 :]
            if (next_bin := next(stack[-1], None)) is None:
                stack.pop()
                continue
            path.append(next_bin)
            if self.present:
                stack.append(self._next_bins())
            else:
                best, num_bins = path.copy(), len(path)
        return best

    def _next_bins(self) -> Iterator[Bin]:
        """Yield candidates for the next bin. Items count as packed until the generator resumes."""
        longest = self.present.bit_length() - 1
        self._take(longest)
        residual = self.capacity - longest
        # An item that fits exactly dominates every other completion.
        exact_fit_sums = (
            [0] * residual + [1 | 1 << residual] if self.counts[residual] else None
        )
        subset_sums = exact_fit_sums or self._sums_up_to(residual)
        for target in _iter_set_bits_descending(subset_sums[residual]):
            waste = residual - target
            for completion in self._take_exactly(target, target, subset_sums):
                if self.waste + waste <= self.allowed_waste and not self._dominated(
                    completion, waste
                ):
                    self.waste += waste
                    yield longest, *completion
                    self.waste -= waste
            if self.waste + waste >= self.allowed_waste or self.steps_left <= 0:
                break
        self._put_back(longest)

    def _sums_up_to(self, max_sum: int) -> list[int]:
        """Return bitsets of subset sums up to ``max_sum``, indexed by maximum item length."""
        subset_sums = []
        reachable = 1
        mask = (2 << max_sum) - 1
        for length, count in enumerate(self.counts[: max_sum + 1]):
            while (
                count
                and (expanded := reachable | (reachable << length) & mask) != reachable
            ):
                reachable, count = expanded, count - 1
            subset_sums.append(reachable)
        return subset_sums

    def _take_exactly(
        self, target: int, max_length: int, subset_sums: list[int]
    ) -> Iterator[Bin]:
        """Yield each subset summing to ``target``, removing its items until the search resumes."""
        if not target:
            yield ()
        for length in self._longest_parts(target, max_length, subset_sums):
            self.steps_left -= 1
            self._take(length)
            for rest in self._take_exactly(target - length, length, subset_sums):
                yield length, *rest
            self._put_back(length)
            if self.steps_left <= 0:
                return

    def _longest_parts(
        self, target: int, max_length: int, subset_sums: list[int]
    ) -> Iterator[int]:
        """Yield candidate lengths for the longest item in a subset summing to ``target``.

        Candidates that need at most one more item come first, to save short items for later bins.
        """
        deferred = []
        for length in _iter_set_bits_descending(
            self.present & (2 << min(target, max_length)) - 1
        ):
            if not subset_sums[length] >> target & 1:
                break
            remainder = target - length
            if not remainder or remainder <= length and self.counts[remainder]:
                yield length
            elif subset_sums[length] >> remainder & 1:
                deferred.append(length)
        yield from deferred

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an unpacked item could be added or replace a subset that is no larger."""
        single_item_sums = multi_item_sums = 0
        for length in completion:
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
        # An item that replaces a single item, or the empty subset, must be strictly longer.
        return any(
            self.present >> (replaced_sum + min_gain)
            & (1 << (waste + 1 - min_gain)) - 1
            for subset_sums, min_gain in (
                (single_item_sums | 1, 1),
                (multi_item_sums, 0),
            )
            for replaced_sum in _iter_set_bits_descending(subset_sums)
        )

    def _take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.present ^= 1 << length

    def _put_back(self, length: int) -> None:
        self.counts[length] += 1
        self.present |= 1 << length


def _iter_set_bits_descending(bits: int) -> Iterator[int]:
    while bits:
        yield (highest := bits.bit_length() - 1)
        bits ^= 1 << highest
