"""Build a packing plan from a histogram of lengths (Krell et al., "Efficient sequence packing", 2021).

A pattern is a combination of a few lengths that fills a sequence. Non-negative least squares finds the repeat counts
that best reproduce the histogram. The counts are rounded, and best-fit decreasing packs the remaining pieces.
Sequences are always processed as ranges with the same layout, so the cost depends on the capacity, not on corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Slots(NamedTuple):
    """A placement of equal-length pieces: `per_sequence` adjacent slots from `offset`, in consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


def enumerate_patterns(
    total: int, depth: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield every non-increasing tuple of `depth` integers between 0 and `max_length` that sums to `total`."""
    if depth == 1:
        yield (total,)
        return
    for first in range(min(total, max_length), -(-total // depth) - 1, -1):
        yield from (
            (first, *rest)
            for rest in enumerate_patterns(total - first, depth - 1, first)
        )


def fit_repeats(patterns: np.ndarray, demand: np.ndarray) -> dict[int, float]:
    """Return the positive repeat counts, by pattern index, that best fit the demand for each non-zero length.

    Lawson and Hanson's active set method uses at most one pattern per length, so the rounding error is small.
    """
    selected = np.empty(0, np.int64)
    repeats = np.empty(0)
    usage = np.empty((0, len(demand)))
    gram = np.empty((0, 0))
    for _ in range(10 * len(demand)):
        gains = (demand - repeats @ usage)[patterns].sum(axis=1)
        best = gains.argmax()
        if gains[best] <= 1e-3 + 1e-7 * demand.max():
            break
        length_counts = np.bincount(
            patterns[best][patterns[best] > 0], minlength=len(demand)
        )
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        usage = np.vstack([usage, length_counts])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = usage @ length_counts
        while (solution := np.linalg.solve(gram, usage @ demand)).min() < 0:
            steps = np.divide(
                repeats,
                repeats - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            keep_mask = steps > steps.min()
            repeats = (repeats + steps.min() * (solution - repeats))[keep_mask]
            selected = selected[keep_mask]
            usage = usage[keep_mask]
            gram = gram[np.ix_(keep_mask, keep_mask)]
        repeats = solution
    return dict(zip(selected.tolist(), repeats.tolist(), strict=True))


class _SlotAllocator:
    """Tracks the allocated slots and the pieces that are still unassigned."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.slots: list[Slots] = []
        self.waiting = Counter(histogram)
        self._histogram = histogram
        self._capacity = capacity
        self._sequences = 0

    def open(self, size: int) -> _SequenceRange:
        self._sequences += size
        return _SequenceRange(self._capacity, self._sequences - size, size)

    def fill(
        self, sequences: _SequenceRange, length: int, per_sequence: int
    ) -> tuple[_SequenceRange, _SequenceRange]:
        """Assign `per_sequence` pieces to as many sequences as possible. Return the filled and untouched ranges."""
        free_space, first, size = sequences
        n_filled = min(size, self.waiting[length] // per_sequence)
        if n_filled:
            rank = self._histogram[length] - self.waiting[length]
            self.slots.append(
                Slots(
                    length,
                    rank,
                    n_filled * per_sequence,
                    first,
                    per_sequence,
                    self._capacity - free_space,
                )
            )
            self.waiting[length] -= n_filled * per_sequence
        return _SequenceRange(
            free_space - per_sequence * length, first, n_filled
        ), _SequenceRange(free_space, first + n_filled, size - n_filled)

    def repeat(self, pattern: list[range], repeats: int) -> list[_SequenceRange]:
        """Open up to `repeats` sequences with one piece from each length range, limited by the available pieces.

        The last piece may exceed its range by as much as the others fall short of their ranges' maximums.
        """
        for lengths, n_required in Counter(pattern).items():
            repeats = min(
                repeats, sum(self.waiting[length] for length in lengths) // n_required
            )
        ranges = [self.open(repeats)]
        for position, lengths in enumerate(pattern, start=1):
            subranges = []
            for remaining in ranges:
                for length in (
                    range(remaining.room, lengths.stop, -1)
                    if position == len(pattern)
                    else lengths
                ):
                    filled, remaining = self.fill(remaining, length, 1)
                    subranges.append(filled)
            ranges = [subrange for subrange in subranges if subrange.size]
        return ranges

    def pack_rest(self, ranges: list[_SequenceRange]) -> None:
        """Pack the unassigned pieces using best-fit decreasing, opening new sequences when none has enough space."""
        ranges = sorted(ranges)
        for length in sorted(self.waiting, reverse=True):
            while n_unassigned := self.waiting[length]:
                best_fit_index = bisect_left(ranges, (length,))
                if best_fit_index < len(ranges):
                    sequences = ranges.pop(best_fit_index)
                else:
                    sequences = self.open(
                        max(n_unassigned // (self._capacity // length), 1)
                    )
                for subrange in self.fill(
                    sequences, length, min(sequences.room // length, n_unassigned)
                ):
                    if subrange.size:
                        insort(ranges, subrange)


def plan_slots(
    histogram: Mapping[int, int], capacity: int, depth: int = 3, max_buckets: int = 512
) -> list[Slots]:
    """Plan a slot for every piece, given a histogram of piece lengths from 1 to `capacity`.

    Patterns have at most `depth` pieces, with lengths rounded up into at most `max_buckets` equal-width buckets. Space
    lost to rounding is reused for the remaining pieces at their exact lengths.
    """
    bucket_width = -(-capacity // max_buckets)
    n_buckets = capacity // bucket_width
    demand = np.zeros(n_buckets + 1)
    # Skip pieces that fill a whole sequence: they need no pattern, and their count would dominate the others.
    for length, count in histogram.items():
        if length <= (n_buckets - 1) * bucket_width:
            demand[-(-length // bucket_width)] += count
    patterns = np.array(list(enumerate_patterns(n_buckets, depth, n_buckets)))

    allocator = _SlotAllocator(histogram, capacity)
    open_ranges = []
    for index, repeats in sorted(fit_repeats(patterns, demand).items()):
        pattern = [
            range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
            for bucket in patterns[index].tolist()
            if bucket
        ]
        open_ranges += allocator.repeat(pattern, round(repeats))
    allocator.pack_rest(open_ranges)
    return allocator.slots
