"""Compute sequence packing patterns and their repeat counts from a histogram of piece lengths.

Implements histogram packing by non-negative least squares (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The cost depends on the sequence length, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

# (piece lengths in one sequence, number of sequences that use this pattern)
Pattern = tuple[tuple[int, ...], int]

_FIT_STEPS = 200


def plan_sequences(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that hold exactly ``histogram[n]`` pieces of each length ``n``; the last index is the capacity.

    Carrying fractional repeat counts forward works best on a dense histogram. On a sparse one it uses up short pieces
    needed to pair with long ones, so rounding down works better. Both are tried, and the plan with fewer sequences
    is returned.
    """
    patterns = enumerate_full_patterns(histogram)
    fitted_repeats = fit_repeats(patterns, histogram)
    plans = (
        _complete_plan(patterns, repeats, histogram)
        for repeats in (fitted_repeats, np.floor(fitted_repeats))
    )
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def _complete_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[Pattern]:
    """Round the repeat counts to integers, then pack the remaining pieces with best-fit decreasing."""
    capacity = len(histogram) - 1
    repeats = round_repeats(patterns, repeats, histogram)
    patterns, repeats = patterns[:, repeats > 0], repeats[repeats > 0]
    residual = histogram - _count_pieces_used(patterns, repeats, capacity).astype(
        np.int64
    )
    fitted_plan = [
        (tuple(filter(None, lengths)), count)
        for lengths, count in zip(patterns.T.tolist(), repeats.tolist())
    ]
    return fitted_plan + best_fit_decreasing(residual)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three available lengths that exactly fill a sequence.

    Each column is one pattern, and 0 marks an empty slot.
    """
    capacity = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    patterns = [np.empty((3, 0), np.int64)]
    for longest in np.flatnonzero(is_available).tolist():
        remaining = capacity - longest
        second = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        second = second[is_available[second] & is_available[remaining - second]]
        patterns.append(
            np.stack([np.full(len(second), longest), second, remaining - second])
        )
    return np.concatenate(patterns, axis=1)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = _FIT_STEPS
) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the weighted squared error between used and available pieces.

    Multiplicative updates keep the counts non-negative and never increase the error (Lee and Seung, 2001). Each
    squared residual is divided by its length's count so that one very frequent length does not dominate the fit.
    """
    capacity = len(histogram) - 1
    weights = 1 / np.maximum(histogram, 1)
    target = (weights * histogram)[patterns].sum(axis=0)
    pieces_per_slot = histogram / np.maximum(
        _count_pieces_used(patterns, np.ones(patterns.shape[1]), capacity), 1
    )
    pieces_per_slot[0] = np.inf
    repeats = pieces_per_slot[patterns].min(axis=0, initial=np.inf)
    for _ in range(steps):
        repeats *= target / (weights * _count_pieces_used(patterns, repeats, capacity))[
            patterns
        ].sum(axis=0)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Round repeat counts to integers without using more pieces than are available.

    Rounding is applied to the cumulative sum, so small fractions add up to whole sequences instead of being lost.
    Patterns with the longest pieces are allocated first.
    """
    floored = np.floor(repeats)
    rounded = (
        floored + np.diff(np.rint(np.cumsum(repeats - floored)), prepend=0)
    ).astype(np.int64)
    remaining = histogram.tolist()
    selected = np.flatnonzero(rounded)[::-1]
    for index, pattern, count in zip(
        selected.tolist(), patterns[:, selected].T.tolist(), rounded[selected].tolist()
    ):
        lengths = list(filter(None, pattern))
        rounded[index] = count = min(
            count, *(remaining[length] // lengths.count(length) for length in lengths)
        )
        for length in lengths:
            remaining[length] -= count
    return rounded


def best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Pack a histogram with best-fit decreasing. Identical sequences are filled in bulk, so counts can be any size."""
    capacity = len(histogram) - 1
    patterns_by_free_space: dict[int, list[Pattern]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(free_space: int, lengths: tuple[int, ...], count: int) -> None:
        if count:
            if not patterns_by_free_space[free_space]:
                insort(free_spaces, free_space)
            patterns_by_free_space[free_space].append((lengths, count))

    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(free_spaces, length)
            if index < len(free_spaces):
                free_space = free_spaces[index]
                lengths, count = patterns_by_free_space[free_space].pop()
                if not patterns_by_free_space[free_space]:
                    del free_spaces[index]
            else:
                free_space, lengths, count = (
                    capacity,
                    (),
                    max(1, remaining // (capacity // length)),
                )
            pieces_per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // pieces_per_sequence)
            add_pattern(free_space, lengths, count - num_filled)
            add_pattern(
                free_space - pieces_per_sequence * length,
                lengths + (length,) * pieces_per_sequence,
                num_filled,
            )
            remaining -= pieces_per_sequence * num_filled
    return [
        pattern
        for free_space in free_spaces
        for pattern in patterns_by_free_space[free_space]
    ]


def _count_pieces_used(
    patterns: np.ndarray, repeats: np.ndarray, capacity: int
) -> np.ndarray:
    used = sum(np.bincount(lengths, repeats, capacity + 1) for lengths in patterns)
    used[0] = 0
    return used
