"""Plan sequence packing from a histogram of piece lengths.

The histogram has one entry per possible length, so planning cost is independent of corpus size. The method
follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]
"""The ordered piece lengths of one sequence."""

FIT_STEPS = 600

# Thresholds above which a fractional repeat count is rounded up. On small inputs, rounding up can exhaust the
# short pieces needed to fill the sequences of long ones, so every threshold is tried.
ROUNDING_THRESHOLDS = (0.0, 0.25, 0.5, 0.9)


def plan_sequences(histogram: np.ndarray) -> Counter[Pattern]:
    """Return a repeat count for each pattern such that every piece gets exactly one slot.

    ``histogram[n]`` is the number of pieces of length ``n``, up to the sequence capacity.
    """
    patterns = enumerate_full_patterns(len(histogram) - 1)
    repeats = fit_repeats(patterns, histogram)
    candidates = (
        round_repeats(patterns, repeats, histogram, threshold)
        for threshold in ROUNDING_THRESHOLDS
    )
    return min(
        (plan + pack_residuals(remaining) for plan, remaining in candidates),
        key=Counter.total,
    )


def enumerate_full_patterns(capacity: int) -> np.ndarray:
    """Return all patterns of up to three pieces that sum to ``capacity``, longest piece first and zero-padded."""
    last, middle = np.meshgrid(
        np.arange(capacity // 3 + 1), np.arange(capacity // 2 + 1)
    )
    first = capacity - middle - last
    return np.stack([first, middle, last], axis=-1)[
        (first >= middle) & (middle >= last)
    ]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, num_steps: int = FIT_STEPS
) -> np.ndarray:
    """Fit the pattern repeat counts to the histogram by non-negative least squares.

    Uses accelerated projected gradient descent. Each length's error is weighted by the inverse of its slot count
    across all patterns, because pieces with few placement options are the costliest to leave unassigned.
    """
    target_counts = np.concatenate([[0.0], histogram[1:]])
    is_feasible = ((patterns == 0) | (target_counts[patterns] > 0)).all(axis=1)
    slot_lengths = np.ascontiguousarray(patterns[is_feasible].T)

    def count_slots(repeats: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(lengths, repeats, len(target_counts))
            for lengths in slot_lengths
        )

    # With these weights, the curvature is at most the number of pieces in a pattern.
    step_sizes = (
        1
        / np.maximum(count_slots(np.ones(slot_lengths.shape[1])), 1)
        / len(slot_lengths)
    )
    step_sizes[0] = 0
    repeats = lookahead = np.zeros(slot_lengths.shape[1])
    for step in range(num_steps):
        scaled_residuals = step_sizes * (target_counts - count_slots(lookahead))
        next_repeats = np.maximum(
            lookahead + scaled_residuals[slot_lengths].sum(axis=0), 0
        )
        repeats, lookahead = next_repeats, next_repeats + step / (step + 3) * (
            next_repeats - repeats
        )
    fitted_repeats = np.zeros(len(patterns))
    fitted_repeats[is_feasible] = repeats
    return fitted_repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray, threshold: float
) -> tuple[Counter[Pattern], np.ndarray]:
    """Return integer repeat counts that fit the available pieces, and the histogram of unassigned pieces.

    All counts are rounded down first. Fractional parts above ``threshold`` are then rounded up, largest first,
    as long as enough pieces remain.
    """
    fractions, integer_parts = np.modf(repeats)
    rounded_down = [
        (index, int(integer_parts[index])) for index in np.flatnonzero(integer_parts)
    ]
    rounded_up = [
        (index, 1)
        for index in np.argsort(-fractions, kind="stable")[
            : np.sum(fractions > threshold)
        ]
    ]
    plan, remaining = Counter(), histogram.tolist()
    for index, requested in rounded_down + rounded_up:
        pattern = tuple(length for length in patterns[index].tolist() if length)
        if allocated := min(
            requested,
            *(remaining[length] // pattern.count(length) for length in pattern),
        ):
            plan[pattern] += allocated
            for length in pattern:
                remaining[length] -= allocated
    return plan, np.array(remaining)


def pack_residuals(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack pieces by best-fit decreasing, assigning equal-length pieces to identical sequences in bulk."""
    capacity = len(histogram) - 1
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]] = {
        capacity: [((), int(histogram.sum()))]
    }
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                space
                for space in range(length, capacity + 1)
                if bins_by_free_space.get(space)
            )
            pattern, repeats = bins_by_free_space[free_space].pop()
            per_bin = min(free_space // length, remaining)
            num_bins = min(repeats, remaining // per_bin)
            bins_by_free_space.setdefault(free_space - per_bin * length, []).append(
                (pattern + (length,) * per_bin, num_bins)
            )
            if num_bins < repeats:
                bins_by_free_space[free_space].append((pattern, repeats - num_bins))
            remaining -= per_bin * num_bins
    plan = Counter()
    for bins in bins_by_free_space.values():
        for pattern, repeats in bins:
            plan[pattern] += repeats
    del plan[()]
    return plan
