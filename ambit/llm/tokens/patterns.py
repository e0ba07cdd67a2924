"""Plan sequence packing from a length histogram, at a cost independent of corpus size.

See Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without cross-contamination"
(2021).
"""

import bisect
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

PRICING_PASSES = 30
GRADIENT_STEPS = 150


class Pattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, given as ``runs`` of (length, piece count)."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length n up to capacity."""
    capacity = len(histogram) - 1
    fills = find_exact_fills(histogram)
    plan, remaining = _round_repeats(fills, fit_repeats(fills, histogram), histogram)
    return plan + _best_fit_decreasing(remaining, capacity)


def find_exact_fills(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of two or three observed lengths that sum to the capacity.

    Each column is one combination; a length of 0 marks an unused slot.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    fills = [np.empty((3, 0), np.intp)]
    for longest in np.flatnonzero(is_present[:capacity]):
        remaining = capacity - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        middle = middle[is_present[middle] & is_present[remaining - middle]]
        fills.append(
            np.stack([np.full(len(middle), longest), middle, remaining - middle])
        )
    return np.concatenate(fills, axis=1)


def fit_repeats(fills: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the repeat count of each fill to the histogram using non-negative least squares.

    Residuals are weighted by length because long pieces are harder to place later. Gradient descent
    runs on a small working set. Each pass drops fills whose count reached zero and adds the fill
    with the steepest gradient for each length, which keeps the solution sparse enough to tolerate
    rounding to integers.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    repeats = np.zeros(fills.shape[1])
    for _ in range(PRICING_PASSES):
        support = np.flatnonzero(repeats)
        residuals = weights * (
            histogram
            - _count_pieces(fills[:, support], repeats[support], len(histogram))
        )
        slopes = residuals[fills].sum(axis=0)
        candidates = np.flatnonzero(slopes > 1e-3)
        if not len(candidates):
            break
        max_slopes = np.zeros(len(histogram))
        best_fills = np.full(len(histogram), candidates[0])
        for lengths in fills[:, candidates]:
            np.maximum.at(max_slopes, lengths, slopes[candidates])
            is_best = slopes[candidates] == max_slopes[lengths]
            best_fills[lengths[is_best]] = candidates[is_best]
        working_set = np.union1d(support, best_fills)
        repeats[working_set] = _descend(
            fills[:, working_set], repeats[working_set], histogram, weights
        )
    return repeats


def _count_pieces(fills: np.ndarray, repeats: np.ndarray, n_lengths: int) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, n_lengths) for lengths in fills)


def _descend(
    fills: np.ndarray, repeats: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent with a safe step size for each fill."""
    fills = np.ascontiguousarray(fills)
    weighted_counts = weights * _count_pieces(
        fills, np.ones(len(repeats)), len(histogram)
    )
    step_sizes = 1 / weighted_counts[fills].sum(axis=0)
    lookahead = repeats
    for step in range(GRADIENT_STEPS):
        residuals = weights * (
            histogram - _count_pieces(fills, lookahead, len(histogram))
        )
        updated = np.maximum(lookahead + step_sizes * residuals[fills].sum(axis=0), 0)
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def _round_repeats(
    fills: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pattern], list[int]]:
    """Round counts down, then up in order of largest remainder while enough pieces remain."""
    remaining = histogram.tolist()
    support = np.flatnonzero(repeats)
    floors, fractions = np.divmod(repeats[support], 1)
    requests = [
        *zip(support, floors.astype(int)),
        *((fill, 1) for fill in support[np.argsort(-fractions)]),
    ]
    allocations = Counter()
    for fill, requested in requests:
        runs = tuple(Counter(filter(None, fills[:, fill].tolist())).items())
        allocated = min(
            int(requested),
            *(remaining[length] // n_pieces for length, n_pieces in runs)
        )
        allocations[runs] += allocated
        for length, n_pieces in runs:
            remaining[length] -= allocated * n_pieces
    return [
        Pattern(runs, count) for runs, count in allocations.items() if count
    ], remaining


def _best_fit_decreasing(histogram: list[int], capacity: int) -> list[Pattern]:
    """Run best-fit-decreasing bin packing, updating identical sequences as a batch."""
    patterns_by_space: dict[int, list[Pattern]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(free_space: int, runs: tuple, repeats: int) -> None:
        if repeats:
            patterns_by_space[free_space].append(Pattern(runs, repeats))
            bisect.insort(free_spaces, free_space)

    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_fit_idx = bisect.bisect_left(free_spaces, length)
            is_new = best_fit_idx == len(free_spaces)
            free_space = capacity if is_new else free_spaces.pop(best_fit_idx)
            runs, repeats = (
                ((), remaining) if is_new else patterns_by_space[free_space].pop()
            )
            per_sequence = min(free_space // length, remaining)
            n_sequences = min(repeats, remaining // per_sequence)
            add_pattern(
                free_space - per_sequence * length,
                (*runs, (length, per_sequence)),
                n_sequences,
            )
            add_pattern(free_space, runs, 0 if is_new else repeats - n_sequences)
            remaining -= per_sequence * n_sequences
    return [
        pattern
        for free_space in sorted(patterns_by_space)
        for pattern in patterns_by_space[free_space]
    ]
