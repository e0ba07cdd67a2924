"""Exact neighbour searches between two blocks of points.

Every floating-point operation in the distance computation is monotonic. Applying the same
operations to the corners of two bounding boxes therefore bounds all distances between their
points, with no tolerance needed.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np

from ambit.kernels.blocks import Block

# A search stops splitting and switches to brute force at this many queries or pairs.
LEAF_QUERIES = 16
LEAF_PAIRS = 65_536
# Above this dimension, box pruning costs more than it saves, so a matrix product screens the pairs.
MAX_LOW_DIMENSION = 16
SCREENED_PAIRS = 400_000

# Stop searching for well-separated sets after this many in a row are too small to raise the bound.
SCATTER_MISSES = 8

# Conservative error bounds for a computed distance. The absolute term covers underflow in squares.
RELATIVE_ERROR = 1e-9
ABSOLUTE_ERROR = 1e-150


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the pairwise distance matrix between the points of ``a`` and ``b``."""
    total = a[0][:, None] - b[0]
    total *= total
    diff = np.empty_like(total)
    for axis in range(1, len(a)):
        np.subtract(a[axis][:, None], b[axis], out=diff)
        diff *= diff
        total += diff
    return np.sqrt(total, out=total)


def _norm(components: np.ndarray) -> np.ndarray:
    # Use the built-in sum because np.sum does not guarantee summation in coordinate order.
    return np.sqrt(sum(components * components))


def _screened_pairs(
    queries: np.ndarray, targets: np.ndarray, needs_exact: Callable[..., np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``_candidate_pairs``, but yield lower bounds where ``needs_exact`` is false."""
    left = queries - queries[:, :1]
    right = targets - queries[:, :1]
    left_sq, right_sq = (np.einsum("ij,ij->j", side, side) for side in (left, right))
    columns = np.arange(right_sq.size)
    step = SCREENED_PAIRS // max(right_sq.size, 1) + 1
    for start in range(0, left_sq.size if right_sq.size else 0, step):
        rows = np.arange(start, min(start + step, left_sq.size))
        with np.errstate(invalid="ignore", over="ignore"):
            tolerance = (
                RELATIVE_ERROR * (left_sq[rows].max() + right_sq) + ABSOLUTE_ERROR**2
            )
            upper = -2 * left[:, rows].T @ right
            upper += left_sq[rows, None]
            upper += right_sq + tolerance
            lower = upper - 2 * tolerance
            np.sqrt(np.fmax(lower, 0, out=lower), out=lower)
            np.sqrt(np.fmin(upper, math.inf, out=upper), out=upper)
        i, j = np.divmod(np.flatnonzero(needs_exact(lower, upper)), right_sq.size)
        if i.size:
            diffs = (a[i + start] - b[j] for a, b in zip(queries, targets, strict=True))
            lower[i, j] = np.sqrt(sum(diff * diff for diff in diffs))
        yield rows, columns, lower


def box_distance_bounds(
    low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum distance between a point in box a and a point in box b."""
    diff_ab, diff_ba = low_a - high_b, low_b - high_a
    return _norm(np.maximum(np.maximum(diff_ab, diff_ba), 0)), _norm(
        np.minimum(diff_ab, diff_ba)
    )


def detour_limit(length: float) -> float:
    """Return the triangle inequality bound for a two-segment path, allowing for rounding error."""
    limit = length * (1 + RELATIVE_ERROR) + ABSOLUTE_ERROR
    return math.sqrt(limit * limit)


def _candidate_pairs(
    queries: np.ndarray,
    targets: np.ndarray,
    is_candidate: Callable[..., np.ndarray],
    needs_exact: Callable[..., np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, target indices and their distances, in small blocks.

    Queries are split in half recursively. For each half,
    ``is_candidate(rows, columns, lower, upper)`` receives distance bounds for the remaining targets
    and returns a mask of those to keep. In high dimensions, a distance is exact only where
    ``needs_exact`` flags its bounds as inconclusive.
    """
    if len(queries) > MAX_LOW_DIMENSION:
        yield from _screened_pairs(queries, targets, needs_exact)
        return
    queries = np.ascontiguousarray(queries)
    targets = np.ascontiguousarray(targets)
    stack = [(np.arange(queries.shape[1]), np.arange(targets.shape[1]))]
    while stack:
        rows, columns = stack.pop()
        block = queries.take(rows, axis=1)
        candidates = targets.take(columns, axis=1)
        low = block.min(axis=1, keepdims=True)
        high = block.max(axis=1, keepdims=True)
        columns = columns[
            is_candidate(
                rows, columns, *box_distance_bounds(low, high, candidates, candidates)
            )
        ]
        if columns.size == 0:
            continue
        if rows.size <= LEAF_QUERIES or rows.size * columns.size <= LEAF_PAIRS:
            yield rows, columns, distances(block, targets.take(columns, axis=1))
        else:
            middle = rows.size // 2
            rows = rows[np.argpartition(block[(high - low).argmax()], middle)]
            stack += [(rows[:middle], columns), (rows[middle:], columns)]


def sum_masked_weights(mask: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the weights of the true columns in each row of a boolean matrix."""
    return np.einsum("ij,j->i", mask, weights)


def ball_sums(
    queries: np.ndarray, targets: np.ndarray, weights: np.ndarray, radius: float
) -> np.ndarray:
    """Return the total weight of the targets within ``radius`` (inclusive) of each query."""
    sums = np.zeros(queries.shape[1], dtype=np.int64)

    def accumulate_and_prune(rows, columns, lower, upper):
        enclosed = upper <= radius
        if enclosed.any():
            sums[rows] += weights[columns[enclosed]].sum()
        return (lower <= radius) & ~enclosed

    def needs_exact(lower, upper):
        return (lower <= radius) & (upper > radius)

    for rows, columns, dists in _candidate_pairs(
        queries, targets, accumulate_and_prune, needs_exact
    ):
        sums[rows] += sum_masked_weights(dists <= radius, weights[columns])
    return sums


def find_pairs_within_radius(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, target indices and distances for pairs within ``radius`` (inclusive)."""

    def is_candidate(rows, columns, lower, upper):
        return lower <= radius

    def needs_exact(lower, upper):
        return lower <= radius

    for rows, columns, dists in _candidate_pairs(
        queries, targets, is_candidate, needs_exact
    ):
        i, j = np.nonzero(dists <= radius)
        yield rows[i], columns[j], dists[i, j]


def find_two_nearest(
    queries: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's nearest target index (lowest on ties) and its two smallest distances."""
    n = queries.shape[1]
    nearest_idx = np.empty(n, dtype=np.intp)
    nearest_dist = np.empty(n)
    second_dist = np.empty(n)

    def is_candidate(rows, columns, lower, upper):
        return lower <= (np.partition(upper, 1)[1] if upper.size > 1 else math.inf)

    def needs_exact(lower, upper):
        kth = min(upper.shape[1] - 1, 1)
        return lower <= np.partition(upper, kth, axis=1)[:, [kth]]

    for rows, columns, dists in _candidate_pairs(
        queries, targets, is_candidate, needs_exact
    ):
        best = (np.arange(rows.size), dists.argmin(axis=1))
        nearest_idx[rows], nearest_dist[rows] = columns[best[1]], dists[best]
        dists[best] = math.inf
        second_dist[rows] = dists.min(axis=1)
    return nearest_idx, nearest_dist, second_dist


def farthest(
    queries: np.ndarray, targets: np.ndarray, min_distance: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's farthest target index (lowest on ties) and its distance.

    Results are only guaranteed where that distance is at least ``min_distance``.
    """
    farthest_idx = np.zeros(queries.shape[1], dtype=np.intp)
    max_dist = np.zeros(queries.shape[1])

    def is_candidate(rows, columns, lower, upper):
        return upper >= max(lower.max(), min_distance)

    def needs_exact(lower, upper):
        return upper >= lower.max(axis=1, keepdims=True)

    for rows, columns, dists in _candidate_pairs(
        queries, targets, is_candidate, needs_exact
    ):
        farthest_idx[rows], max_dist[rows] = columns[dists.argmax(axis=1)], dists.max(
            axis=1
        )
    return farthest_idx, max_dist


def approx_farthest_pair(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Return two points that are at least half the diameter apart, and their distance."""
    endpoints = [0]
    for _ in range(3):
        dists = distances(x[:, endpoints[-1:]], x)[0]
        endpoints.append(dists.argmax())
    return x[:, endpoints[-2:]], float(dists.max())


def find_closest_distinct_pair(
    queries: Block, targets: Block, max_distance: float = math.inf
) -> tuple[float, int, int] | None:
    """Return the minimum positive distance up to ``max_distance`` and its lowest id pair."""
    best = (max_distance, math.inf, math.inf)

    def is_candidate(rows, columns, lower, upper):
        return (lower <= best[0]) & (upper > 0)

    def needs_exact(lower, upper):
        return lower <= upper.min(where=lower > 0, initial=math.inf)

    for rows, columns, dists in _candidate_pairs(
        queries.x, targets.x, is_candidate, needs_exact
    ):
        min_dist = dists.min(where=dists > 0, initial=math.inf)
        i, j = np.nonzero(dists == min_dist)
        if i.size:
            min_ids, max_ids = np.sort(
                [queries.ids[rows[i]], targets.ids[columns[j]]], axis=0
            )
            first = np.lexsort((max_ids, min_ids))[0]
            best = min(
                best, (float(min_dist), int(min_ids[first]), int(max_ids[first]))
            )
    return None if best[1] == math.inf else best


def uncoverable_weight(
    low: np.ndarray,
    high: np.ndarray,
    weights: np.ndarray,
    k: int,
    radius: float,
    enough: int,
) -> int:
    """Return a lower bound on the weight of the boxes that any ``k`` disks leave uncovered.

    A disk intersects at most one box in a set whose boxes are more than a diameter apart. Such
    well-separated sets are extracted greedily, and each contributes all but its ``k`` largest
    weights. Stops early once the bound exceeds ``enough``.
    """
    diameter = detour_limit(2 * radius)
    uncovered_weight = 0
    misses = 0
    unused = np.ones(weights.size, dtype=bool)
    while uncovered_weight <= enough and misses < SCATTER_MISSES:
        candidates, separated = np.flatnonzero(unused), []
        while candidates.size and len(separated) <= k + enough:
            separated.append(candidates[0])
            idx = candidates[:1]
            lower, _ = box_distance_bounds(
                low[:, idx], high[:, idx], low[:, candidates], high[:, candidates]
            )
            candidates = candidates[lower > diameter]
        unused[separated] = False
        uncovered_weight += int(np.sort(weights[separated])[:-k].sum())
        misses = misses + 1 if len(separated) <= k else 0
    return uncovered_weight


def partition_into_cells(x: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield point indices in cells of at most ``size`` points, keeping adjacent cells together."""
    stack = [np.arange(x.shape[1])]
    while stack:
        rows = stack.pop()
        if rows.size <= size:
            yield rows
        else:
            cell = x.take(rows, axis=1)
            stack += np.array_split(
                rows[np.argsort(cell[cell.std(axis=1).argmax()])], 2
            )


def has_min_neighbours_in_cell(
    x: np.ndarray, radius: float, company: int, cell_size: int = 128
) -> np.ndarray:
    """Flag points with at least ``company`` other points within ``radius`` in the same cell."""
    is_dense = np.empty(x.shape[1], dtype=bool)
    for rows in partition_into_cells(x, cell_size):
        cell = x.take(rows, axis=1)
        is_dense[rows] = (
            np.count_nonzero(distances(cell, cell) <= radius, axis=1) > company
        )
    return is_dense


def pool_weights(block: Block, bucket_weight: int, cell_size: int = 16) -> Block:
    """Group nearby points into buckets of about ``bucket_weight`` and sample one point from each.

    The sampled point takes the total weight of its bucket. Sampling is proportional to weight,
    which must be positive, so the expected weight of every ball is unchanged.
    """
    block = block.take(np.concatenate(list(partition_into_cells(block.x, cell_size))))
    bucket_ids = (np.cumsum(block.weights) - block.weights) // bucket_weight
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    rng = np.random.default_rng([bucket_weight, int(block.ids.min()) % 2**64])
    order = np.lexsort((rng.exponential(1 / block.weights), bucket_ids))
    return block.take(order[starts])._replace(
        weights=np.add.reduceat(block.weights, starts)
    )
