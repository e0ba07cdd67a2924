"""Reference implementations of the clustering algorithms, using a full distance matrix."""

import itertools
from typing import NamedTuple

import numpy as np


def distance_matrix(a, b) -> np.ndarray:
    a, b = np.asarray(a, dtype=float), np.asarray(b, dtype=float)
    return np.sqrt(sum((a[:, [axis]] - b[:, axis]) ** 2 for axis in range(a.shape[1])))


class RadiusGuess(NamedTuple):
    radius: float
    chosen: list[int]
    uncovered: int


def greedy_steps(distances, weights, k, ball_radius, cover_radius):
    """Yield (center index, ball weight, newly covered weight, uncovered weight) for each step."""
    uncovered = np.array(weights, dtype=np.int64)
    for _ in range(k):
        if not uncovered.any():
            return
        ball_weights = (distances <= ball_radius) @ uncovered
        center = int(ball_weights.argmax())
        weight_before = int(uncovered.sum())
        uncovered[distances[center] <= cover_radius] = 0
        yield center, int(ball_weights[center]), weight_before - int(
            uncovered.sum()
        ), int(uncovered.sum())


def guesses(vectors, weights, k, z, alpha=0) -> list[RadiusGuess]:
    distances = distance_matrix(vectors, vectors)
    m = k + z + 1
    radius = distances[np.triu_indices(m, 1)].min() / 2 if len(distances) >= m else 0.0
    attempts = []
    while True:
        radii = (1 + 2 * alpha) * radius, (3 + 4 * alpha) * radius
        steps = list(greedy_steps(distances, weights, k, *radii))
        attempts.append(
            RadiusGuess(
                float(radius), [s[0] for s in steps], steps[-1][3] if steps else 0
            )
        )
        if attempts[-1].uncovered <= z:
            return attempts
        radius = 2 * radius or distances[distances > 0].min() / 2


def summarize_search(attempts: list[RadiusGuess]) -> tuple[float, float, int]:
    return attempts[0].radius, attempts[-1].radius, len(attempts)


def farthest_first(vectors, size) -> list[int]:
    center_indices = []
    min_distances = np.full(len(vectors), np.inf)
    for _ in range(size):
        center_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, distance_matrix([vectors[center_indices[-1]]], vectors)[0]
        )
    return center_indices


def build_coreset(points: list[tuple], size: int) -> list[tuple]:
    """Reduce (id, vector, weight) tuples to a weighted coreset of ``size`` such tuples."""
    vectors = np.array([v for _, v, _ in points])
    center_indices = farthest_first(vectors, size)
    labels = distance_matrix(vectors, vectors[center_indices]).argmin(axis=1)
    weights = [0] * size
    for label, (_, _, weight) in zip(labels, points, strict=True):
        weights[label] += weight
    return [
        (*points[index][:2], weight)
        for index, weight in zip(center_indices, weights, strict=True)
    ]


def assign_dense_zones(vectors, radius, min_points, min_fraction):
    """Yield each point's index, whether it is dense, and its zone's lowest dense index or None."""
    distances = distance_matrix(vectors, vectors)
    neighbor_counts = (distances <= radius).sum(axis=1)
    is_dense = (neighbor_counts >= min_points) & (
        neighbor_counts / len(distances) >= min_fraction
    )
    dense_distances = np.where(is_dense & (distances <= radius), distances, np.inf)
    labels = np.arange(len(distances))
    while True:
        new_labels = np.where(dense_distances < np.inf, labels, len(labels)).min(axis=1)
        if (new_labels == labels)[is_dense].all():
            break
        labels = new_labels
    for index, nearest in enumerate(dense_distances.argmin(axis=1)):
        in_zone = dense_distances[index, nearest] < np.inf
        yield index, bool(is_dense[index]), int(labels[nearest]) if in_zone else None


def mean_silhouettes(vectors, labels) -> dict:
    distances = distance_matrix(vectors, vectors)
    clusters = np.unique(labels).tolist()

    def compute_silhouette(index: int) -> float:
        intra_distances = distances[index, labels == labels[index]]
        inter_means = [
            distances[index, labels == c].mean() for c in clusters if c != labels[index]
        ]
        if intra_distances.size == 1 or not inter_means:
            return 0.0
        a = intra_distances.sum() / (intra_distances.size - 1)
        b = min(inter_means)
        return (b - a) / (max(a, b) or 1)

    return {
        c: np.mean([*map(compute_silhouette, np.flatnonzero(labels == c))])
        for c in clusters
    }


def _radius_excluding_outliers(distances: np.ndarray, weights, z: int) -> float:
    order = np.argsort(-distances)
    is_inlier = np.cumsum(np.broadcast_to(weights, distances.shape)[order]) > z
    return float(distances[order][is_inlier][0]) if is_inlier.any() else 0.0


def compute_objective(vectors, centers, z, weights=1) -> float:
    return _radius_excluding_outliers(
        distance_matrix(vectors, centers).min(axis=1), weights, z
    )


def optimum(vectors, k, z, weights=1) -> float:
    """Find the optimal objective by exhaustive search. Only feasible for a few dozen points."""
    distances = distance_matrix(vectors, vectors)
    center_sets = itertools.combinations(range(len(distances)), min(k, len(distances)))
    return min(
        _radius_excluding_outliers(distances[list(centers)].min(axis=0), weights, z)
        for centers in center_sets
    )


def optimum_at_least(vectors, k, z, weights=1) -> float:
    """Return a lower bound on the optimal radius.

    A radius is infeasible if the greedy cover fails at it, or if there is a large enough set of
    points such that no ball centered on an input point contains two of them.
    """
    distances = distance_matrix(vectors, vectors)
    weights = np.broadcast_to(weights, len(distances))

    def is_infeasible(radius: float) -> bool:
        steps = list(greedy_steps(distances, weights, k, radius, 3 * radius))
        in_ball = distances <= radius
        unused = weights > 0
        outlier_weight = 0
        density_order = np.argsort(in_ball.sum(axis=1))
        while unused.any() and outlier_weight <= z:
            eligible, independent_set = unused.copy(), []
            while eligible.any():
                independent_set.append(density_order[eligible[density_order]][0])
                eligible &= ~in_ball[in_ball[independent_set[-1]]].any(axis=0)
            if len(independent_set) <= k:
                break
            unused[independent_set] = False
            outlier_weight += np.sort(weights[independent_set])[:-k].sum()
        return outlier_weight > z or bool(steps) and steps[-1][3] > z

    radii = np.unique(distances)
    low, high = 0, radii.size - 1
    while low < high:
        middle = (low + high) // 2
        low, high = (
            (middle + 1, high) if is_infeasible(radii[middle]) else (low, middle)
        )
    return float(radii[low])
