"""Learn a space partition from the k-nearest-neighbour graph of a sample of unit vectors.

See Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor search"
(2020).
"""

from dataclasses import dataclass

import numpy as np

from ambit.kernels.blocks import group_indices_by_value

SAMPLE_PER_PARTITION = 24
GRAPH_DEGREE = 10
GRAPH_BLOCK = 512
SMOOTHING_STEPS = 40
SWAP_PASSES = 12
TRAINING_STEPS = 80


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions contain a vector's neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    def logits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors @ self.weights + self.biases

    def homes(self, unit_vectors: np.ndarray) -> np.ndarray:
        return self.logits(unit_vectors).argmax(axis=1)

    def log_chances(self, unit_vectors: np.ndarray) -> np.ndarray:
        logits = self.logits(unit_vectors)
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class RouterTree:
    """A two-level router: ``root`` selects a region, whose branch selects a partition within it."""

    root: Router
    branches: list[Router]

    @property
    def bounds(self) -> np.ndarray:
        """The first partition id of each region, followed by the total partition count."""
        return np.cumsum([0, *(len(branch.biases) for branch in self.branches)])

    def homes(self, unit_vectors: np.ndarray) -> np.ndarray:
        regions = self.root.homes(unit_vectors)
        parts = self.bounds[regions]
        for region, idx in group_indices_by_value(regions).items():
            parts[idx] += self.branches[region].homes(unit_vectors[idx])
        return parts

    def routes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's probe order: all partition ids by descending probability."""
        regions = zip(self.root.log_chances(unit_vectors).T, self.branches, strict=True)
        log_probs = np.hstack(
            [
                log_prior[:, None] + branch.log_chances(unit_vectors)
                for log_prior, branch in regions
            ]
        )
        return np.argsort(-log_probs, axis=1, kind="stable")


def fit_router(unit_vectors: np.ndarray) -> Router:
    """Split the k-NN graph of the distinct vectors into balanced partitions and fit a classifier.

    The graph is bisected as long as every partition keeps ``SAMPLE_PER_PARTITION`` vectors.
    """
    unit_vectors = np.unique(unit_vectors, axis=0)
    levels = max(len(unit_vectors) // SAMPLE_PER_PARTITION, 1).bit_length() - 1
    if not levels:
        return Router(np.zeros((unit_vectors.shape[1], 1)), np.zeros(1))
    unit_vectors = unit_vectors.astype(np.float32)
    neighbours = build_knn_graph(unit_vectors)
    parts = partition_graph(neighbours, levels)
    labels = np.column_stack([parts, parts[neighbours]])
    targets = np.zeros((len(unit_vectors), 1 << levels), np.float32)
    np.add.at(
        targets, (np.arange(len(unit_vectors))[:, None], labels), 1 / labels.shape[1]
    )
    return _fit_softmax(unit_vectors, targets)


def build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours, excluding itself."""
    degree = min(GRAPH_DEGREE, len(unit_vectors) - 1)
    blocks = []
    for start in range(0, len(unit_vectors), GRAPH_BLOCK):
        distances = -unit_vectors[start : start + GRAPH_BLOCK] @ unit_vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        blocks.append(np.argpartition(distances, degree - 1, axis=1)[:, :degree].copy())
    return np.concatenate(blocks)


def partition_graph(neighbours: np.ndarray, levels: int) -> np.ndarray:
    """Bisect the graph ``levels`` times, cutting few edges. Partition sizes differ by at most one.

    Uses spectral bisection: repeatedly averaging random values over neighbours approximates each
    partition's second eigenvector, which is split at its median. The cut is then refined by
    swapping nodes that have more neighbours on the other side.
    """
    rng, n = np.random.default_rng(0), len(neighbours)
    nodes = np.repeat(np.arange(n), neighbours.shape[1])
    edges = np.concatenate(
        [[nodes, neighbours.ravel()], [neighbours.ravel(), nodes]], axis=1
    )
    parts = np.zeros(n, np.intp)
    for _ in range(levels):
        edges = edges[:, parts[edges[0]] == parts[edges[1]]]
        src, dst = np.ascontiguousarray(edges)
        degrees = np.bincount(src, minlength=n)
        sizes = np.bincount(parts)
        values = rng.standard_normal(n)
        for _ in range(SMOOTHING_STEPS):
            values = (values + np.bincount(src, values[dst], n)) / (1 + degrees)
            values -= (np.bincount(parts, values) / sizes)[parts]
            values /= np.sqrt(np.bincount(parts, values**2))[parts] + 1e-30
        is_upper = _upper_half_mask(values, parts)
        for _ in range(SWAP_PASSES):
            sides = np.where(is_upper, 1.0, -1.0)
            inertia = sides * rng.uniform(0, 3, n)
            is_upper = _upper_half_mask(
                np.bincount(src, sides[dst], n) + inertia, parts
            )
        parts = 2 * parts + is_upper
    return parts


def _upper_half_mask(values: np.ndarray, parts: np.ndarray) -> np.ndarray:
    sizes = np.bincount(parts)
    ranks = np.argsort(np.lexsort((values, parts)))
    return ranks >= (np.cumsum(sizes) - sizes // 2)[parts]


def _fit_softmax(unit_vectors: np.ndarray, targets: np.ndarray) -> Router:
    """Minimise cross-entropy against each neighbourhood's partition distribution, using Adam."""
    mean = unit_vectors.mean(axis=0)
    std = float((unit_vectors - mean).std()) or 1.0
    inputs = np.column_stack(
        [(unit_vectors - mean) / std, np.ones(len(unit_vectors), np.float32)]
    )
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    lr = 0.5 / inputs.shape[1] ** 0.5
    for step in range(1, TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = inputs.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        weights -= (
            lr
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
    coefficients = weights[:-1].astype(np.float64) / std
    return Router(coefficients, weights[-1] - mean @ coefficients)
