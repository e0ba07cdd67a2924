"""Gradient-boosted decision trees with logistic loss.

The trees are oblivious: all nodes at a level share the same split, so evaluating a tree on a batch
takes only a few array comparisons.
"""

from dataclasses import dataclass

import numpy as np

N_BINS = 32
L2_PENALTY = 2.0
FEATURE_FRACTION = 0.4
ROWS_PER_TREE = 5_000


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's per-level split features and thresholds, and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Predict log-odds for ``inputs`` of shape (n_features, n_samples)."""
        scores = np.zeros(inputs.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            scores += leaves.take(_leaf_indices(inputs, features, thresholds))
        return scores


def fit_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 5,
    learning_rate: float = 0.25,
) -> BoostedTrees:
    """Fit each tree with a Newton step, sampling examples in proportion to gradient magnitude."""
    rng = np.random.default_rng(0)
    edges = [_bin_edges(values) for values in inputs]
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, inputs)], np.uint8)
    scores, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probs = 0.5 + 0.5 * np.tanh(scores / 2)
        gradients = labels - probs
        hessians = probs * (1 - probs)
        magnitudes = np.abs(gradients) + 1e-9
        sample_probs = np.minimum(ROWS_PER_TREE * magnitudes / magnitudes.sum(), 1)
        sample = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_subset = rng.permutation(len(inputs))[
            : max(int(FEATURE_FRACTION * len(inputs)), depth)
        ]
        weighted = (
            gradients[sample] / sample_probs[sample],
            hessians[sample] / sample_probs[sample],
        )
        split_features, split_bins, leaves = _grow_tree(
            binned[feature_subset][:, sample], *weighted, depth
        )
        features = feature_subset[split_features]
        thresholds = np.array(
            [
                edges[feature][split_bin]
                for feature, split_bin in zip(features, split_bins)
            ]
        )
        scores += learning_rate * leaves.take(
            _leaf_indices(inputs, features, thresholds)
        )
        trees.append((features, thresholds, learning_rate * leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _leaf_indices(
    inputs: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf = np.zeros(inputs.shape[1], np.uint8)
    for feature, threshold in zip(features, thresholds):
        leaf += leaf
        leaf += (inputs[feature] > threshold).view(np.uint8)
    return leaf


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges from the quantiles of all values and of the distinct values."""
    fractions = np.arange(N_BINS // 2) / (N_BINS // 2)
    sorted_arrays = np.sort(values), np.unique(values)
    quantiles = [array[(fractions * len(array)).astype(int)] for array in sorted_arrays]
    edges = np.unique(quantiles)[: N_BINS - 1]
    return np.pad(edges, (0, N_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[list[int], list[int], np.ndarray]:
    """Return the highest-gain feature and bin at each level, and the Newton step for each leaf."""
    leaf, split_features, split_bins = np.zeros(len(gradients), np.intp), [], []
    for level in range(depth):
        histogram_indices = leaf * N_BINS + binned
        grad_sum, hess_sum = (
            np.array(
                [
                    np.bincount(row, weights, N_BINS << level)
                    for row in histogram_indices
                ]
            )
            .reshape(len(binned), -1, N_BINS)
            .cumsum(axis=2)
            for weights in (gradients, hessians)
        )
        left_gain = grad_sum**2 / (hess_sum + L2_PENALTY)
        right_gain = (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + L2_PENALTY
        )
        feature, split_bin = divmod(
            int((left_gain + right_gain).sum(axis=1).argmax()), N_BINS
        )
        leaf = 2 * leaf + (binned[feature] > split_bin)
        split_features.append(feature)
        split_bins.append(split_bin)
    grad_sum, hess_sum = (
        np.bincount(leaf, weights, 1 << depth) for weights in (gradients, hessians)
    )
    return split_features, split_bins, grad_sum / (hess_sum + L2_PENALTY)
