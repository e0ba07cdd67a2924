"""Low-dimensional sketches whose distances are lower bounds on those of the original vectors.

A sketch stores a point's projection onto a few orthogonal axes, plus the norm of the residual.
The lower bound holds for any choice of axes; better axes only make it tighter.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ambit.kernels.geometry import (
    ABSOLUTE_ERROR,
    RELATIVE_ERROR,
    ball_sums,
    partition_into_cells,
    detour_limit,
    sum_masked_weights,
)

SKETCH_AXES = 37
# Sketches are compared in blocks of this many queries and targets.
CELL_QUERIES = 384
CELL_TARGETS = 1_024
# Number of axes used to prefilter targets against a cell's bounding box.
BOX_AXES = 5

# Conservative error bounds for a squared distance between float32 sketches.
# The relative term scales with their squared norms; the absolute term covers underflow.
RELATIVE_TOLERANCE = 1e-4
ABSOLUTE_TOLERANCE = 1e-30
# Above this magnitude, squared sketch values may overflow, so pruning is disabled.
MAX_MAGNITUDE = 1e17
# Integer sums are exact in float32 up to this value.
MAX_EXACT_FLOAT32_SUM = 2**24


class Sketcher(NamedTuple):
    """Projects points onto ``axes`` after subtracting ``origin`` and dividing by ``unit``."""

    origin: np.ndarray
    axes: np.ndarray
    unit: float

    @classmethod
    def fit(cls, sample: np.ndarray) -> "Sketcher":
        """Fit a sketcher to the principal axes of a sample, which may be empty."""
        sample = sample if sample.size else np.zeros((len(sample), 1))
        origin = (sample / sample.shape[1]).sum(axis=1, keepdims=True)
        centered = sample / 2 - origin / 2
        unit = float(np.abs(centered).max()) or 1.0
        axes, _, _ = np.linalg.svd(centered / unit, full_matrices=False)
        return cls(origin, np.ascontiguousarray(axes.T[:SKETCH_AXES]), unit)

    def sketch(self, x: np.ndarray) -> np.ndarray:
        with np.errstate(invalid="ignore", over="ignore"):
            x = x - self.origin
            x /= self.unit
            projection = self.axes @ x
            residual_norm = np.sqrt(
                np.maximum(_squared_norms(x) - _squared_norms(projection), 0)
            )
            return np.vstack([projection, residual_norm]).astype(np.float32)

    def ball_ceilings(
        self,
        queries: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return an upper bound on each query's ball weight, using only sketches."""
        upper_bounds = np.zeros(queries.shape[1], dtype=np.int64)
        for rows, columns, candidate_mask in self._possible_pairs(
            queries, targets, radius
        ):
            upper_bounds[rows] += _sum_masked_weights(candidate_mask, weights[columns])
        return upper_bounds

    def ball_sums(
        self,
        queries: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Compute exact ``ball_sums`` on the full vectors, using sketches to prune pairs.

        A matrix product resolves most remaining pairs. Pairs near the boundary fall back to exact
        distances.
        """
        sums = np.zeros(queries.shape[1], dtype=np.int64)
        pairs = self._possible_pairs(self.sketch(queries), self.sketch(targets), radius)
        with np.errstate(invalid="ignore", over="ignore"):
            left, right = _distance_factors(
                queries - self.origin, targets - self.origin
            )
            for rows, columns, candidate_mask in pairs:
                if not (candidates := columns[candidate_mask.any(axis=0)]).size:
                    continue
                query_block, target_block = left[rows], right[candidates]
                excess = query_block @ target_block.T
                excess -= radius * radius
                tolerance = RELATIVE_ERROR * (
                    4 * (query_block[:, -2].max() + target_block[:, -1])
                )
                inside = excess < 0
                pair_resolved = (
                    np.abs(excess, out=excess) > tolerance + ABSOLUTE_ERROR**2
                )
                resolved = pair_resolved.all(axis=1)
                sums[rows[resolved]] += _sum_masked_weights(
                    inside, weights[candidates]
                )[resolved]
                if (boundary_rows := rows[~resolved]).size:
                    target_args = targets[:, candidates], weights[candidates]
                    sums[boundary_rows] += ball_sums(
                        queries[:, boundary_rows], *target_args, radius
                    )
        return sums

    def _possible_pairs(
        self, queries: np.ndarray, targets: np.ndarray, radius: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, target indices and a mask of pairs that may be within ``radius``."""
        cutoff = detour_limit(radius) / self.unit
        if not all(
            np.abs(values).max() < MAX_MAGNITUDE
            for values in (queries, targets, cutoff)
        ):
            queries, targets, cutoff = (
                np.zeros_like(queries),
                np.zeros_like(targets),
                0.0,
            )
        cutoff_sq = cutoff * cutoff * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE
        query_sq = _squared_norms(queries)
        target_sq = _squared_norms(targets)
        left, right = _distance_factors(queries, targets, RELATIVE_TOLERANCE)
        query_coords = queries[:BOX_AXES].copy()
        target_coords = targets[:BOX_AXES].copy()
        for rows in partition_into_cells(query_coords, CELL_QUERIES):
            query_block = left[rows]
            box = query_coords[:, rows]
            diffs = target_coords - target_coords.clip(
                box.min(axis=1)[:, None], box.max(axis=1)[:, None]
            )
            tolerance = RELATIVE_TOLERANCE * (query_sq[rows].max() + target_sq)
            candidates = np.flatnonzero(_squared_norms(diffs) - tolerance <= cutoff_sq)
            for start in range(0, candidates.size, CELL_TARGETS):
                columns = candidates[start : start + CELL_TARGETS]
                yield rows, columns, query_block @ right.take(
                    columns, axis=0
                ).T <= cutoff_sq


def _distance_factors(
    a: np.ndarray, b: np.ndarray, rtol: float = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Factor the squared distance matrix into two matrices with one row per point.

    ``left @ right.T`` gives the squared distances minus ``rtol`` times the summed squared norms.
    """
    a_sq = _squared_norms(a) * (1 - rtol)
    b_sq = _squared_norms(b) * (1 - rtol)
    left = [-2 * a.T, a_sq, np.ones_like(a_sq)]
    right = [b.T, np.ones_like(b_sq), b_sq]
    return np.ascontiguousarray(np.column_stack(left)), np.ascontiguousarray(
        np.column_stack(right)
    )


def _sum_masked_weights(mask: np.ndarray, weights: np.ndarray) -> np.ndarray:
    if weights.sum() > MAX_EXACT_FLOAT32_SUM:
        return sum_masked_weights(mask, weights)
    return (mask.astype(np.float32) @ weights.astype(np.float32)).astype(np.int64)


def _squared_norms(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", x, x)
