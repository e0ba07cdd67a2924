"""Farthest-first traversal of one block (Gonzalez, 1985)."""

import math

import numpy as np

from ambit.kernels.blocks import Block
from ambit.kernels.geometry import distances


def farthest_first_traversal(
    block: Block, num_centers: int, centers: Block | None = None
) -> dict:
    """Select ``num_centers`` centers and return columns with one entry per center.

    In each iteration, the candidate (the ``rival_*`` columns) is the point farthest from the
    centers selected so far, with ties broken by lowest index. The candidate becomes the next
    center unless ``centers`` supplies a predefined sequence.
    """
    min_dists = np.full(block.ids.size, math.inf)
    assignments = np.zeros(block.ids.size, dtype=np.intp)
    candidates = np.zeros(num_centers + 1, dtype=np.intp)
    radii = np.zeros(num_centers)
    errors = np.zeros(num_centers)
    point_weights = block.weights.astype(float)
    for i in range(num_centers):
        center = centers.x[:, i] if centers else block.x[:, candidates[i]]
        center_dists = distances(center[:, None], block.x)[0]
        np.putmask(assignments, center_dists < min_dists, i)
        np.minimum(min_dists, center_dists, out=min_dists)
        candidates[i + 1] = min_dists.argmax()
        radii[i], errors[i] = min_dists[candidates[i + 1]], np.einsum(
            "i,i", min_dists, point_weights
        )
        if radii[i] == 0:
            break

    weights = np.zeros(num_centers, dtype=np.int64)
    spreads = np.zeros(num_centers)
    np.add.at(weights, assignments, block.weights)
    np.maximum.at(spreads, assignments, min_dists)
    candidate_cols = block.take(candidates[:num_centers]).columns()
    return {
        "pick_rank": np.arange(1, num_centers + 1),
        **(centers.columns() if centers else candidate_cols),
        "weight": weights,
        "spread": spreads,
        "radius": radii,
        "total_error": errors,
        "rival_id": candidate_cols["point_id"],
        "rival_v": candidate_cols["v"],
        "rival_gap": np.append(math.inf, radii[:-1]),
    }


def compact_summary(block: Block, spreads: np.ndarray, max_spread: float) -> dict:
    """Merge summary entries, each of which represents points within its ``spreads`` radius.

    In descending order of spread, each entry absorbs every remaining entry whose points would
    still be within ``max_spread`` of it.
    """
    representatives, weights, new_spreads = [], [], []
    pending = np.argsort(-spreads, kind="stable")
    while pending.size:
        merged_spreads = distances(
            block.x[:, pending[:1]], block.x.take(pending, axis=1)
        )[0]
        merged_spreads += spreads[pending]
        merge_mask = merged_spreads <= max(max_spread, merged_spreads[0])
        representatives.append(pending[0])
        weights.append(block.weights[pending[merge_mask]].sum())
        new_spreads.append(merged_spreads[merge_mask].max())
        pending = pending[~merge_mask]
    return block.take(representatives).columns() | {
        "weight": weights,
        "spread": new_spreads,
    }
