"""Branch-and-bound pruning of dense boxes to the cells that may hold their maximum-weight ball.

The number of boxes is bounded, so the rows per box grow with the table. A dense box is therefore
split into cells, and a scan that shuffles no points computes lower and upper bounds on each cell's
ball weights. Cells whose upper bound is below another cell's lower bound are pruned, and the rest
are split again. Exact weights are then computed for the remaining candidates.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ambit.kernels.blocks import Batches, column_to_matrix, column_to_numpy
from ambit.kernels.geometry import ball_sums, box_distance_bounds, detour_limit

# The extra scans cost more than they save unless some box has more points than this.
CROWDED_ROWS = 65_536
# A shortlist is split while it has more points than this, into cells averaging CELL_ROWS or more.
SHORT_ROWS = 4_096
CELL_ROWS = 16
SPLITS_PER_SCAN = 8
MAX_SPLITS = 60
# Maximum total number of cell coordinates in one scan.
MAX_CELL_VALUES = 500_000


class Shortlist(NamedTuple):
    """Candidate ``cells`` of a box bisected ``depth`` times, holding ``n_rows`` points in total.

    Each bit of a cell id encodes which side of the corresponding split the cell is on.
    """

    low: np.ndarray
    high: np.ndarray
    n_rows: int
    depth: int = 0
    cells: np.ndarray = np.zeros(1, np.int64)

    def locate(self, x: np.ndarray) -> np.ndarray:
        """Return the index into ``cells`` for each point in the box, or -1 if it was pruned."""
        cell_ids, _, _ = self._descend(
            x.shape[1], lambda _, axis, midpoint: x[axis] > midpoint
        )
        cell_idx = np.searchsorted(self.cells, cell_ids).clip(max=self.cells.size - 1)
        return np.where(self.cells[cell_idx] == cell_ids, cell_idx, -1)

    def corners(self) -> tuple[np.ndarray, np.ndarray]:
        return self._descend(
            self.cells.size, lambda bit, *_: self.cells >> bit & 1 == 1
        )[1:]

    def split(self, max_cells: int) -> "Shortlist | None":
        """Subdivide the cells, or return None if that would not justify another scan."""
        growth_factor = min(max_cells, self.n_rows // CELL_ROWS) // self.cells.size
        n_splits = min(
            growth_factor.bit_length() - 1, SPLITS_PER_SCAN, MAX_SPLITS - self.depth
        )
        if self.n_rows <= SHORT_ROWS or n_splits < 2:
            return None
        cells = np.add.outer(self.cells << n_splits, np.arange(1 << n_splits)).ravel()
        return self._replace(depth=self.depth + n_splits, cells=cells)

    def _descend(
        self, n: int, is_above: Callable
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        low = self.low.repeat(n, axis=1)
        high = self.high.repeat(n, axis=1)
        cells = np.zeros(n, np.int64)
        widths = (self.high / 2 - self.low / 2).ravel()
        for bit in reversed(range(self.depth)):
            axis = widths.argmax()
            widths[axis] /= 2
            midpoint = low[axis] / 2 + high[axis] / 2
            above = is_above(bit, axis, midpoint)
            low[axis, above], high[axis, ~above] = midpoint[above], midpoint[~above]
            cells = 2 * cells + above
        return cells, low, high


class BallSearch(NamedTuple):
    """State of a search for the maximum-weight ball of ``radius`` centered on a point in ``box``.

    Only the boxes in ``targets`` can contribute different weights to different balls.
    """

    question: int
    box: int
    targets: np.ndarray
    radius: float
    shortlist: Shortlist


# Keyed by (question id, box id).
Shortlists = dict[tuple[int, int], Shortlist]
# Takes a question id and points, and returns a mask of the points that count toward its weights.
Counts = Callable[[int, np.ndarray], np.ndarray]


def build_shortlists(
    points: DataFrame, searches: list[BallSearch], target_filter: Counts
) -> Shortlists:
    """Build shortlists that retain every maximum-weight ball of their boxes, including ties.

    ``points`` has ``box``, ``v`` and ``weight``. Boxes that are not worth splitting are omitted.
    """
    shortlists = {}
    has_dense_box = any(search.shortlist.n_rows > CROWDED_ROWS for search in searches)
    while has_dense_box and searches:
        max_cells = MAX_CELL_VALUES // (len(searches) * len(searches[0].shortlist.low))
        refined = (
            search._replace(shortlist=search.shortlist.split(max_cells))
            for search in searches
        )
        if searches := [search for search in refined if search.shortlist]:
            searches = list(
                map(
                    _prune,
                    searches,
                    _compute_cell_stats(points, searches, target_filter),
                )
            )
            shortlists |= {
                (search.question, search.box): search.shortlist for search in searches
            }
    return shortlists


def _prune(search: BallSearch, cell_stats: np.ndarray) -> BallSearch:
    n_rows, lower_bounds, upper_bounds = cell_stats
    keep_mask = (n_rows > 0) & (upper_bounds >= lower_bounds[n_rows > 0].max())
    updates = {
        "cells": search.shortlist.cells[keep_mask],
        "n_rows": int(n_rows[keep_mask].sum()),
    }
    return search._replace(shortlist=search.shortlist._replace(**updates))


def _compute_cell_stats(
    points: DataFrame, searches: list[BallSearch], target_filter: Counts
) -> list[np.ndarray]:
    """Return the point count and the lower and upper ball-weight bounds per search and cell.

    The bounds exclude weight that is common to all balls of a search.
    """
    end_offsets = np.cumsum([search.shortlist.cells.size for search in searches])

    def aggregate_partition(batches: Batches) -> Batches:
        totals = np.zeros((3, end_offsets[-1]), np.int64)
        corners = [search.shortlist.corners() for search in searches]
        for batch in batches:
            x, boxes, weights = (
                column_to_matrix(batch),
                column_to_numpy(batch, "box"),
                column_to_numpy(batch, "weight"),
            )
            target_masks = {
                question: target_filter(question, x)
                for question in {s.question for s in searches}
            }
            for search, cell_corners, search_totals in zip(
                searches, corners, np.split(totals, end_offsets, axis=1)
            ):
                cell_idx = search.shortlist.locate(x[:, boxes == search.box])
                search_totals[0] += np.bincount(
                    cell_idx[cell_idx >= 0], minlength=search_totals.shape[1]
                )
                is_target = target_masks[search.question] & np.isin(
                    boxes, search.targets
                )
                search_totals[1:] += _compute_weight_bounds(
                    *cell_corners, x[:, is_target], weights[is_target], search.radius
                )
        nonzero_cells = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [nonzero_cells, *totals[:, nonzero_cells]],
            names=["cell", "n_rows", "least", "most"],
        )

    partial_sums = points.mapInArrow(
        aggregate_partition, "cell bigint, n_rows bigint, least bigint, most bigint"
    )
    cells, *sums = (
        partial_sums.groupBy("cell").sum("n_rows", "least", "most").toArrow().columns
    )
    cell_stats = np.zeros((3, end_offsets[-1]), np.int64)
    cell_stats[:, cells.to_numpy()] = [column.to_numpy() for column in sums]
    return np.split(cell_stats, end_offsets[:-1], axis=1)


def _compute_weight_bounds(
    low: np.ndarray, high: np.ndarray, x: np.ndarray, weights: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return lower and upper ball-weight bounds per cell, excluding weight common to all cells.

    A ball centered in a cell contains a smaller ball around the cell's midpoint and is contained
    in a larger one.
    """
    min_dist, max_dist = box_distance_bounds(
        low.min(axis=1)[:, None], high.max(axis=1)[:, None], x, x
    )
    is_boundary = (min_dist <= radius) & (max_dist > radius)
    midpoints = low / 2 + high / 2
    outer_radius = detour_limit(
        radius + float(box_distance_bounds(low, high, midpoints, midpoints)[1].max())
    )
    radii = 2 * radius - outer_radius, outer_radius
    return [
        ball_sums(midpoints, x[:, is_boundary], weights[is_boundary], ball_radius)
        for ball_radius in radii
    ]
