"""Partition a point table into compact regions of bounded size.

Working on a bounded sample, the region with the most rows is repeatedly split in two. In any
dimension, dense areas get small regions and sparse outlying areas get their own. Splits are made
by group before coordinates, so small groups share a region and large groups span many.
"""

import heapq
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.functions.hashing import in_sample
from ambit.kernels.blocks import ArrowData, column_to_matrix, column_to_numpy

SAMPLES_PER_PART = 24
MIN_SAMPLE_SIZE = 2_000
REGIONS_PER_PART = 3


def sample_points(points: DataFrame, n_rows: int, n_partitions: int) -> pa.Table:
    """Collect a sample, keyed by ``group_id`` and ``point_id``, large enough to choose splits."""
    fraction = max(MIN_SAMPLE_SIZE, n_partitions * SAMPLES_PER_PART) / n_rows
    return points.filter(in_sample(fraction, "group_id", "point_id")).toArrow()


def _sort_keys(rows: ArrowData) -> np.ndarray:
    return np.vstack([column_to_numpy(rows, "group_id"), column_to_matrix(rows)])


def _choose_split(keys: np.ndarray) -> tuple[int, float] | None:
    """Return an axis and a pivot with rows on both sides, or None if all keys are equal.

    Splits at the median group if there are several, otherwise bisects the widest axis.
    """
    extent = np.ptp(keys, axis=1)
    if not extent.any():
        return None
    axis = 0 if extent[0] else extent.argmax()
    values = np.sort(keys[axis])
    # Give each side a minimum share of the rows so that outliers cannot exhaust the split budget.
    margin = values.size // (2 if axis == 0 else 50)
    pivot = min(
        max(values[0] / 2 + values[-1] / 2, values[margin]), values[-1 - margin]
    )
    return axis, pivot if pivot < values[-1] else values[values < pivot][-1]


class SplitTree(NamedTuple):
    """A k-d tree whose leaves are the regions. Axis 0 is the ``group_id``.

    Rows above a node's pivot go to node ``child + 1`` and the others to ``child``. A leaf has an
    infinite pivot and is its own child.
    """

    dimension: int
    axis: np.ndarray
    pivot: np.ndarray
    child: np.ndarray

    @classmethod
    def fit(cls, sample: pa.Table, n_partitions: int) -> "SplitTree":
        """Split until no region holds more than ``1 / n_partitions`` of the sample.

        ``sample`` comes from ``sample_points``. Sparse regions add to the region count, which is
        capped at ``REGIONS_PER_PART * n_partitions``.
        """
        keys = _sort_keys(sample)
        nodes = [(0, math.inf, 0)]
        leaf_heap = [(-sample.num_rows, 0, np.arange(sample.num_rows))]
        while leaf_heap and len(nodes) < 2 * REGIONS_PER_PART * n_partitions - 1:
            _, node, row_idx = heapq.heappop(leaf_heap)
            if row_idx.size * n_partitions <= sample.num_rows:
                break
            if split := _choose_split(keys[:, row_idx]):
                axis, pivot = split
                nodes[node], above = (axis, pivot, len(nodes)), keys[
                    axis, row_idx
                ] > pivot
                for child_rows in (row_idx[~above], row_idx[above]):
                    heapq.heappush(
                        leaf_heap, (-child_rows.size, len(nodes), child_rows)
                    )
                    nodes.append((0, math.inf, len(nodes)))
        return cls(len(keys) - 1, *map(np.array, zip(*nodes, strict=True)))

    def locate(self, rows: ArrowData) -> np.ndarray:
        """Return the region of each row."""
        keys = _sort_keys(rows)
        row_idx = np.arange(rows.num_rows)
        nodes = np.zeros(rows.num_rows, dtype=np.intp)
        while (self.child[nodes] != nodes).any():
            nodes = self.child[nodes] + (
                keys[self.axis[nodes], row_idx] > self.pivot[nodes]
            )
        return nodes

    def leaf_places(self) -> np.ndarray:
        """Return each region's rank in left-to-right order, which keeps adjacent regions close."""
        ranks = np.zeros_like(self.child)
        stack = [0]
        next_rank = 0
        while stack:
            node = stack.pop()
            if self.child[node] == node:
                ranks[node], next_rank = next_rank, next_rank + 1
            else:
                stack += [self.child[node] + 1, self.child[node]]
        return ranks

    def search(
        self, indices: np.ndarray, should_visit: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the tree for each item, visiting nodes where ``should_visit(indices, nodes)``.

        Returns parallel arrays with the item index and region of each leaf that is reached.
        """
        nodes = np.zeros_like(indices)
        leaf_matches = [np.empty((2, 0), dtype=np.intp)]
        while indices.size:
            visit_mask = should_visit(indices, nodes)
            indices = indices[visit_mask]
            nodes = nodes[visit_mask]
            is_leaf = self.child[nodes] == nodes
            leaf_matches.append([indices[is_leaf], nodes[is_leaf]])
            indices = indices[~is_leaf].repeat(2)
            nodes = np.add.outer(self.child[nodes[~is_leaf]], [0, 1]).ravel()
        items, regions = np.hstack(leaf_matches)
        return items, regions

    def label(self, points: DataFrame) -> DataFrame:
        """Add the ``region`` column."""

        @F.arrow_udf("int")
        def assign_region(group_id: pa.Array, v: pa.Array) -> pa.Array:
            return pa.array(
                self.locate(pa.table({"group_id": group_id, "v": v})), pa.int32()
            )

        return points.withColumn("region", assign_region("group_id", "v"))

    def fold(
        self, regions: np.ndarray, values: np.ndarray, reducer: np.ufunc, identity
    ) -> np.ndarray:
        """Aggregate region values bottom-up into one per node. The last axis indexes the nodes."""
        aggregates = np.full(
            (self.child.size, *values.shape[:-1]), identity, dtype=values.dtype
        )
        reducer.at(aggregates, regions, values.T)
        for node in np.flatnonzero(self.pivot < math.inf)[::-1]:
            aggregates[node] = reducer(
                aggregates[self.child[node]], aggregates[self.child[node] + 1]
            )
        return np.ascontiguousarray(aggregates.T)
