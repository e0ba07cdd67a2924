"""Conversion of points between Arrow and NumPy. Coordinate matrices have one row per axis."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowData = pa.Table | pa.RecordBatch
Batches = Iterable[pa.RecordBatch]


class Block(NamedTuple):
    """A block of weighted points. Kernels break ties in favour of the lowest index."""

    ids: np.ndarray
    x: np.ndarray
    weights: np.ndarray

    def take(self, indexer) -> "Block":
        """Select points by boolean mask, slice or list of indices."""
        return Block(self.ids[indexer], self.x[:, indexer], self.weights[indexer])

    def columns(self) -> dict:
        """Return the ``point_id`` and ``v`` columns for output to Spark."""
        return {"point_id": self.ids, "v": matrix_to_arrow(self.x)}


def column_to_numpy(rows: ArrowData, name: str) -> np.ndarray:
    return rows.column(name).to_numpy(zero_copy_only=False)


def not_null_mask(rows: ArrowData, name: str) -> np.ndarray:
    """Return a boolean mask of the non-null values in a column."""
    return rows.column(name).is_valid().to_numpy(zero_copy_only=False)


def column_to_matrix(
    rows: ArrowData, name: str = "v", dimension: int = -1
) -> np.ndarray:
    """Convert a vector column to a (dimension, rows) matrix. Empty input requires ``dimension``."""
    flat = pc.list_flatten(rows.column(name)).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(flat.reshape(rows.num_rows, dimension).T)


def matrix_to_arrow(x: np.ndarray) -> pa.Array:
    """Convert a coordinate matrix to an Arrow list array. Inverse of ``column_to_matrix``."""
    dimension, n = x.shape
    return pa.ListArray.from_arrays(
        np.arange(n + 1, dtype=np.int32) * dimension, x.T.ravel()
    )


def to_block(rows: ArrowData, dimension: int = -1) -> Block:
    """Build a block sorted by id from ``point_id``, ``v`` and optional ``weight`` (default 1)."""
    ids = column_to_numpy(rows, "point_id")
    weights = (
        column_to_numpy(rows, "weight")
        if "weight" in rows.schema.names
        else np.ones_like(ids)
    )
    order = np.argsort(ids, kind="stable")
    return Block(
        ids[order],
        column_to_matrix(rows, "v", dimension).take(order, axis=1),
        weights[order],
    )


def group_indices_by_value(values: np.ndarray) -> dict:
    """Map each distinct value to the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts)[1:], strict=True))
