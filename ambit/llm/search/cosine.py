"""Exact cosine similarity between two bounded blocks of vectors."""

import numpy as np
import pyarrow as pa

# Well above the floating-point error of a matrix product of unit vectors.
_TOLERANCE = 1e-9


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squares cannot overflow."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(column * column for column in matrix.T))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / row_norms(matrix)[:, None]


class Block:
    """Candidates for a top-``k`` search. Only the k + 1 lowest ids per distinct vector qualify."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        keys = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        group_ids = np.unique(keys, return_inverse=True)[1]
        order = np.lexsort((ids, group_ids))
        self.rows = order[_rank_within_key(group_ids[order]) <= k]
        self.ids, self.vectors, self.k = ids[self.rows], vectors[self.rows], k
        self._units = normalize_rows(self.vectors)

    def nearest(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return query indices, candidate indices and cosine scores for each query's top k.

        A query never matches its own id. Candidates are shortlisted with a matrix product, then
        rescored by summing in coordinate order, so a pair gets the same score in any block.
        """
        approx_scores = normalize_rows(queries) @ self._units.T
        approx_scores[ids[:, None] == self.ids] = -np.inf
        kth = max(len(self.ids) - self.k, 0)
        threshold = (
            np.maximum(np.partition(approx_scores, kth, axis=1)[:, kth], -1)
            - _TOLERANCE
        )
        query_idx, match_idx = np.nonzero(approx_scores >= threshold[:, None])
        dots = sum(
            x[query_idx] * y[match_idx] for x, y in zip(queries.T, self.vectors.T)
        )
        scores = dots / (
            row_norms(queries)[query_idx] * row_norms(self.vectors)[match_idx]
        )
        order = np.lexsort((self.ids[match_idx], -scores, query_idx))
        top_k = order[_rank_within_key(query_idx[order]) < self.k]
        return query_idx[top_k], self.rows[match_idx[top_k]], scores[top_k]


def _rank_within_key(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among equal keys. ``keys`` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)
