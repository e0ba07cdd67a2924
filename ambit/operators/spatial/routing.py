"""Determine which regions each point of a spatial join must be replicated to."""

import math
from collections.abc import Iterator
from enum import Enum, auto

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.functions.hashing import salt
from ambit.functions.vectors import compute_bounding_boxes
from ambit.kernels.blocks import (
    column_to_matrix,
    column_to_numpy,
    not_null_mask,
    matrix_to_arrow,
)
from ambit.kernels.geometry import box_distance_bounds
from ambit.operators.spatial.regions import SplitTree

# A region with more rows than this is hash-partitioned into several tiles.
TILE_ROWS = 500_000
# Routing batches shrink as the tile count grows, since each point might be sent to every tile.
ROUTING_PAIRS = 4_000_000
MIN_ROUTING_ROWS = 1_000

# Points with the same destination are packed into one row, which makes replicas cheap to shuffle.
PACKED_SCHEMA = (
    "asker_tile bigint, target_tile bigint, group_id bigint, point_id array<bigint>, "
    "reach array<double>, weight array<bigint>, asker_weight array<bigint>, v array<double>"
)


class MatchMode(Enum):
    """The distance predicate that determines which targets a query is compared with."""

    WITHIN = auto()
    BEYOND = auto()
    # Like WITHIN, but skips regions fully inside the radius and adds their weight to the query.
    WEIGHT_WITHIN = auto()


def route_sites(points: DataFrame, tree: SplitTree, match: MatchMode) -> DataFrame:
    """Replicate each point to every (``asker_tile``, ``target_tile``) pair that needs it."""
    role_flags = {"asks": F.isnotnull("reach"), "serves": F.isnotnull("weight")}
    region_stats = compute_bounding_boxes(
        tree.label(points).withColumns(role_flags),
        ["region", *role_flags],
        tree.dimension,
        F.count("*").alias("n_rows"),
        F.sum("weight").alias("weight"),
        F.min("group_id").alias("first_group"),
        F.max("group_id").alias("last_group"),
        F.min("reach").alias("least_reach"),
        F.max("reach").alias("greatest_reach"),
    )
    router = _Router(tree, region_stats.toArrow(), match)
    hashed = points.withColumn("hash", salt(2**31, "group_id", "point_id"))
    return hashed.mapInArrow(router.route, PACKED_SCHEMA)


def _pack(
    destinations: dict[str, np.ndarray], values: dict, x: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort(list(destinations.values()))
    keys = np.array([key[order] for key in destinations.values()])
    starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    offsets = np.append(starts, order.size).astype(np.int32)
    return pa.record_batch(
        dict(zip(destinations, keys.take(starts, axis=1), strict=True))
        | {
            name: pa.ListArray.from_arrays(offsets, values[name].take(order))
            for name in values
        }
        | {"v": pa.ListArray.from_arrays(offsets * len(x), x.T[order].ravel())}
    )


def unpack(packed_rows: pa.Table) -> pa.Table:
    """Flatten packed rows from ``route_sites`` into one row per point."""
    columns = ("point_id", "reach", "weight", "asker_weight")
    points = pa.table({name: pc.list_flatten(packed_rows[name]) for name in columns})
    x = pc.list_flatten(packed_rows["v"]).to_numpy().reshape(points.num_rows, -1).T
    return points.append_column("v", matrix_to_arrow(x))


class _SideBounds:
    """Per-node bounding boxes and group ranges for one side of the join (queries or targets)."""

    def __init__(self, tree: SplitTree, region_stats: pa.Table) -> None:
        regions = column_to_numpy(region_stats, "region")
        int64_info = np.iinfo(np.int64)
        low, high = (
            column_to_matrix(region_stats, name, tree.dimension)
            for name in ("low", "high")
        )
        min_group = column_to_numpy(region_stats, "first_group")
        max_group = column_to_numpy(region_stats, "last_group")
        self.low = tree.fold(regions, low, np.minimum, math.inf)
        self.high = tree.fold(regions, high, np.maximum, -math.inf)
        self.first_group = tree.fold(regions, min_group, np.minimum, int64_info.max)
        self.last_group = tree.fold(regions, max_group, np.maximum, int64_info.min)

    def box(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.low.take(nodes, axis=1), self.high.take(nodes, axis=1)


class _Router:
    """Routes points to tile pairs using the exact row count and bounds of each region."""

    def __init__(
        self, tree: SplitTree, region_stats: pa.Table, match: MatchMode
    ) -> None:
        def aggregate_by_node(
            stats: pa.Table, column: str, reducer: np.ufunc, identity: float
        ) -> np.ndarray:
            return tree.fold(
                column_to_numpy(stats, "region"),
                column_to_numpy(stats, column),
                reducer,
                identity,
            )

        query_stats = region_stats.filter(region_stats["asks"])
        target_stats = region_stats.filter(region_stats["serves"])
        self.tree, self.match = tree, match
        self.askers = _SideBounds(tree, query_stats)
        self.targets = _SideBounds(tree, target_stats)
        self.least_reach = aggregate_by_node(
            query_stats, "least_reach", np.minimum, math.inf
        )
        max_radius = aggregate_by_node(
            query_stats, "greatest_reach", np.maximum, -math.inf
        )
        # A target is sent to a node if the node's least restrictive query could match it.
        self.loosest_reach = (
            self.least_reach if match is MatchMode.BEYOND else max_radius
        )
        self.weight = aggregate_by_node(target_stats, "weight", np.add, 0)
        n_rows = aggregate_by_node(region_stats, "n_rows", np.add, 0)
        self.n_tiles = np.where(tree.pivot == math.inf, -(-n_rows // TILE_ROWS), 0)
        self.first_tile = np.cumsum(self.n_tiles) - self.n_tiles

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(MIN_ROUTING_ROWS, ROUTING_PAIRS // self.n_tiles.sum())
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                yield from self._route(batch.slice(start, chunk_size))

    def _route(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        x = column_to_matrix(rows)
        group_ids = column_to_numpy(rows, "group_id")
        radii = column_to_numpy(rows, "reach")
        local_region = self.tree.locate(rows)
        local_tile = (
            self.first_tile[local_region]
            + column_to_numpy(rows, "hash") % self.n_tiles[local_region]
        )
        enclosed_weight = np.zeros(rows.num_rows, dtype=np.int64)

        def may_match(
            bounds: _SideBounds, idx: np.ndarray, nodes: np.ndarray, radius: np.ndarray
        ):
            coords = x.take(idx, axis=1)
            min_dist, max_dist = box_distance_bounds(coords, coords, *bounds.box(nodes))
            in_group_range = (bounds.first_group[nodes] <= group_ids[idx]) & (
                group_ids[idx] <= bounds.last_group[nodes]
            )
            return in_group_range & (
                max_dist >= radius
                if self.match is MatchMode.BEYOND
                else min_dist <= radius
            )

        def visit_target_nodes(idx: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            is_candidate = may_match(self.targets, idx, nodes, radii[idx])
            is_enclosed = is_candidate & self._encloses(local_region[idx], nodes)
            np.add.at(
                enclosed_weight, idx[is_enclosed], self.weight[nodes[is_enclosed]]
            )
            return is_candidate & ~is_enclosed

        def visit_query_nodes(idx: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            is_candidate = may_match(self.askers, idx, nodes, self.loosest_reach[nodes])
            return is_candidate & ~self._encloses(nodes, local_region[idx])

        def find_destinations(
            role_col: str, visitor
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            idx, regions = self.tree.search(
                np.flatnonzero(not_null_mask(rows, role_col)), visitor
            )
            idx = idx.repeat(self.n_tiles[regions])
            tiles = self._tiles_of(regions)
            is_remote = tiles != local_tile[idx]
            return (
                idx[is_remote],
                tiles[is_remote],
                np.bincount(idx[~is_remote], minlength=rows.num_rows) > 0,
            )

        def emit_batch(
            idx, query_tile, target_tile, is_query, is_target, extra_weight
        ) -> Iterator[pa.RecordBatch]:
            if idx.size:
                destinations = {
                    "asker_tile": query_tile,
                    "target_tile": target_tile,
                    "group_id": group_ids[idx],
                }
                values = {
                    "point_id": rows["point_id"].take(idx),
                    "reach": pc.if_else(is_query, rows["reach"].take(idx), None),
                    "weight": pc.if_else(is_target, rows["weight"].take(idx), None),
                    "asker_weight": column_to_numpy(rows, "asker_weight")[idx]
                    + extra_weight,
                }
                yield _pack(destinations, values, x.take(idx, axis=1))

        idx, tiles, is_local_query = find_destinations("reach", visit_target_nodes)
        yield from emit_batch(idx, local_tile[idx], tiles, True, False, 0)
        idx, tiles, is_local_target = find_destinations("weight", visit_query_nodes)
        yield from emit_batch(idx, tiles, local_tile[idx], False, True, 0)
        is_local_query |= enclosed_weight > 0
        idx = np.flatnonzero(is_local_query | is_local_target)
        tiles = local_tile[idx]
        yield from emit_batch(
            idx,
            tiles,
            tiles,
            is_local_query[idx],
            is_local_target[idx],
            enclosed_weight[idx],
        )

    def _encloses(
        self, query_nodes: np.ndarray, target_nodes: np.ndarray
    ) -> np.ndarray:
        """Check, per node pair, whether every query can count every target without comparison."""
        if self.match is not MatchMode.WEIGHT_WITHIN:
            return np.zeros(query_nodes.size, dtype=bool)
        _, max_dist = box_distance_bounds(
            *self.askers.box(query_nodes), *self.targets.box(target_nodes)
        )
        min_group = np.minimum(
            self.askers.first_group[query_nodes], self.targets.first_group[target_nodes]
        )
        max_group = np.maximum(
            self.askers.last_group[query_nodes], self.targets.last_group[target_nodes]
        )
        return (min_group == max_group) & (max_dist <= self.least_reach[query_nodes])

    def _tiles_of(self, regions: np.ndarray) -> np.ndarray:
        counts = self.n_tiles[regions]
        starts = np.cumsum(counts) - counts
        return (self.first_tile[regions] - starts).repeat(counts) + np.arange(
            counts.sum()
        )
