"""Connected dense zones of a point table, exactly as DBSCAN defines them (Ester et al., 1996).

Dense (core) points in a grid cell whose diagonal is at most the radius are all neighbours, so the
graph connects cells instead of points. A dense point's neighbourhood holds a minimum fraction of
all points, which bounds the number of such cells regardless of table size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ambit.functions.vectors import (
    CELL_MARGIN,
    GRID_DIMENSION,
    grid_cell,
    is_bounded_cell,
)
from ambit.kernels.blocks import Block, column_to_numpy, group_indices_by_value
from ambit.kernels.geometry import box_distance_bounds, find_two_nearest
from ambit.kernels.graphs import local_connected_components
from ambit.operators.groups import as_single_group, deduplicate_points, map_groups
from ambit.operators.ordering import get_top_n_per_group
from ambit.operators.skew import lookup_join
from ambit.operators.spatial.balls import compute_ball_weights
from ambit.operators.spatial.join import spatial_join
from ambit.operators.spatial.routing import MatchMode
from ambit.runtime import materialize

# A ball overlaps at most 5 ** dimension cells, so at most 5 ** dimension / min_fraction cells
# contain dense points.
MIN_DENSITY_FRACTION = 1e-4


def find_dense_zones(
    points: DataFrame,
    radius: float,
    min_points: int,
    min_fraction: float,
    dimension: int,
) -> DataFrame:
    """Return ``is_dense`` and ``zone_id`` (null for noise points) for each ``point_id``.

    A point is dense if at least ``min_points`` and at least ``min_fraction`` of all points lie
    within ``radius``. A zone's id is its lowest dense ``point_id``. Any other point is assigned to
    the zone of the nearest dense point within ``radius`` (ties: lowest id).
    """
    if dimension > GRID_DIMENSION or min_fraction < MIN_DENSITY_FRACTION:
        raise ValueError(
            f"zones need at most {GRID_DIMENSION} dimensions and a share of at least {MIN_DENSITY_FRACTION}"
        )
    distinct_points = materialize(
        as_single_group(deduplicate_points(points))
    ).withColumn("reach", F.lit(radius))
    n_points = distinct_points.agg(F.sum("weight")).first()[0] or 1
    weight = F.col("ball_weight")
    is_dense = (weight >= min_points) & (weight / n_points >= min_fraction)
    weighted_df = materialize(compute_ball_weights(distinct_points)).withColumn(
        "reach", F.lit(radius)
    )
    dense_df = materialize(_with_cells(weighted_df.filter(is_dense), radius, dimension))

    # Pass each target's cell id to the kernels through the weight column.
    targets = dense_df.withColumn("weight", F.col("cell"))
    zones = _assign_cell_zones(targets)
    queries_and_targets = weighted_df.filter(~is_dense).unionByName(
        targets.drop("reach"), allowMissingColumns=True
    )
    members = dense_df.select("v", "cell", F.lit(True).alias("is_dense")).union(
        _find_nearest_cells(queries_and_targets).select("v", "cell", F.lit(False))
    )
    labels = lookup_join(members, zones, ["cell"]).drop("cell")
    labelled_df = lookup_join(points.select("point_id", "v"), labels, ["v"])
    return labelled_df.fillna({"is_dense": False}).select(
        "point_id", "is_dense", "zone_id"
    )


def _with_cells(dense_df: DataFrame, radius: float, dimension: int) -> DataFrame:
    """Add a ``cell`` id, numbered in order of each cell's lowest point id (``first``).

    In the unbounded cells at the edge of the grid, each distinct point gets its own id.
    """
    grid_key = grid_cell("v", radius / math.sqrt(dimension) / CELL_MARGIN, dimension)
    unbounded_key = F.when(is_bounded_cell("square", dimension), 0).otherwise(
        F.col("point_id")
    )
    dense_df = dense_df.withColumn("square", grid_key).withColumn("own", unbounded_key)
    cells = dense_df.groupBy("square", "own").agg(F.min("point_id").alias("first"))
    cell_id = F.row_number().over(Window.orderBy("first")).cast("bigint")
    return lookup_join(dense_df, cells.withColumn("cell", cell_id), ["square", "own"])


def _assign_cell_zones(dense_df: DataFrame) -> DataFrame:
    def find_edges(queries: Block, targets: Block, radius: float) -> Iterator[dict]:
        for cell, indices in group_indices_by_value(targets.weights).items():
            x = targets.x[:, indices]
            bounding_box = x.min(axis=1, keepdims=True), x.max(axis=1, keepdims=True)
            min_distances, _ = box_distance_bounds(*bounding_box, queries.x, queries.x)
            candidates = queries.take(
                (min_distances <= radius) & (queries.weights < cell)
            )
            if candidates.ids.size:
                adjacent_cells = np.unique(
                    candidates.weights[find_two_nearest(candidates.x, x)[1] <= radius]
                )
                yield {"a": adjacent_cells, "b": np.full_like(adjacent_cells, cell)}

    def find_components(edges: pa.Table) -> Iterator[dict]:
        cells, roots = local_connected_components(
            column_to_numpy(edges, "a"), column_to_numpy(edges, "b")
        )
        yield {"cell": cells, "root": roots}

    edges = spatial_join(
        dense_df, MatchMode.WITHIN, find_edges, "a bigint, b bigint"
    ).distinct()
    roots = map_groups(edges, ["group_id"], find_components, "cell bigint, root bigint")
    cells = dense_df.select("cell", "first").distinct().join(roots, "cell", "left")
    zone_id = F.min("first").over(Window.partitionBy(F.coalesce("root", "cell")))
    return cells.select("cell", zone_id.alias("zone_id"))


def _find_nearest_cells(queries_and_targets: DataFrame) -> DataFrame:
    """Return the nearest target's ``cell`` for each query point with a target within its radius."""

    def find_nearest_targets(
        queries: Block, targets: Block, radius: float
    ) -> Iterator[dict]:
        nearest_indices, distances, _ = find_two_nearest(queries.x, targets.x)
        within_radius = distances <= radius
        ids, _, cells = targets.take(nearest_indices[within_radius])
        yield queries.take(within_radius).columns() | {
            "distance": distances[within_radius],
            "by": ids,
            "cell": cells,
        }

    schema = "point_id bigint, v array<double>, distance double, by bigint, cell bigint"
    candidates = spatial_join(
        queries_and_targets, MatchMode.WITHIN, find_nearest_targets, schema
    )
    return get_top_n_per_group(candidates, ["point_id"], ["distance", "by"], 1)
