"""Exact diameters and minimax centers of point groups, without an all-pairs comparison.

Two scans reduce each group to its boundary points, the only possible farthest neighbours. These
go through a spatial join, so even a group with only boundary points is spread across many tasks.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ambit.functions.hashing import salt
from ambit.functions.vectors import (
    triangle_upper_bound,
    distance,
    distance_sql,
    max_distance_to_box,
    aggregate_per_axis,
)
from ambit.kernels import geometry
from ambit.kernels.blocks import Block, column_to_matrix, column_to_numpy
from ambit.operators.groups import (
    as_single_group,
    deduplicate_points,
    map_blocks,
    map_groups,
)
from ambit.operators.ordering import get_top_n_per_group
from ambit.operators.skew import lookup_join, with_group_aggregates
from ambit.operators.spatial.assignment import Centers
from ambit.operators.spatial.join import spatial_join
from ambit.operators.spatial.routing import MatchMode
from ambit.runtime import materialize

GROUP_COLUMNS = ["group_id"]
EXTENT_SCHEMA = (
    "n_points bigint, low array<double>, high array<double>, one_end array<double>, "
    "other_end array<double>, reach double"
)
# A group's partial extents are pre-aggregated in this many salted buckets.
EXTENT_BUCKETS = 32
# Maximum number of axes searched for extreme points.
EXTREME_AXES = 8


def _find_farthest_neighbors(sites: DataFrame) -> DataFrame:
    """Return ``point_id``, ``partner_id``, ``distance`` rows, including each query's farthest match."""

    def find_farthest(queries: Block, targets: Block, min_distance: float):
        farthest_indices, distances = geometry.farthest(
            queries.x, targets.x, min_distance
        )
        has_match = distances >= min_distance
        partner_ids = targets.ids[farthest_indices[has_match]]
        yield {
            "point_id": queries.ids[has_match],
            "partner_id": partner_ids,
            "distance": distances[has_match],
        }

    schema = "point_id bigint, partner_id bigint, distance double"
    return spatial_join(materialize(sites), MatchMode.BEYOND, find_farthest, schema)


def compute_extents(points: DataFrame) -> DataFrame:
    """Compute each group's size, bounding box and two points ``reach`` apart in a single scan."""

    def build_extent(
        n_points: int, corners: np.ndarray, vectors: np.ndarray
    ) -> Iterator[dict]:
        endpoints, pair_distance = geometry.approx_farthest_pair(vectors)
        values = (
            n_points,
            corners.min(axis=1),
            corners.max(axis=1),
            *endpoints.T.copy(),
            pair_distance,
        )
        names = "n_points", "low", "high", "one_end", "other_end", "reach"
        yield {name: [value] for name, value in zip(names, values, strict=True)}

    def merge_extents(partials: pa.Table) -> Iterator[dict]:
        low, high, *endpoints = (
            column_to_matrix(partials, name)
            for name in ("low", "high", "one_end", "other_end")
        )
        return build_extent(
            column_to_numpy(partials, "n_points").sum(),
            np.hstack([low, high]),
            np.hstack(endpoints),
        )

    partials = map_blocks(
        points,
        lambda _, block: build_extent(block.ids.size, block.x, block.x),
        EXTENT_SCHEMA,
    )
    salted_df = partials.withColumn("lot", salt(EXTENT_BUCKETS, F.spark_partition_id()))
    return map_groups(
        map_groups(salted_df, [*GROUP_COLUMNS, "lot"], merge_extents, EXTENT_SCHEMA),
        GROUP_COLUMNS,
        merge_extents,
        EXTENT_SCHEMA,
    )


def diameters(
    points: DataFrame, dimension: int, extents: DataFrame | None = None
) -> DataFrame:
    """Return each group's ``diameter`` and its lowest-id endpoints, ``point_a`` and ``point_b``.

    The result of ``compute_extents``, optionally passed as ``extents``, gives a lower bound. The
    second and final scan uses the bounding box to prune points that cannot reach that bound, and
    the bounding ball of the rest prunes further. If all points in a group are identical, both
    endpoints are its lowest id.
    """
    bounds = (extents or compute_extents(points)).selectExpr(
        *GROUP_COLUMNS,
        "low",
        "high",
        "reach",
        "zip_with(low, high, (a, b) -> a / 2 + b / 2) AS middle",
    )
    candidates = (
        lookup_join(points, bounds, GROUP_COLUMNS)
        .filter(max_distance_to_box("v", "low", "high", dimension) >= F.col("reach"))
        .withColumn("offset", distance("v", "middle", dimension))
    )
    candidates = materialize(
        deduplicate_points(candidates, [*GROUP_COLUMNS, "reach", "offset"])
    )
    is_boundary = triangle_upper_bound(F.col("offset") + F.col("rim")) >= F.col("reach")
    boundary_points = with_group_aggregates(
        candidates, GROUP_COLUMNS, rim=F.max("offset")
    ).filter(is_boundary)
    pairs = _find_farthest_neighbors(boundary_points).select(
        *GROUP_COLUMNS,
        F.col("distance").alias("diameter"),
        F.least("point_id", "partner_id").alias("point_a"),
        F.greatest("point_id", "partner_id").alias("point_b"),
    )
    order_by = [F.desc("diameter"), "point_a", "point_b"]
    return get_top_n_per_group(pairs, GROUP_COLUMNS, order_by, 1).drop("top_rank")


def _two_lowest_ids(points: DataFrame) -> list[int]:
    return [
        row.point_id for row in points.select("point_id").orderBy("point_id").take(2)
    ]


def find_farthest_pair(points: DataFrame, dimension: int) -> Row | None:
    """Return ``diameter``, ``point_a``, ``point_b`` and ``n_points``, or None if ``n_points < 2``."""
    extents = materialize(compute_extents(as_single_group(points)))
    n_points = sum(row.n_points for row in extents.collect())
    if n_points < 2:
        return None
    _, diameter, *endpoints = diameters(
        as_single_group(points), dimension, extents
    ).collect()[0]
    point_a, point_b = endpoints if diameter > 0 else _two_lowest_ids(points)
    return Row(diameter=diameter, point_a=point_a, point_b=point_b, n_points=n_points)


def compute_diameter_bounds(points: DataFrame, dimension: int) -> Row | None:
    """Bound the diameter to within a factor of 2 using three scans.

    ``lower_bound`` is the distance between ``point_a`` and ``point_b``. All points lie within some
    radius of the centroid and within ``lower_bound`` of one endpoint. ``upper_bound`` is twice the
    smaller of those two radii.
    """
    means = aggregate_per_axis(
        as_single_group(points), GROUP_COLUMNS, dimension, F.count("*"), middle="avg"
    )
    _, centroid, n_points = means.first() or (0, None, 0)
    if n_points < 2:
        return None

    def find_farthest_from(origin: list[float], candidates: DataFrame) -> Row:
        centers = Centers.of(points.sparkSession, {"origin": {0: origin}})
        return (
            centers.assign(candidates, "point_id", "v")
            .orderBy(F.desc("distance"), "point_id")
            .first()
        )

    start = find_farthest_from(centroid, points)
    end = find_farthest_from(
        start.v, points.filter(F.col("point_id") != start.point_id)
    )
    point_a, point_b = sorted([start.point_id, end.point_id])
    return Row(
        n_points=n_points,
        point_a=point_a,
        point_b=point_b,
        lower_bound=end.distance,
        upper_bound=min(geometry.detour_limit(2 * start.distance), 2 * end.distance),
    )


def _extreme_points(dimension: int) -> list[Column]:
    """Build aggregates for the extreme points along the axes and the diagonals of adjacent axes."""
    axes = [F.get("v", axis) for axis in range(min(dimension, EXTREME_AXES))]
    diagonals = [a + sign * b for a, b in itertools.pairwise(axes) for sign in (1, -1)]
    return [
        agg_fn("v", projection)
        for projection in axes + diagonals
        for agg_fn in (F.min_by, F.max_by)
    ]


def find_minimax_centers(points: DataFrame, dimension: int) -> DataFrame:
    """Return each group's ``point_id`` with the smallest farthest-neighbour distance (``radius``).

    Distances to a few extreme points give a lower bound on each point's radius. The point with the
    smallest bound is the pivot, and points whose bound exceeds its true radius are ruled out. The
    remaining candidates lie within a known distance of the pivot, so by the triangle inequality
    only points far from the pivot can be their farthest neighbours.
    """
    extremes = _extreme_points(dimension)
    lower_bounds = (
        distance_sql("v", f"extremes[{i}]", dimension) for i in range(len(extremes))
    )
    points = with_group_aggregates(points, GROUP_COLUMNS, extremes=F.array(*extremes))
    points = points.withColumn("floor", F.expr(f"greatest({', '.join(lower_bounds)})"))
    points = with_group_aggregates(
        points, GROUP_COLUMNS, pivot=F.min_by("v", "floor"), least=F.min("floor")
    )
    pivot_distance = distance("v", "pivot", dimension).alias("offset")
    points = materialize(
        points.select(*GROUP_COLUMNS, "point_id", "v", "floor", "least", pivot_distance)
    )
    points = with_group_aggregates(points, GROUP_COLUMNS, to_beat=F.max("offset"))
    is_candidate = F.col("floor") <= F.col("to_beat")
    points = with_group_aggregates(
        points, GROUP_COLUMNS, leeway=F.max(F.when(is_candidate, F.col("offset")))
    )
    is_boundary = triangle_upper_bound(F.col("offset") + F.col("leeway")) >= F.col(
        "least"
    )
    sites = (
        points.filter(is_candidate | is_boundary)
        .groupBy(*GROUP_COLUMNS, "v")
        .agg(
            F.min("point_id").alias("point_id"),
            F.max(F.when(is_candidate, F.col("floor"))).alias("reach"),
            F.sum(F.when(is_boundary, 1)).alias("weight"),
        )
    )
    radii = _find_farthest_neighbors(sites).groupBy(*GROUP_COLUMNS, "point_id")
    radii = radii.agg(F.max("distance").alias("radius"))
    return get_top_n_per_group(radii, GROUP_COLUMNS, ["radius", "point_id"], 1).drop(
        "top_rank"
    )
