"""Build an r-net: centers that cover all points within a radius and are more than that far apart.

Uses two grids and supports up to three dimensions. A ``cell`` fits inside the ball around any of
its points. An ``area`` is as wide as the radius, so a ball extends only into adjacent areas.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.functions.vectors import (
    CELL_MARGIN,
    GRID_DIMENSION,
    adjacent_cells,
    cell_colour,
    distance,
    distance_sql,
    grid_cell,
    is_bounded_cell,
)
from ambit.operators.groups import deduplicate_points
from ambit.operators.skew import broadcast_if_small, lookup_join
from ambit.runtime import materialize, materialize_as_parquet


def cover_at_radius(points: DataFrame, radius: float, dimension: int) -> DataFrame:
    """Return the nearest ``center_point_id`` and its ``distance`` for each ``point_id``.

    Ties are broken by lowest id.
    """
    if dimension > GRID_DIMENSION:
        raise ValueError(
            f"a grid cover needs at most {GRID_DIMENSION} dimensions; use farthest-first centers"
        )
    # Centers are more than a radius apart, so the list collected for each area stays small.
    nearby_centers = (
        _select_centers_by_area(points, radius, dimension)
        .groupBy("area")
        .agg(F.collect_list(F.struct("center_id", "center")).alias("nearby"))
    )
    candidate_sql = f"struct({distance_sql('v', 'c.center', dimension)} AS distance, c.center_id AS id)"
    return (
        lookup_join(
            points.withColumn("area", _area("v", radius, dimension)),
            nearby_centers,
            ["area"],
        )
        .withColumn(
            "best", F.expr(f"array_min(transform(nearby, c -> {candidate_sql}))")
        )
        .selectExpr("point_id", "best.id AS center_point_id", "best.distance")
    )


def _area(vector_col: str, radius: float, dimension: int) -> Column:
    return grid_cell(vector_col, radius * CELL_MARGIN, dimension)


def _select_centers_by_area(
    points: DataFrame, radius: float, dimension: int
) -> DataFrame:
    """Select the centers and return one row per center and area that its ball can overlap.

    Cells are coloured so that cells of the same colour are more than ``radius`` apart. For each
    colour in turn, every cell selects its uncovered point with the lowest id as a center. This
    needs no coordination between cells, and even a dense cell costs only an aggregation.
    """
    cell_size = radius / math.sqrt(dimension) / CELL_MARGIN
    period = math.ceil(radius * CELL_MARGIN / cell_size) + 1
    distinct_points = materialize_as_parquet(
        deduplicate_points(points.select("point_id", "v"))
        .withColumn("cell", grid_cell("v", cell_size, dimension))
        .withColumn("colour", cell_colour("cell", period, dimension))
        .sortWithinPartitions("colour")
    )
    # Each cell has at most one center, except for the grid's unbounded outer cells.
    is_unbounded = ~is_bounded_cell("cell", dimension)
    n_cells, n_outer_points = distinct_points.agg(
        F.count_distinct("cell"), F.count_if(is_unbounded)
    ).first()
    max_center_rows = (n_cells + n_outer_points) * 3**dimension

    def filter_uncovered(candidates: DataFrame, centers: DataFrame) -> DataFrame:
        in_area = _area("v", radius, dimension) == F.col("area")
        is_covered = in_area & (distance("v", "center", dimension) <= radius)
        return candidates.join(
            broadcast_if_small(centers, max_center_rows), is_covered, "left_anti"
        )

    def select_cell_centers(candidates: DataFrame) -> DataFrame:
        return (
            candidates.groupBy("cell")
            .agg(
                F.min("point_id").alias("center_id"),
                F.min_by("v", "point_id").alias("center"),
            )
            .withColumn("area", _area("center", radius, dimension))
            .withColumn("area", F.explode(adjacent_cells("area", dimension)))
            .drop("cell")
        )

    def add_centers(
        candidates: DataFrame, centers: DataFrame, colours: range
    ) -> DataFrame:
        for colour in colours:
            new_centers = select_cell_centers(
                filter_uncovered(candidates.filter(f"colour = {colour}"), centers)
            )
            centers = materialize(centers.union(new_centers))
        return centers

    colours = range(period**dimension)
    centers = materialize(select_cell_centers(distinct_points.filter("colour = 0")))
    centers = add_centers(distinct_points, centers, colours[1:])
    while (
        n_outer_points
        and not filter_uncovered(
            distinct_points.filter(is_unbounded), centers
        ).isEmpty()
    ):
        centers = add_centers(distinct_points.filter(is_unbounded), centers, colours)
    return centers
