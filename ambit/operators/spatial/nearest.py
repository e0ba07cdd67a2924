"""Nearest-neighbor join for when neither table is small enough to broadcast."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.kernels.blocks import Block
from ambit.kernels.geometry import find_two_nearest
from ambit.operators.groups import deduplicate_points
from ambit.operators.spatial.join import spatial_join
from ambit.operators.spatial.routing import MatchMode
from ambit.runtime import materialize_as_parquet

_NEAREST_SCHEMA = (
    "point_id bigint, target_id bigint, distance double, fallback_distance double"
)


def find_nearest_targets(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest ``target_id`` in each query's group and its ``distance``.

    Ties are broken by lowest id. Both tables have ``group_id``, ``point_id`` and ``v``. ``queries``
    is scanned several times, and its ``reach`` must be at least ``fallback_distance``, the distance
    to the second-nearest target. Both are infinite if there is no second target. A smaller
    ``reach`` replicates the query to fewer regions.
    """

    def find_nearest(
        query_block: Block, target_block: Block, radius: float
    ) -> Iterator[dict]:
        nearest_idx, nearest_distance, second_distance = find_two_nearest(
            query_block.x, target_block.x
        )
        yield {
            "point_id": query_block.ids,
            "target_id": target_block.ids[nearest_idx],
            "distance": nearest_distance,
            "fallback_distance": np.where(
                target_block.weights[nearest_idx] > 1, nearest_distance, second_distance
            ),
        }

    point_cols = ["group_id", "point_id", "v"]
    distinct_targets = materialize_as_parquet(
        deduplicate_points(targets.select(point_cols), ["group_id"])
    )
    points = queries.select(*point_cols, "reach").unionByName(
        distinct_targets, allowMissingColumns=True
    )
    sorted_distances = F.sort_array(
        F.flatten(F.collect_list(F.array("distance", "fallback_distance")))
    )
    return (
        spatial_join(points, MatchMode.WITHIN, find_nearest, _NEAREST_SCHEMA)
        .groupBy("group_id", "point_id")
        .agg(
            F.min_by("target_id", F.struct("distance", "target_id")).alias("target_id"),
            F.min("distance").alias("distance"),
            F.get(sorted_distances, 1).alias("fallback_distance"),
        )
    )
