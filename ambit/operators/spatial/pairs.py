"""Point-pair operators: pairs within a radius, the closest pair and all pairwise distances."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ambit.functions.hashing import salt
from ambit.functions.vectors import distance
from ambit.kernels.blocks import Batches, Block, to_block
from ambit.kernels.geometry import find_pairs_within_radius, find_closest_distinct_pair
from ambit.operators.groups import as_single_group, deduplicate_points
from ambit.operators.skew import lookup_join
from ambit.operators.spatial.join import spatial_join
from ambit.operators.spatial.routing import MatchMode
from ambit.runtime import materialize, compute_num_tasks

# Pairwise distances are computed in square blocks of about this many points per side.
TABLE_BLOCK = 500
PAIRS_PER_TASK = 20_000_000


def pairs_within(points: DataFrame, radius: float) -> DataFrame:
    """Return each pair of distinct locations at most ``radius`` apart and its point-pair count."""

    def emit_pairs(
        queries: Block, targets: Block, search_radius: float
    ) -> Iterator[dict]:
        for query_idx, target_idx, distances in find_pairs_within_radius(
            queries.x, targets.x, search_radius
        ):
            is_ordered = queries.ids[query_idx] < targets.ids[target_idx]
            query_idx = query_idx[is_ordered]
            target_idx = target_idx[is_ordered]
            yield {
                "location_a": queries.ids[query_idx],
                "location_b": targets.ids[target_idx],
                "distance": distances[is_ordered],
                "n_point_pairs": queries.weights[query_idx]
                * targets.weights[target_idx],
            }

    join_input = materialize(as_single_group(deduplicate_points(points))).withColumn(
        "reach", F.lit(radius)
    )
    schema = (
        "location_a bigint, location_b bigint, distance double, n_point_pairs bigint"
    )
    return spatial_join(join_input, MatchMode.WITHIN, emit_pairs, schema).drop(
        "group_id"
    )


def find_closest_pair(distinct_points: DataFrame) -> Row | None:
    """Return the pair ``point_a`` < ``point_b`` with the smallest positive ``distance``.

    ``distinct_points`` is the materialized output of ``deduplicate_points``. The closest pair
    within any single batch gives an upper bound on the join's search radius. Ties are broken by
    lowest ids. Returns None if no pair has a positive distance.
    """

    def compute_min_batch_distance(batches: Batches) -> Batches:
        min_distance = math.inf
        for block in map(to_block, batches):
            if pair := find_closest_distinct_pair(block, block, min_distance):
                min_distance = pair[0]
        yield pa.record_batch({"distance": [min_distance]})

    def emit_closest_pair(
        queries: Block, targets: Block, search_radius: float
    ) -> Iterator[dict]:
        if pair := find_closest_distinct_pair(queries, targets, search_radius):
            yield {"distance": [pair[0]], "point_a": [pair[1]], "point_b": [pair[2]]}

    batch_distances = distinct_points.mapInArrow(
        compute_min_batch_distance, "distance double"
    )
    (upper_bound,) = batch_distances.agg(F.min("distance")).first()
    join_input = as_single_group(distinct_points).withColumn(
        "reach", F.lit(upper_bound)
    )
    schema = "distance double, point_a bigint, point_b bigint"
    pairs = spatial_join(join_input, MatchMode.WITHIN, emit_closest_pair, schema).drop(
        "group_id"
    )
    return pairs.orderBy(*pairs.columns).first()


def compute_pairwise_distances(
    points: DataFrame, group_col: str, dimension: int
) -> DataFrame:
    """Return the ``distance`` for every pair ``point_a`` < ``point_b`` within each group.

    The output is inherently quadratic in the group size. To avoid skew, large groups are salted
    into blocks and each pair of blocks gets its own join key.
    """
    group_sizes = points.groupBy(group_col).count()
    n_pairs = group_sizes.agg(F.sum(F.pow("count", 2) / 2)).first()[0] or 0
    n_tasks = compute_num_tasks(points.sparkSession, n_pairs, PAIRS_PER_TASK)
    large_groups = group_sizes.filter(F.col("count") > TABLE_BLOCK)
    salted = (
        lookup_join(
            points.select(group_col, "point_id", "v"), large_groups, [group_col]
        )
        .withColumn("n_blocks", F.expr(f"coalesce(ceil(count / {TABLE_BLOCK}), 1)"))
        .withColumn("block", salt(F.col("n_blocks"), "point_id"))
    )
    join_keys = [group_col, "first", "second"]
    left = salted.selectExpr(
        group_col,
        "block first",
        "explode(sequence(block, n_blocks - 1)) second",
        "point_id a",
        "v va",
    )
    right = salted.selectExpr(
        group_col,
        "explode(sequence(0, block)) first",
        "block second",
        "point_id b",
        "v vb",
    )
    return (
        left.repartition(n_tasks, *join_keys)
        .join(right.repartition(n_tasks, *join_keys).hint("merge"), join_keys)
        .filter("first < second OR a < b")
        .select(
            group_col,
            F.least("a", "b").alias("point_a"),
            F.greatest("a", "b").alias("point_b"),
            distance("va", "vb", dimension).alias("distance"),
        )
    )
