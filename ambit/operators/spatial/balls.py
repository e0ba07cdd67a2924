"""Ball weights: the total weight within a radius of a point, including the boundary."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.functions.hashing import salt
from ambit.functions.vectors import (
    CELL_MARGIN,
    GRID_DIMENSION,
    MAX_UNROLLED_DIMENSION,
    adjacent_cells,
    grid_cell,
    is_bounded_cell,
)
from ambit.kernels.blocks import (
    Batches,
    Block,
    column_to_matrix,
    column_to_numpy,
    not_null_mask,
)
from ambit.kernels.geometry import ball_sums, pool_weights, has_min_neighbours_in_cell
from ambit.operators.groups import (
    as_single_group,
    deduplicate_points,
    map_blocks,
    map_groups,
)
from ambit.operators.ordering import get_top_n_per_group
from ambit.operators.skew import lookup_join
from ambit.operators.spatial.join import spatial_join
from ambit.operators.spatial.routing import MatchMode
from ambit.runtime import collect_if_small, materialize, compute_num_tasks

BROADCAST_NUMBERS = 1_000_000
# Above this many outlier candidates, run a second cheap pruning pass before exact counting.
MANY_SUSPECTS = 5_000

# The error tolerance of a density estimate spans at least this many standard deviations.
DENSITY_CONFIDENCE = 3.5
POOLED_ROWS = 100_000


def compute_ball_weights(sites: DataFrame) -> DataFrame:
    """Return ``group_id``, ``point_id``, ``v`` and ``ball_weight`` for each query point.

    Query points with an empty ball are omitted. ``sites`` follows the ``spatial_join`` input
    schema, with a single ``reach`` value per group.
    """

    def sum_weights(queries: Block, targets: Block, radius: float) -> Iterator[dict]:
        sums = queries.weights + ball_sums(
            queries.x, targets.x, targets.weights, radius
        )
        has_weight = sums > 0
        yield queries.take(has_weight).columns() | {"ball_weight": sums[has_weight]}

    schema = "point_id bigint, v array<double>, ball_weight bigint"
    return (
        spatial_join(sites, MatchMode.WEIGHT_WITHIN, sum_weights, schema)
        .groupBy("group_id", "point_id", "v")
        .agg(F.sum("ball_weight").alias("ball_weight"))
    )


def _probe_balls(
    queries: pa.Table, points: DataFrame, radius: float, threshold: int
) -> pa.Table:
    """Add ``ball_weight`` to a small query table, broadcasting it to avoid shuffling ``points``.

    Weights up to ``threshold`` are exact. Counting may stop early once a weight exceeds it.
    """

    def sum_weights(batches: Batches) -> Batches:
        centers = column_to_matrix(queries)
        sums = np.zeros(queries.num_rows, dtype=np.int64)
        for batch in batches:
            if (active := np.flatnonzero(sums <= threshold)).size:
                ones = np.ones(batch.num_rows, dtype=np.int64)
                sums[active] += ball_sums(
                    centers[:, active], column_to_matrix(batch), ones, radius
                )
        yield pa.record_batch({"asker": np.flatnonzero(sums), "weight": sums[sums > 0]})

    weights = np.zeros(queries.num_rows, dtype=np.int64)
    if queries.num_rows:
        partial_sums = points.select("v").mapInArrow(
            sum_weights, "asker bigint, weight bigint"
        )
        totals = (
            partial_sums.groupBy("asker").agg(F.sum("weight").alias("weight")).toArrow()
        )
        weights[column_to_numpy(totals, "asker")] = column_to_numpy(totals, "weight")
    return queries.append_column("ball_weight", [weights])


def compute_point_densities(
    points: DataFrame, radius: float, dimension: int
) -> DataFrame:
    """Return ``point_id`` and ``ball_weight`` per point, computed once per distinct vector."""
    sites = materialize(as_single_group(deduplicate_points(points))).withColumn(
        "reach", F.lit(radius)
    )
    # Unlike an array key, scalar join keys keep the join in generated code.
    join_keys = {f"x{axis}": F.get("v", axis) for axis in range(dimension)}
    join_keys = join_keys if dimension <= MAX_UNROLLED_DIMENSION else {"v": F.col("v")}
    weights = (
        compute_ball_weights(sites)
        .withColumns(join_keys)
        .select(*join_keys, "ball_weight")
    )
    return lookup_join(points.withColumns(join_keys), weights, join_keys).select(
        "point_id", "ball_weight"
    )


def find_densest_balls(sites: DataFrame, radius: float, dimension: int) -> DataFrame:
    """Return the site with the highest ball weight per ``group_id`` (ties: lowest ``point_id``).

    Every site is a candidate center, but only those with a ``weight`` contribute to ball weights.
    """
    if dimension <= GRID_DIMENSION:
        sites = _select_candidate_sites(sites, radius, dimension)
    else:
        sites = sites.withColumn("reach", F.lit(radius))
    order_by = [F.desc("ball_weight"), "point_id"]
    return get_top_n_per_group(
        compute_ball_weights(materialize(sites)), ["group_id"], order_by, 1
    ).drop("top_rank")


def _select_candidate_sites(
    sites: DataFrame, radius: float, dimension: int
) -> DataFrame:
    """Keep candidate centers of the densest ball, with ``reach`` set, and the sites they may cover.

    The weight of the surrounding grid cells is an upper bound on a ball's weight. The weight of
    the heaviest cell that fits inside a ball is a lower bound for the densest ball.
    """
    coarse_cell = grid_cell("v", radius * CELL_MARGIN, dimension)
    fine_cell = grid_cell("v", radius / math.sqrt(dimension) / CELL_MARGIN, dimension)
    targets = sites.filter(F.col("weight") > 0)
    adjacent_cell = F.explode(adjacent_cells("cell", dimension))
    keys = ["group_id", "cell"]

    def sum_cell_weights(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("weight").alias("weight"))

    lower_bounds = (
        sum_cell_weights(
            targets.withColumn("cell", fine_cell).filter(
                is_bounded_cell("cell", dimension)
            )
        )
        .groupBy("group_id")
        .agg(F.max("weight").alias("assured"))
    )
    candidate_cells = (
        sum_cell_weights(
            sum_cell_weights(targets.withColumn("cell", coarse_cell)).withColumn(
                "cell", adjacent_cell
            )
        )
        .join(lower_bounds, "group_id", "left")
        .filter("weight >= coalesce(assured, 0)")
    )
    required_cells = (
        candidate_cells.withColumn("middle", F.col("cell"))
        .withColumn("cell", adjacent_cell)
        .groupBy(*keys)
        .agg(F.max(F.when(F.col("cell") == F.col("middle"), radius)).alias("reach"))
        .withColumn("kept", F.lit(True))
    )
    flagged_sites = lookup_join(
        sites.withColumn("cell", coarse_cell), required_cells, keys
    )
    return flagged_sites.filter("kept").drop("cell", "kept")


def find_isolated_points(
    points: DataFrame, radius: float, min_neighbours: int, dimension: int
) -> DataFrame:
    """Return points with fewer than ``min_neighbours`` within ``radius``, with ``n_neighbours``.

    Most points have enough neighbours in their own batch and are pruned without a shuffle. If many
    candidates remain, they are range-partitioned by grid cell and pruned again. Exact neighbour
    counts are computed only for the rest.
    """
    points = as_single_group(points.select("point_id", "v"))

    def drop_dense_points(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(
                ~has_min_neighbours_in_cell(
                    column_to_matrix(batch), radius, min_neighbours
                )
            )

    candidates = materialize(points.mapInArrow(drop_dense_points, points.schema))
    n_candidates = candidates.count()
    if n_candidates > MANY_SUSPECTS:
        n_tasks = compute_num_tasks(points.sparkSession, n_candidates)
        sort_keys = [grid_cell("v", 8 * radius, dimension), "point_id"]
        sorted_df = candidates.repartitionByRange(
            n_tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        candidates = materialize(sorted_df.mapInArrow(drop_dense_points, points.schema))
    collected = collect_if_small(candidates, BROADCAST_NUMBERS // dimension)
    if collected is None:
        queries = candidates.withColumn("reach", F.lit(radius))
        targets = points.withColumn("weight", F.lit(1).cast("bigint"))
        weights = compute_ball_weights(
            queries.unionByName(targets, allowMissingColumns=True)
        )
    else:
        weights = points.sparkSession.createDataFrame(
            _probe_balls(collected, points, radius, min_neighbours)
        )
    return weights.filter(F.col("ball_weight") <= min_neighbours).selectExpr(
        "point_id", "int(ball_weight - 1) AS n_neighbours"
    )


def estimate_densities(
    points: DataFrame,
    radius: float,
    relative_error: float = 0.1,
    additive_error: float = 0.005,
) -> DataFrame:
    """Return ``point_id`` and ``weight_estimate`` for every point, in linear time.

    The error tolerance is the larger of ``relative_error`` times the true weight and
    ``additive_error`` times the point count. Weights are pooled into nearby representatives within
    that tolerance, and each task computes its points' ball weights against all representatives.
    """
    points = as_single_group(points.select("point_id", "v"))
    n_points = points.count()
    # Pooling with this step size bounds the variance for a ball of weight w by step * w.
    step = max(
        round(n_points * relative_error * additive_error / DENSITY_CONFIDENCE**2), 1
    )

    def pool_block(_, block: Block) -> Iterator[dict]:
        pooled = pool_weights(block, step)
        yield pooled.columns() | {"weight": pooled.weights}

    def estimate_weights(group: pa.Table) -> Iterator[dict]:
        is_target = not_null_mask(group, "weight")
        queries = group.filter(~is_target)
        targets = group.filter(is_target)
        if queries.num_rows:
            weights = column_to_numpy(targets, "weight")
            sums = ball_sums(
                column_to_matrix(queries), column_to_matrix(targets), weights, radius
            )
            yield {
                "point_id": column_to_numpy(queries, "point_id"),
                "weight_estimate": sums.clip(min=1),
            }

    schema = "point_id bigint, v array<double>, weight bigint"
    pooled_df = materialize(map_blocks(points, pool_block, schema))
    # A batch with a total weight below ``step`` cannot be fully pooled, so merge and pool again.
    while (n_pooled := pooled_df.count()) > 2 * math.ceil(n_points / step):
        merged_df = pooled_df.repartition(math.ceil(n_pooled / POOLED_ROWS), "point_id")
        pooled_df = materialize(map_blocks(merged_df, pool_block, schema))
    n_tasks = compute_num_tasks(points.sparkSession, n_points)
    replicated_df = pooled_df.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1)))
    )
    queries = points.withColumn("task", salt(n_tasks, "point_id").cast("int"))
    combined_df = queries.unionByName(
        replicated_df, allowMissingColumns=True
    ).repartitionById(n_tasks, "task")
    estimates = map_groups(
        combined_df,
        ["task"],
        estimate_weights,
        "point_id bigint, weight_estimate bigint",
    )
    return estimates.drop("task")
