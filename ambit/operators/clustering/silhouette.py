"""Estimate mean silhouette scores (Rousseeuw, 1987) without computing all pairwise distances.

Every point contributes through the count, mean and variance of its grid cell. Cells are small near
the cluster median and double in size as the distance from it doubles. Each cell is therefore small
relative to the distances it approximates, and the cell count does not grow with the point count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.functions.hashing import salt
from ambit.functions.vectors import GRID_DIMENSION
from ambit.kernels.blocks import column_to_matrix, column_to_numpy
from ambit.operators.groups import map_groups
from ambit.operators.skew import with_group_aggregates
from ambit.runtime import materialize, compute_num_tasks

CELLS_PER_RADIUS = 16
# Cell size is constant within this fraction of a cluster's mean distance from its median.
CORE_FRACTION = 1 / 4
CELLS_PER_BLOCK = 4_000
PAIRS_PER_BATCH = 100_000


def estimate_mean_silhouettes(points: DataFrame, dimension: int) -> DataFrame:
    """Return ``n_points`` and a ``silhouette_estimate`` (accurate to about 0.01) per ``group_id``.

    The silhouette is 0 for singleton clusters, and for all points if there is only one cluster.
    """
    if dimension > GRID_DIMENSION:
        raise ValueError(
            f"silhouettes from cells need at most {GRID_DIMENSION} dimensions"
        )
    cells = materialize(_aggregate_cells(points, dimension))
    is_same_cluster = F.col("other") == F.col("group_id")
    a = F.max(F.when(is_same_cluster, F.try_divide("total", F.col("n_others") - 1)))
    b = F.min(F.when(~is_same_cluster, F.col("total") / F.col("n_others")))
    silhouette = F.nanvl(
        F.zeroifnull(F.try_divide(b - a, F.greatest(a, b))), F.lit(0.0)
    )
    return (
        _sum_cluster_distances(cells)
        .groupBy("group_id", "cell", "weight")
        .agg(silhouette.alias("silhouette"))
        .groupBy("group_id")
        .agg(
            F.sum("weight").alias("n_points"),
            F.expr("sum(weight * silhouette) / sum(weight) AS silhouette_estimate"),
        )
    )


def _aggregate_cells(points: DataFrame, dimension: int) -> DataFrame:
    coords = [F.get("v", axis) for axis in range(dimension)]
    median = F.array(*(F.percentile_approx(value, 0.5, 1_000) for value in coords))
    offsets = [value - F.get("median", axis) for axis, value in enumerate(coords)]
    chebyshev_distance = F.greatest(*map(F.abs, offsets), F.lit(0.0))
    points = with_group_aggregates(points, ["group_id"], median=median)
    points = with_group_aggregates(
        points, ["group_id"], core=F.avg(chebyshev_distance) * CORE_FRACTION
    )
    grid_level = F.ceil(F.log2(F.greatest(chebyshev_distance, "core", F.lit(1e-300))))
    cell_indices = (
        F.floor(offset / F.pow(2.0, grid_level) * CELLS_PER_RADIUS)
        for offset in offsets
    )
    return (
        points.groupBy("group_id", F.struct(grid_level, *cell_indices).alias("square"))
        .agg(
            F.min("point_id").alias("cell"),
            F.count("*").alias("weight"),
            F.array(*map(F.avg, coords)).alias("v"),
            sum(map(F.var_pop, coords)).alias("spread"),
        )
        .drop("square")
    )


def _sum_cluster_distances(cells: DataFrame) -> DataFrame:
    """Estimate the ``total`` distance from a point in each cell to all points of cluster ``other``."""

    def sum_distances(table: pa.Table) -> Iterator[dict]:
        is_query = column_to_numpy(table, "asks")
        queries = table.filter(is_query)
        targets = table.filter(~is_query)
        if not queries.num_rows:
            return
        x = column_to_matrix(queries)
        y = column_to_matrix(targets)
        weights = column_to_numpy(targets, "weight")
        totals = []
        batch_size = max(PAIRS_PER_BATCH // weights.size, 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, queries.num_rows, batch_size)
        ):
            # Only variance perpendicular to the line between two cells (about half) adds distance.
            squared_dists = (
                np.add.outer(
                    column_to_numpy(queries, "spread")[batch],
                    column_to_numpy(targets, "spread"),
                )
                / 2
            )
            for query_coords, target_coords in zip(x[:, batch], y, strict=True):
                squared_dists += np.square(
                    np.subtract.outer(query_coords, target_coords)
                )
            totals.append(np.sqrt(squared_dists) @ weights.astype(float))
        aggregates = {
            "total": np.concatenate(totals),
            "n_others": np.full(len(queries), weights.sum()),
        }
        yield {
            name: column_to_numpy(queries, name)
            for name in ("group_id", "cell", "weight")
        } | aggregates

    n_cells, n_groups = cells.agg(F.count("*"), F.count_distinct("group_id")).first()
    n_blocks = max(math.ceil(n_cells / CELLS_PER_BLOCK), 1)
    group_ids = cells.agg(F.collect_set("group_id")).scalar()
    queries = cells.withColumns(
        {"asks": F.lit(True), "block": salt(n_blocks, "cell"), "other": group_ids}
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    targets = cells.select("*", F.lit(False), block_ids, "group_id")
    n_partitions = compute_num_tasks(
        cells.sparkSession, n_blocks * n_groups, rows_per_task=50
    )
    tiles = queries.withColumn("other", F.explode("other")).union(targets)
    schema = (
        "group_id bigint, cell bigint, weight bigint, total double, n_others bigint"
    )
    partition_cols = ["block", "other"]
    return map_groups(
        tiles.repartition(n_partitions, *partition_cols),
        partition_cols,
        sum_distances,
        schema,
    )
