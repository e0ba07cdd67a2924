"""Spatially partitioned distance join with bounding-box pruning.

Space is partitioned into regions of bounded size. A point is replicated to another region only if
its distance to that region's bounding box allows a match. Each kernel call receives the query
points of one region and the target points of one region, so its input is bounded regardless of
data density or search radius.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.kernels.blocks import Block, column_to_matrix, column_to_numpy, not_null_mask
from ambit.operators.groups import map_groups
from ambit.operators.spatial.regions import SplitTree, sample_points
from ambit.operators.spatial.routing import MatchMode, route_sites, unpack
from ambit.runtime import compute_num_tasks

MIN_REGION_ROWS = 4_000
REGION_ROWS = 50_000
MAX_PARTS = 32_768

# Takes queries, targets and the minimum query radius, and yields dicts of columns. Queries carry
# their own weight or, under WEIGHT_WITHIN, the weight of the fully enclosed regions they skipped.
PairKernel = Callable[[Block, Block, float], Iterable[dict]]


def spatial_join(
    points: DataFrame, match: MatchMode, kernel: PairKernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` so that each matching query-target pair in a group is seen exactly once.

    ``points`` has ``group_id``, ``point_id``, ``v``, ``reach`` (the search radius) and ``weight``,
    and is scanned several times. Rows with a non-null ``reach`` are queries, rows with a non-null
    ``weight`` are targets, and a row may be both. The kernel may also receive non-matching targets.
    The result has ``group_id`` and the columns in ``schema``.
    """
    points = points.select(
        "group_id", "point_id", "v", F.col("reach").cast("double"), "weight"
    )
    query_weight = (
        F.lit(0) if match is MatchMode.WEIGHT_WITHIN else F.zeroifnull("weight")
    )
    points = points.withColumn("asker_weight", query_weight.cast("bigint"))
    n_rows = points.count()
    n_tasks = compute_num_tasks(points.sparkSession, n_rows, 4 * REGION_ROWS)
    n_partitions = min(
        max(n_rows // REGION_ROWS, 2 * n_tasks), n_rows // MIN_REGION_ROWS, MAX_PARTS
    )

    def apply_kernel(rows: pa.Table) -> Iterator[dict]:
        rows = rows.sort_by("point_id")
        ids = column_to_numpy(rows, "point_id")
        x = column_to_matrix(rows)
        is_query = not_null_mask(rows, "reach")
        is_target = not_null_mask(rows, "weight")
        if is_query.any() and (is_target.any() or match is MatchMode.WEIGHT_WITHIN):
            queries = Block(
                ids[is_query],
                x.compress(is_query, 1),
                column_to_numpy(rows, "asker_weight")[is_query],
            )
            weights = rows["weight"].drop_null().to_numpy()
            targets = Block(ids[is_target], x.compress(is_target, 1), weights)
            yield from kernel(
                queries, targets, column_to_numpy(rows, "reach")[is_query].min()
            )

    if n_partitions <= 1:
        return map_groups(points, ["group_id"], apply_kernel, schema)

    # A tile's self-join is its largest join, so assign self-joins to tasks round-robin.
    task_id = F.expr(f"int(pmod(2 * asker_tile - target_tile, {n_tasks}))")
    tree = SplitTree.fit(sample_points(points, n_rows, n_partitions), n_partitions)
    routed = (
        route_sites(points, tree, match)
        .withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
    )
    keys = ["task", "asker_tile", "target_tile"]
    joined = map_groups(
        routed,
        [*keys, "group_id"],
        lambda packed_rows: apply_kernel(unpack(packed_rows)),
        schema,
    )
    return joined.drop(*keys)
