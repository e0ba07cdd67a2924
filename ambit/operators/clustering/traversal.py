"""Exact farthest-first traversal of groups and tables of any size.

The first pick is the lowest ``point_id``. Each subsequent pick is the point farthest from the
previous picks (ties: lowest id). Once all distances are 0, the first pick repeats. Each pick has:

* ``pick_rank``, ``point_id`` and ``v``;
* ``weight`` and ``spread``: the total weight and maximum distance of the points nearest to it
  (ties: earliest pick);
* ``radius`` and ``total_error``: the maximum and total distance from the points to their nearest
  pick, considering only the picks up to this step.

Input too large for one task would naively need one scan per pick. Instead, the whole route (the
ordered sequence of picks) is predicted from a small candidate set, and one scan validates every
step. Points that outrank a predicted pick are added to the candidates, and this repeats until
there are none. Each scan confirms at least one more step, and usually dozens.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.functions.hashing import salt
from ambit.kernels.blocks import (
    Batches,
    Block,
    ArrowData,
    column_to_matrix,
    column_to_numpy,
    to_block,
)
from ambit.kernels.traversal import farthest_first_traversal
from ambit.operators.groups import (
    select_point_columns,
    build_keyed_batch,
    build_keyed_schema,
    map_groups,
    split_by_group_size,
)
from ambit.runtime import ddl_to_arrow_schema, cached, materialize, compute_num_tasks

TASK_POINTS = 250_000
# Block results are merged into this many buckets, which caps the candidates a scan adds per step.
MERGE_BUCKETS = 256
BLOCK_ROWS = 2_500

PICK_COLUMNS = [
    "pick_rank",
    "point_id",
    "v",
    "weight",
    "spread",
    "radius",
    "total_error",
]
PICKS_SCHEMA = (
    "pick_rank int, point_id bigint, v array<double>, weight bigint, spread double, "
    "radius double, total_error double"
)
STEPS_SCHEMA = f"{PICKS_SCHEMA}, block int, rival_id bigint, rival_v array<double>, rival_gap double"
ROUTE_SCHEMA = "route array<struct<point_id: bigint, v: array<double>>>"
RIVAL_COLUMNS = ["rival_id", "rival_v"]


def traverse_groups(
    points: DataFrame, group_cols: Sequence[str], n_picks: int
) -> DataFrame:
    """Return ``n_picks`` picks for each group of points. The ``weight`` column is optional."""
    small_df, large_df = split_by_group_size(
        select_point_columns(points, group_cols), group_cols, TASK_POINTS, TASK_POINTS
    )
    picks = map_groups(
        small_df,
        group_cols,
        lambda rows: [farthest_first_traversal(to_block(rows), n_picks)],
        PICKS_SCHEMA,
    )
    return (
        picks
        if large_df is None
        else picks.unionByName(_traverse_large_groups(large_df, group_cols, n_picks))
    )


def traverse_table(points: DataFrame, n_picks: int) -> DataFrame:
    """Return ``n_picks`` picks from a whole table, scanning it a few times without shuffling it.

    The table must be stored or materialized, so that a retried task reads its rows in the same
    order and forms the same blocks.
    """
    arrow_schema = ddl_to_arrow_schema(STEPS_SCHEMA)

    def scan(route: Block | None) -> pa.Table:
        def traverse_partition(batches: Batches) -> Batches:
            blocks = (
                batch.slice(start, BLOCK_ROWS)
                for batch in batches
                for start in range(0, batch.num_rows, BLOCK_ROWS)
            )
            for block_id, rows in enumerate(blocks):
                yield pa.RecordBatch.from_pydict(
                    _traverse_block(rows, block_id, n_picks, route), arrow_schema
                )

        return _merge_steps_by_bucket(
            select_point_columns(points).mapInArrow(traverse_partition, STEPS_SCHEMA),
            [],
        ).toArrow()

    partial_steps, previous_route = scan(None), None
    candidates = partial_steps.select(RIVAL_COLUMNS)
    while candidates.num_rows:
        route = _predict_route(candidates, n_picks)
        if previous_route and np.array_equal(route.ids, previous_route.ids):
            break
        partial_steps, previous_route = scan(route), route
        candidates = pa.concat_tables([candidates, partial_steps.select(RIVAL_COLUMNS)])
    return _merge_steps(points.sparkSession.createDataFrame(partial_steps), []).select(
        *PICK_COLUMNS
    )


def _traverse_large_groups(
    points: DataFrame, group_cols: Sequence[str], n_picks: int
) -> DataFrame:
    """Traverse any number of large groups together, splitting each into task-sized shards."""
    n_tasks = compute_num_tasks(points.sparkSession, points.count(), TASK_POINTS)
    group_keys = [*group_cols, "_shards"]
    shard_keys = [*group_cols, "_shards", "_shard"]
    sharded_df = (
        points.withColumn("_shards", F.ceil(4 * F.col("group_rows") / TASK_POINTS))
        .withColumn("_shard", salt(F.col("_shards"), F.lit("shard"), "point_id"))
        .drop("group_rows")
        .repartition(n_tasks, *shard_keys)
        .sortWithinPartitions(*shard_keys)
    )
    schema = build_keyed_schema(sharded_df, group_keys, STEPS_SCHEMA)
    arrow_schema = ddl_to_arrow_schema(schema)

    def traverse_shard(rows: pa.Table, route: Block | None = None) -> dict:
        return _traverse_block(rows, rows["_shard"][0].as_py(), n_picks, route)

    def predict_group_route(candidates: pa.Table) -> Iterator[dict]:
        yield {
            "route": [
                pa.table(_predict_route(candidates, n_picks).columns()).to_pylist()
            ]
        }

    def evaluate_route(rows: pa.Table, routes: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return arrow_schema.empty_table()
        route = _to_ordered_block(pa.Table.from_pylist(routes["route"][0].as_py()))
        return pa.Table.from_batches(
            [
                build_keyed_batch(
                    rows, group_keys, traverse_shard(rows, route), arrow_schema
                )
            ]
        )

    with cached(sharded_df):
        local_steps = map_groups(
            sharded_df, shard_keys, lambda rows: [traverse_shard(rows)], STEPS_SCHEMA
        )
        candidates = materialize(
            _merge_steps_by_bucket(local_steps, group_keys).select(
                *group_keys, *RIVAL_COLUMNS
            )
        )
        while True:
            routes = (
                map_groups(candidates, group_keys, predict_group_route, ROUTE_SCHEMA)
                .withColumn("_shard", F.expr("explode(sequence(0, _shards - 1))"))
                .repartition(n_tasks, *shard_keys)
            )
            cogrouped = sharded_df.groupBy(*shard_keys).cogroup(
                routes.groupBy(*shard_keys)
            )
            partial_steps = materialize(
                _merge_steps_by_bucket(
                    cogrouped.applyInArrow(evaluate_route, schema), group_keys
                )
            )
            steps = _merge_steps(partial_steps, group_cols)
            if steps.filter("rival_id != point_id").isEmpty():
                return steps.select(*group_cols, *PICK_COLUMNS)
            candidates = candidates.union(partial_steps.select(*candidates.columns))


def _traverse_block(
    rows: ArrowData, block_id: int, n_picks: int, route: Block | None
) -> dict:
    """Return a block's ``STEPS_SCHEMA`` columns for ``route``, or for a local traversal if None."""
    return farthest_first_traversal(to_block(rows), n_picks, route) | {
        "block": np.full(n_picks, block_id)
    }


def _to_ordered_block(picks: ArrowData) -> Block:
    ids = column_to_numpy(picks, "point_id")
    return Block(ids, column_to_matrix(picks), np.zeros_like(ids))


def _predict_route(candidates: pa.Table, n_picks: int) -> Block:
    candidate_block = to_block(
        candidates.select(RIVAL_COLUMNS).rename_columns(["point_id", "v"])
    )
    return _to_ordered_block(
        pa.table(farthest_first_traversal(candidate_block, n_picks))
    )


def _merge_steps_by_bucket(steps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    bucket = (
        salt(MERGE_BUCKETS, F.spark_partition_id(), "pick_rank") + F.col("block")
    ) % MERGE_BUCKETS
    return _merge_steps(steps.withColumn("lane", bucket), [*group_cols, "lane"])


def _merge_steps(steps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate the partial results of different blocks for each traversal step."""
    candidate_order = F.struct("rival_gap", F.bitwise_not("rival_id"))
    return steps.groupBy(*group_cols, "pick_rank").agg(
        *(F.first(name).alias(name) for name in ("point_id", "v")),
        *(F.sum(name).alias(name) for name in ("weight", "total_error")),
        *(F.max(name).alias(name) for name in ("spread", "radius", "rival_gap")),
        *(F.max_by(name, candidate_order).alias(name) for name in RIVAL_COLUMNS),
    )
