"""Assign points to the nearest center in one or more plans."""

import math
from collections.abc import Mapping, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions.hashing import in_sample
from ambit.functions.vectors import with_distances_to
from ambit.kernels.blocks import (
    Batches,
    Block,
    column_to_matrix,
    column_to_numpy,
    group_indices_by_value,
    to_block,
)
from ambit.kernels.geometry import find_two_nearest
from ambit.operators.groups import build_keyed_schema, get_size_and_dimension
from ambit.operators.skew import lookup_join
from ambit.operators.spatial.nearest import find_nearest_targets
from ambit.runtime import collect_if_small, create_local_df, materialize_as_parquet

BROADCAST_CENTERS = 500_000
BROADCAST_NUMBERS = 8_000_000
# Up to this many centers are collected without first checking their dimension.
SMALL_PLAN_MAX_CENTERS = 2_500
# With more center coordinates than this, generated methods become too large for the JIT compiler.
MAX_INLINE_COORDINATES = 32

ASSIGNMENT_SCHEMA = (
    "plan_name string, center_id bigint, distance double, fallback_distance double"
)


def explode_centers(solutions: DataFrame, *keep: str) -> DataFrame:
    """Explode solver results into one ``center_rank``, ``center_id``, ``v`` row per center."""
    exploded = F.posexplode("centers").alias("i", "v")
    return solutions.select(*keep, "center_ids", exploded).selectExpr(
        *keep, "i + 1 AS center_rank", "center_ids[i] AS center_id", "v"
    )


class Centers:
    """Named sets of centers (plans), given as rows of ``plan_name``, ``center_id`` and ``v``.

    Up to ``BROADCAST_CENTERS`` centers and ``BROADCAST_NUMBERS`` total coordinates are collected
    once and broadcast, which avoids shuffling the points. Larger inputs use a distance join, and
    a sample within those limits is used only to bound each point's search radius.

    If the points have an ``own_plan`` column, each is assigned only within the plan it names.
    Otherwise each point is assigned within every plan.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = table.select("plan_name", "center_id", "v")
        collected = collect_if_small(
            self.table, min(SMALL_PLAN_MAX_CENTERS, BROADCAST_CENTERS)
        )
        if collected is None:
            n_centers, dimension = get_size_and_dimension(self.table)
            max_centers = min(BROADCAST_CENTERS, BROADCAST_NUMBERS // dimension)
            is_sampled = in_sample(
                max_centers / n_centers / 2, "plan_name", "center_id"
            )
            self._sample = self.table.filter(is_sampled).limit(max_centers)
            collected = self.table.toArrow() if n_centers <= max_centers else None
        self._plans = None if collected is None else _by_plan(collected)
        self.is_empty = self._plans == {}

    @classmethod
    def of(
        cls, spark: SparkSession, plans: Mapping[str, Mapping[int, Sequence[float]]]
    ) -> Self:
        """Create centers from solver output of the form ``{plan_name: {center_id: vector}}``."""
        rows = [
            {"plan_name": plan_name, "center_id": center_id, "v": v}
            for plan_name, centers in plans.items()
            for center_id, v in centers.items()
        ]
        return cls(
            create_local_df(
                spark, rows, "plan_name string, center_id bigint, v array<double>"
            )
        )

    def assign(self, points: DataFrame, *keep: str) -> DataFrame:
        """Return one assignment per point and plan, passing through the ``keep`` columns.

        ``center_id`` and ``distance`` describe the nearest center, with ties broken by lowest id.
        ``fallback_distance`` is the distance to the second nearest, or infinity if there is none.
        """
        if self._plans is not None:
            return _assign(points, self._plans, keep)
        return _assign_by_join(
            points, self.table, _by_plan(self._sample.toArrow()), keep
        )

    def long_distances(self, points: DataFrame, n: int) -> DataFrame:
        """Return ``plan_name`` and ``distance`` for at least each plan's ``n`` farthest points."""
        assignments = (
            self.assign(points)
            if self._plans is None
            else _assign(points, self._plans, (), n)
        )
        return assignments.select("plan_name", "distance")


def _by_plan(centers: pa.Table) -> dict[str, Block]:
    centers = centers.rename_columns({"center_id": "point_id"})
    indices_by_plan = group_indices_by_value(column_to_numpy(centers, "plan_name"))
    return {
        plan_name: to_block(centers.take(indices))
        for plan_name, indices in indices_by_plan.items()
    }


def _assign(
    points: DataFrame,
    plans: dict[str, Block],
    keep: Sequence[str],
    n_farthest: int | None = None,
) -> DataFrame:
    """Assign points without a shuffle. If set, ``n_farthest`` may cap rows per batch and plan."""
    plan_cols = ["own_plan"] if "own_plan" in points.columns else []
    if len(plans) == 1 and not plan_cols:
        ((plan_name, centers),) = plans.items()
        if centers.x.size <= MAX_INLINE_COORDINATES:
            return _assign_inline(points, plan_name, centers, keep)

    def assign_batch(batch: pa.RecordBatch, plan_name: str) -> pa.RecordBatch:
        nearest_indices, distances, fallback_distances = find_two_nearest(
            column_to_matrix(batch), plans[plan_name].x
        )
        assignments = pa.record_batch(
            {
                **{column: batch[column] for column in keep},
                "plan_name": pa.repeat(plan_name, batch.num_rows),
                "center_id": plans[plan_name].ids[nearest_indices],
                "distance": distances,
                "fallback_distance": fallback_distances,
            }
        )
        return (
            assignments.take(np.argsort(distances)[-n_farthest:])
            if n_farthest
            else assignments
        )

    def assign_partition(batches: Batches) -> Batches:
        for batch in batches:
            if plan_cols:
                for plan_name, indices in group_indices_by_value(
                    column_to_numpy(batch, "own_plan")
                ).items():
                    if plan_name in plans:
                        yield assign_batch(batch.take(indices), plan_name)
            else:
                yield from (assign_batch(batch, plan_name) for plan_name in plans)

    input_df = points.select(*dict.fromkeys([*keep, *plan_cols, "v"]))
    return input_df.mapInArrow(
        assign_partition, build_keyed_schema(points, keep, ASSIGNMENT_SCHEMA)
    )


def _assign_inline(
    points: DataFrame, plan_name: str, centers: Block, keep: Sequence[str]
) -> DataFrame:
    """Assign points within a small plan using native expressions, so rows stay in the JVM."""
    nearest_index = F.expr("int(array_position(_to, array_min(_to))) - 1")
    return with_distances_to(points, centers.x.T.tolist(), "_to").select(
        *keep,
        F.lit(plan_name).alias("plan_name"),
        F.get(F.lit(centers.ids.astype(np.int64)), nearest_index).alias("center_id"),
        F.array_min("_to").alias("distance"),
        F.expr("coalesce(get(sort_array(_to), 1), double('inf')) AS fallback_distance"),
    )


def _assign_by_join(
    points: DataFrame, centers: DataFrame, sample: dict[str, Block], keep: Sequence[str]
) -> DataFrame:
    """Assign points with a distance join, treating each plan as a group.

    Each (point, plan) pair becomes a query point with a materialized surrogate key.
    """
    surrogate_key = F.monotonically_increasing_id()
    plans = centers.select("plan_name").distinct()
    plans = materialize_as_parquet(plans.withColumn("group_id", surrogate_key))
    if "own_plan" in points.columns:
        plan = F.col("own_plan")
    else:
        plan = F.explode(plans.agg(F.collect_list("plan_name")).scalar())
    point = F.struct(*dict.fromkeys([*keep, "v"])).alias("point")
    pairs = lookup_join(
        points.select(point, plan.alias("plan_name")), plans, ["plan_name"], "inner"
    )
    keyed_pairs = pairs.withColumns(
        {
            "point_id": surrogate_key,
            "reach": _search_radius_bound(sample, F.col("point.v")),
        }
    )
    queries = materialize_as_parquet(keyed_pairs).withColumn("v", F.col("point.v"))
    targets = lookup_join(
        centers.withColumnRenamed("center_id", "point_id"), plans, ["plan_name"]
    )
    matches = find_nearest_targets(queries, targets).hint("merge")
    return queries.join(matches, ["group_id", "point_id"]).select(
        *(F.col("point")[name].alias(name) for name in keep),
        "plan_name",
        F.col("target_id").alias("center_id"),
        "distance",
        "fallback_distance",
    )


def _search_radius_bound(sample: dict[str, Block], v: Column) -> Column:
    """Return the distance to the plan's second-nearest sampled center, or infinity if none."""

    @F.arrow_udf("double")
    def compute_search_radius(plan_names: pa.Array, vectors: pa.Array) -> pa.Array:
        batch = pa.record_batch({"plan_name": plan_names, "v": vectors})
        radii = np.full(batch.num_rows, math.inf)
        for plan_name, indices in group_indices_by_value(
            column_to_numpy(batch, "plan_name")
        ).items():
            if plan_name in sample:
                _, _, radii[indices] = find_two_nearest(
                    column_to_matrix(batch.take(indices)), sample[plan_name].x
                )
        return pa.array(radii)

    return compute_search_radius("plan_name", v)
