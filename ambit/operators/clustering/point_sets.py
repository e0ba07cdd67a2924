"""Solve many point sets: small sets locally in parallel tasks, large sets across the cluster."""

import itertools
import math
import time
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.kernels.blocks import Block, to_block
from ambit.kernels.geometry import (
    MAX_LOW_DIMENSION,
    ball_sums,
    find_closest_distinct_pair,
    distances,
    farthest,
    uncoverable_weight,
    sum_masked_weights,
)
from ambit.operators.clustering.large_sets import report_with_shared_scans
from ambit.operators.clustering.radius_search import (
    Attempt,
    Coordinates,
    Problem,
    Report,
)
from ambit.operators.groups import (
    as_single_group,
    select_point_columns,
    build_keyed_schema,
    map_groups,
    get_size_and_dimension,
    split_by_group_size,
)
from ambit.runtime import create_local_df, materialize_as_parquet, new_scratch_path

# Maximum size of a 2D set solved in a single task. Cost is linear in the dimension and quadratic in
# the size, so the limit scales inversely with the square root of the dimension.
TASK_SET_POINTS = 18_000
# Maximum set size for which a task caches the pairwise distance matrix.
MATRIX_POINTS = 3_000
# Minimum set size at which proving a guess infeasible is cheaper than running the greedy cover.
SCREENED_POINTS = 200
POINTS_PER_TASK = 100_000
# Number of large 2D sets batched into the same jobs. Batches are smaller in higher dimensions.
SETS_TOGETHER = 256


def report_per_set(
    points: DataFrame, group_col: str, report: Report, schema: str
) -> DataFrame:
    """Apply ``report`` to each set of ``point_id``, ``v`` and an optional ``weight``."""
    points = select_point_columns(points, [group_col])
    row_cost = F.sqrt(F.size("v") / 2)
    small_df, large_df = split_by_group_size(
        points, [group_col], TASK_SET_POINTS, POINTS_PER_TASK, row_cost
    )
    reports = _report_small_sets(small_df, group_col, report, schema)
    return (
        reports
        if large_df is None
        else reports.union(_report_large_sets(large_df, group_col, report, schema))
    )


def report_on_table(points: DataFrame, report: Report, schema: str) -> list[dict]:
    """Apply ``report`` to all points as a single set. Empty input produces no records."""
    points = as_single_group(select_point_columns(points))
    n_points, dimension = get_size_and_dimension(points)
    if n_points * math.sqrt(dimension / 2) > TASK_SET_POINTS:
        return report_with_shared_scans(points, [n_points], dimension, report)[0]
    reports = _report_small_sets(points, "group_id", report, schema)
    return reports.drop("group_id").toArrow().to_pylist()


def _report_small_sets(
    points: DataFrame, group_col: str, report: Report, schema: str
) -> DataFrame:
    def run_report(table: pa.Table) -> Iterator[dict]:
        records = report(BlockPoints(to_block(table)))
        yield {name: [record[name] for record in records] for name in records[0]}

    return map_groups(points, [group_col], run_report, schema)


def _report_large_sets(
    points: DataFrame, group_col: str, report: Report, schema: str
) -> DataFrame:
    """Solve large sets in batches of equal dimension. Sorted Parquet enables data skipping."""
    spark = points.sparkSession
    sorted_df = materialize_as_parquet(
        points.drop("group_rows").orderBy(group_col, "point_id")
    )
    schema = build_keyed_schema(points, [group_col], schema)
    output_path = new_scratch_path(spark, "large-sets")
    set_sizes = (
        sorted_df.groupBy(F.size("v").alias("dimension"), group_col)
        .count()
        .orderBy("dimension", group_col)
    )
    for dimension, size_rows in itertools.groupby(
        set_sizes.toLocalIterator(), lambda row: row[0]
    ):
        for batch in itertools.batched(
            size_rows, math.ceil(2 * SETS_TOGETHER / dimension)
        ):
            _, keys, sizes = map(list, zip(*batch))
            group_id = F.array_position(F.lit(keys), F.col(group_col)) - 1
            batch_df = sorted_df.filter(F.col(group_col).isin(keys)).withColumn(
                "group_id", group_id
            )
            results = report_with_shared_scans(
                select_point_columns(batch_df, ["group_id"]), sizes, dimension, report
            )
            records = [
                {group_col: key} | record
                for key, set_records in zip(keys, results)
                for record in set_records
            ]
            create_local_df(spark, records, schema).write.mode("append").parquet(
                output_path
            )
    return spark.read.schema(schema).parquet(output_path)


class BlockPoints:
    """A ``PointSet`` held in memory by a single task."""

    def __init__(self, block: Block) -> None:
        self._block = block
        self.n_points = block.ids.size
        self.total_weight = int(block.weights.sum())

    @cached_property
    def _matrix(self) -> np.ndarray | None:
        x = self._block.x
        should_cache = self.n_points <= MATRIX_POINTS and len(x) <= MAX_LOW_DIMENSION
        return distances(x, x) if should_cache else None

    def clock(self) -> float:
        return time.perf_counter()

    def head(self, n: int) -> tuple[list[int], Coordinates]:
        return self._block.ids[:n].tolist(), self._block.x[:, :n].T.tolist()

    def least_distance(self) -> float | None:
        pair = find_closest_distinct_pair(self._block, self._block)
        return pair and pair[0]

    def attempts(
        self, radii: Iterable[float], problem: Problem, trace: bool = False
    ) -> Iterator[Attempt]:
        _, x, weights = self._block
        for radius in radii:
            min_uncovered, (_, disk_radius) = 0, problem.disks(radius)
            if not trace and self.n_points >= SCREENED_POINTS:
                min_uncovered = uncoverable_weight(
                    x, x, weights, problem.k, disk_radius, problem.z
                )
            is_infeasible = min_uncovered > problem.z
            yield (
                Attempt(radius, [], [], min_uncovered)
                if is_infeasible
                else self._attempt(radius, problem)
            )

    def farthest_from(
        self, centers: Coordinates, n: int
    ) -> Iterable[tuple[float, int]]:
        weighted_points = self._block.take(self._block.weights > 0)
        dists = distances(np.array(centers).T, weighted_points.x).min(axis=0)
        top_indices = np.argsort(-dists)[:n]
        return zip(
            dists[top_indices], weighted_points.weights[top_indices], strict=True
        )

    def diameter(self) -> float:
        x = self._block.x
        return float(
            (farthest(x, x)[1] if self._matrix is None else self._matrix).max()
        )

    def positions(self, ids: Sequence[int]) -> list[int]:
        return (np.searchsorted(self._block.ids, ids) + 1).tolist()

    def _attempt(self, radius: float, problem: Problem) -> Attempt:
        ids, x, weights = self._block
        ball_radius, disk_radius = problem.disks(radius)
        uncovered = np.flatnonzero(weights)
        ball_weights = self._ball_weights(uncovered, ball_radius)
        center_indices = []
        while uncovered.size:
            center_indices.append(ball_weights.argmax())
            in_disk = self._distances_from(center_indices[-1])[uncovered] <= disk_radius
            covered = uncovered[in_disk]
            uncovered = uncovered[~in_disk]
            if len(center_indices) == problem.k:
                break
            if covered.size < uncovered.size:
                ball_weights -= self._ball_weights(covered, ball_radius)
            else:
                ball_weights = self._ball_weights(uncovered, ball_radius)
        uncovered_weight = int(weights[uncovered].sum())
        return Attempt(
            radius,
            ids[center_indices].tolist(),
            x[:, center_indices].T.tolist(),
            uncovered_weight,
        )

    def _distances_from(self, index: int) -> np.ndarray:
        x = self._block.x
        return (
            distances(x[:, [index]], x)[0]
            if self._matrix is None
            else self._matrix[index]
        )

    def _ball_weights(self, indices: np.ndarray, radius: float) -> np.ndarray:
        """For each point, sum the weights of the points at ``indices`` within ``radius`` of it."""
        _, x, weights = self._block
        if self._matrix is None:
            return ball_sums(x, x[:, indices], weights[indices], radius)
        return sum_masked_weights((self._matrix[indices] <= radius).T, weights[indices])
