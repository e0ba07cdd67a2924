"""Coresets: small weighted summaries of a point set, built by farthest-first traversal.

The union of the per-partition coresets is a coreset of the whole table (Ceccarello et al., 2019).
``position`` orders its points by partition and then by selection order, which seeds the solver and
breaks ties.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.functions.hashing import salt
from ambit.operators.clustering.kcenter import CENTERS_SCHEMA, SEARCH_SCHEMA
from ambit.operators.clustering.point_sets import report_per_set
from ambit.operators.clustering.radius_search import (
    PointSet,
    Problem,
    describe_search,
    search_radius,
    search_radius_with_bisection,
)
from ambit.operators.clustering.traversal import traverse_groups
from ambit.operators.groups import as_single_group
from ambit.operators.ordering import with_row_number
from ambit.runtime import materialize

# With k + z + 1 representatives, every point is within this many optimal radii of its own.
CORESET_ALPHA = 2
# The partition count affects the result, so it is independent of cluster size and data volume.
DEFAULT_PARTITIONS = 8


class Solution(NamedTuple):
    initial_guess: float
    final_guess: float
    n_guesses: int
    center_ids: list[int]
    centers: list[list[float]]


def required_coreset_size(problem: Problem, dimension: int, error: float) -> int:
    """Return the size that puts every point within ``error`` optimal radii of its representative.

    Until that bound holds, the representatives are at least that far apart, and only a limited
    number of such points fit in one cluster.
    """
    if error >= 2:
        per_cluster = 1
    elif error >= math.sqrt(2):
        per_cluster = dimension + 1
    else:
        per_cluster = math.floor((1 + 2 / error) ** dimension)
    return problem.k * per_cluster + problem.z + 1


def hash_partition_id(n_partitions: int) -> Column:
    return salt(n_partitions, "point_id")


def build_partition_coresets(
    points: DataFrame, partition_id: Column, size: int
) -> DataFrame:
    """Build a coreset of ``size`` points for each 0-based ``partition_id``."""
    coresets = traverse_groups(points.withColumn("part", partition_id), ["part"], size)
    return coresets.withColumn("position", F.col("part") * size + F.col("pick_rank"))


def coreset_of_files(points: DataFrame, size: int) -> DataFrame:
    """Build a coreset of ``size`` points for each ``file_id``."""
    coresets = traverse_groups(points, ["file_id"], size)
    return coresets.select("file_id", "pick_rank", "point_id", "v", "weight")


def with_global_position(coresets: DataFrame, size: int) -> DataFrame:
    """Add a global ``position`` column to stored per-file coresets."""
    files = with_row_number(
        coresets.filter("pick_rank = 1").select("file_id"), "file_id", "part"
    )
    position = F.col("part") * size + F.col("pick_rank")
    return materialize(coresets.join(files, "file_id").withColumn("position", position))


def _as_points(coreset: DataFrame) -> DataFrame:
    return as_single_group(coreset.selectExpr("position AS point_id", "v", "weight"))


def reduce_coreset(coreset: DataFrame, size: int) -> DataFrame:
    """Reduce a coreset to ``size`` points, preserving its total weight."""
    reduced = traverse_groups(_as_points(coreset), ["group_id"], size)
    reduced = F.broadcast(
        reduced.selectExpr("pick_rank", "point_id AS position", "weight")
    )
    return reduced.join(coreset.select("position", "point_id", "v"), "position").select(
        "pick_rank", "point_id", "v", "weight"
    )


def solve_coreset(coreset: DataFrame, problems: Sequence[Problem]) -> list[Solution]:
    """Run the doubling search for each problem. An empty coreset yields no solutions."""

    def build_report(point_set: PointSet) -> list[dict]:
        searches = (search_radius(point_set, problem) for problem in problems)
        return [
            {
                **describe_search(attempts),
                "center_ids": attempts[-1].center_ids,
                "centers": attempts[-1].centers,
                "number": problem_idx,
            }
            for problem_idx, attempts in enumerate(searches)
        ]

    schema = f"{SEARCH_SCHEMA}, {CENTERS_SCHEMA}, number int"
    rows = report_per_set(
        _as_points(coreset), "group_id", build_report, schema
    ).collect()
    is_center = F.col("position").isin(
        list({position for row in rows for position in row.center_ids})
    )
    id_by_position = dict(
        coreset.filter(is_center).select("position", "point_id").collect()
    )
    return [
        Solution(
            row.initial_guess,
            row.final_guess,
            row.n_guesses,
            [id_by_position[position] for position in row.center_ids],
            row.centers,
        )
        for row in sorted(rows, key=lambda row: row.number)
    ]


def solve_summaries(
    summaries: DataFrame, by: str, problem: Problem, bisections: int
) -> DataFrame:
    """Return ``n_points``, ``center_ids`` and ``centers`` per summary of distinct weighted points.

    Every point must lie within ``problem.alpha`` optimal radii of its representative. The objective
    is then below ``(3 + 4 * alpha) * excess + alpha`` times the optimum, where ``excess`` is the
    overshoot factor of ``search_radius_with_bisection``.
    """

    def build_report(point_set: PointSet) -> list[dict]:
        # At the initial radius a disk contains only its center, so no smaller radius can do better.
        _, disk_factor = problem.disks(1)
        initial_radius = (point_set.least_distance() or 0) / 2 / disk_factor
        solution = search_radius_with_bisection(
            point_set, problem, initial_radius, bisections
        )
        center_fields = {"center_ids": solution.center_ids, "centers": solution.centers}
        return [{"n_points": point_set.total_weight} | center_fields]

    return report_per_set(
        summaries, by, build_report, f"n_points bigint, {CENTERS_SCHEMA}"
    )


def error_by_size(points: DataFrame, by: str, sizes: Sequence[int]) -> DataFrame:
    """Return the distinct representative count and the max and mean error for each coreset size.

    The metrics are aggregated across all groups.
    """
    is_last = F.col("pick_rank") == F.col("coreset_size")
    return (
        traverse_groups(points, [by], max(sizes))
        .withColumn("coreset_size", F.explode(F.lit(list(sizes))))
        .groupBy("coreset_size")
        .agg(
            F.expr("count_if(pick_rank <= coreset_size AND weight > 0) AS n_picks"),
            F.max(F.when(is_last, F.col("radius"))).alias("max_error"),
            (F.sum(F.when(is_last, F.col("total_error"))) / F.sum("weight")).alias(
                "mean_error"
            ),
        )
    )
