"""Score centers by the radius needed to cover all points except the z farthest.

Only the z + 1 farthest points affect the objective, so each task emits at most that many.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.operators.clustering.radius_search import Coordinates
from ambit.operators.ordering import with_running_totals, get_top_n_per_group, get_top_n
from ambit.operators.skew import with_group_aggregates
from ambit.operators.spatial.assignment import Centers, explode_centers

# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def farthest_points(assignments: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` points farthest from their center, by ``outlier_rank`` (ties: lowest id)."""
    return get_top_n(assignments, [F.desc("distance"), "point_id"], n, "outlier_rank")


def top_distances_per_plan(distances: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` largest ``distance`` values per ``plan_name``, ranked in ``place``."""
    return get_top_n_per_group(
        distances, ["plan_name"], [F.desc("distance")], n, "place"
    )


def _get_top_distances(points: DataFrame, plans: Centers, z: int) -> DataFrame:
    return top_distances_per_plan(plans.long_distances(points, z + 1), z + 1)


def _objective_distance(z: Column) -> Column:
    """Aggregate ``top_distances_per_plan`` to the distance at rank z + 1, or 0 if there is none."""
    return F.max(F.when(F.col("place") > z, F.col("distance")).otherwise(0.0)).alias(
        "objective"
    )


def compute_plan_objectives(
    points: DataFrame, centers: Centers, zs: Sequence[int]
) -> DataFrame:
    """Compute the ``objective`` per plan and ``z``.

    Falls back to the minimum distance if there are too few points, and to 0 if there are none.
    """
    return (
        centers.table.select("plan_name")
        .distinct()
        .join(_get_top_distances(points, centers, max(zs)), "plan_name", "left")
        .withColumn("z", F.explode(F.lit(list(zs))))
        .groupBy("plan_name", "z")
        .agg(
            F.expr(
                "coalesce(min(distance) FILTER (WHERE place <= z + 1), 0) AS objective"
            )
        )
    )


def score_plans(
    points: DataFrame, plans: Sequence[Coordinates], zs: Sequence[int]
) -> list[dict[int, float]]:
    """Compute each plan's objective for every z in one scan, or 0 if there are too few points."""
    plans_by_name = {
        str(index): dict(enumerate(centers)) for index, centers in enumerate(plans)
    }
    objectives = (
        _get_top_distances(
            points, Centers.of(points.sparkSession, plans_by_name), max(zs)
        )
        .withColumn("z", F.explode(F.lit(list(zs))))
        .groupBy("plan_name", "z")
        .agg(_objective_distance(F.col("z")))
    )
    scores = {(name, z): objective for name, z, objective in objectives.collect()}
    return [{z: scores.get((name, z), 0.0) for z in zs} for name in plans_by_name]


def score_groups(
    points: DataFrame, solutions: DataFrame, group_col: str, z: int
) -> DataFrame:
    """Add the ``objective`` of each group's ``center_ids`` and ``centers`` over its own points."""
    plan_name = F.col(group_col).cast("string")
    solutions = solutions.withColumn("plan_name", plan_name)
    plans = Centers(explode_centers(solutions, "plan_name"))
    top_distances = _get_top_distances(
        points.withColumn("own_plan", plan_name), plans, z
    )
    objectives = top_distances.groupBy("plan_name").agg(_objective_distance(F.lit(z)))
    return solutions.join(objectives, "plan_name").drop("plan_name")


def compute_trimmed_objective(
    assignments: DataFrame, group_col: str, percent: int
) -> DataFrame:
    """Compute the exact objective per group, excluding the farthest ``percent`` of its points.

    Because z grows with the data, an approximate percentile with a safety margin first selects the
    upper tail. Only that tail is ranked, in range partitions.
    """
    cutoff_quantile = max(0.0, 1 - percent / 100 - 4 / PERCENTILE_ACCURACY)
    tail = with_group_aggregates(
        assignments,
        [group_col],
        n_points=F.count("*"),
        cutoff=F.percentile_approx("distance", cutoff_quantile, PERCENTILE_ACCURACY),
    ).filter("distance >= cutoff")
    distance_counts = tail.groupBy(group_col, "n_points", "distance").count()
    return (
        with_running_totals(
            distance_counts,
            "distance",
            {"place": F.col("count")},
            [group_col],
            descending=True,
        )
        .withColumn("z", F.expr(f"n_points * {percent} DIV 100"))
        .groupBy(group_col, "n_points", "z")
        .agg(_objective_distance(F.col("z")), F.max("distance").alias("max_distance"))
    )


def estimate_objectives(assignments: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate the objective per plan and ``outlier_percent``, with at most 0.1% rank error."""
    quantiles = [1 - percent / 100 for percent in percents]
    return (
        assignments.groupBy("plan_name")
        .agg(
            F.count("*").alias("n_points"),
            F.percentile_approx("distance", quantiles, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.posexplode(F.lit(list(percents))).alias("i", "outlier_percent"))
        .selectExpr(
            "plan_name",
            "outlier_percent",
            "n_points",
            "n_points * outlier_percent DIV 100 AS z",
            "estimates[i] AS objective_estimate",
        )
    )
