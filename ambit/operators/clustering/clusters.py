"""Profile and refine the clusters defined by a plan's centers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.functions.vectors import distance, aggregate_per_axis
from ambit.operators.clustering.objective import farthest_points
from ambit.operators.clustering.silhouette import estimate_mean_silhouettes
from ambit.operators.groups import deduplicate_points
from ambit.operators.ordering import get_top_n_per_group
from ambit.operators.skew import broadcast_if_small, lookup_join
from ambit.operators.spatial.assignment import Centers
from ambit.operators.spatial.balls import find_densest_balls
from ambit.operators.spatial.extent import find_minimax_centers, diameters
from ambit.runtime import materialize


def uncovered(points: DataFrame, plan: Centers, radius: float) -> DataFrame:
    """Return the points farther than ``radius`` from every center in the plan."""
    if plan.is_empty:
        return points
    assigned = plan.assign(points, *points.columns)
    return assigned.filter(F.col("distance") > radius).select(*points.columns)


def weights(points: DataFrame, plans: Centers) -> DataFrame:
    """Return each center's ``weight``: the number of points assigned to it within its plan."""
    counts = plans.assign(points).groupBy("center_id").count()
    return plans.table.join(counts, "center_id", "left").select(
        "center_id", "plan_name", F.zeroifnull("count").alias("weight")
    )


def assign_with_outliers(
    points: DataFrame, plan: Centers, z: int, *keep_cols: str
) -> DataFrame:
    """Assign each point a ``center_id`` and ``distance``; ``is_outlier`` flags the z farthest."""
    assigned = plan.assign(points, "point_id", *keep_cols)
    outliers = farthest_points(assigned, z).select(
        "point_id", F.lit(True).alias("is_outlier")
    )
    flagged = assigned.join(broadcast_if_small(outliers, z), "point_id", "left")
    return flagged.fillna({"is_outlier": False}).drop("plan_name", "fallback_distance")


def _select_inliers(assigned: DataFrame) -> DataFrame:
    return assigned.filter("NOT is_outlier").withColumnRenamed("center_id", "group_id")


def profile_clusters(
    points: DataFrame, plan: Centers, z: int, dimension: int
) -> DataFrame:
    """Return per-center inlier and outlier counts, and inlier radius, mean distance and diameter."""
    assigned = materialize(assign_with_outliers(points, plan, z, "v"))
    cluster_stats = assigned.groupBy("center_id").agg(
        F.expr("count_if(NOT is_outlier) AS n_points"),
        F.expr("count_if(is_outlier) AS n_outliers"),
        F.expr("max(distance) FILTER (WHERE NOT is_outlier) AS radius"),
        F.expr("avg(distance) FILTER (WHERE NOT is_outlier) AS mean_distance"),
    )
    cluster_diameters = diameters(_select_inliers(assigned), dimension).selectExpr(
        "group_id center_id", "diameter"
    )
    return (
        plan.table.select("center_id")
        .join(cluster_stats, "center_id", "left")
        .join(cluster_diameters, "center_id", "left")
        .fillna({"n_points": 0, "n_outliers": 0})
    )


def recenter(points: DataFrame, plan: Centers, z: int, dimension: int) -> DataFrame:
    """Return each non-empty cluster's minimax member and the radius before and after recentering."""
    inliers = materialize(_select_inliers(assign_with_outliers(points, plan, z, "v")))
    current_radii = inliers.groupBy("group_id").agg(
        F.max("distance").alias("radius_before")
    )
    return current_radii.join(
        find_minimax_centers(inliers, dimension), "group_id"
    ).selectExpr(
        "group_id AS center_id",
        "radius_before",
        "point_id best_point_id",
        "radius radius_after",
    )


def estimate_silhouettes(
    points: DataFrame, plan: Centers, z: int, dimension: int
) -> DataFrame:
    """Return the size and estimated mean silhouette score of each non-empty cluster."""
    inliers = materialize(_select_inliers(assign_with_outliers(points, plan, z, "v")))
    return estimate_mean_silhouettes(inliers, dimension).withColumnRenamed(
        "group_id", "center_id"
    )


def center_removal_impact(points: DataFrame, plan: Centers, z: int) -> DataFrame:
    """Return the objective before and after removing each center individually.

    Removing a center only reassigns its own points to their fallback center, so the new farthest
    points are among its z + 1 largest fallback distances and the z + 1 farthest points overall.
    Plans with fewer than two centers yield no rows.
    """
    assigned = plan.assign(points)
    farthest = assigned.orderBy(F.desc("distance")).limit(z + 1)
    farthest_array = farthest.agg(
        F.collect_list(F.struct("distance", "center_id"))
    ).scalar()
    cluster_stats = assigned.groupBy("center_id").agg(
        F.count("*").alias("n_points"),
        F.avg("fallback_distance").alias("mean_fallback_distance"),
    )
    fallbacks = (
        get_top_n_per_group(
            assigned, ["center_id"], [F.desc("fallback_distance")], z + 1
        )
        .groupBy("center_id")
        .agg(F.collect_list("fallback_distance").alias("moved"))
    )
    unaffected_sql = "filter(overall, far -> far.center_id != center_id).distance"
    top_distances_sql = f"slice(sort_array(concat({unaffected_sql}, coalesce(moved, array())), false), 1, {z + 1})"
    return (
        plan.table.select("center_id")
        .filter(plan.table.agg(F.count("*")).scalar() > 1)
        .join(cluster_stats, "center_id", "left")
        .join(fallbacks, "center_id", "left")
        .withColumn("overall", farthest_array)
        .selectExpr(
            "center_id",
            "coalesce(n_points, 0) AS n_points",
            "mean_fallback_distance",
            "coalesce(array_min(overall.distance), 0) AS objective_before",
            f"coalesce(array_min({top_distances_sql}), 0) AS objective_after",
        )
    )


def select_next_centers(
    points: DataFrame,
    plans: Centers,
    ball_radius: float,
    disk_radius: float,
    dimension: int,
) -> DataFrame:
    """Greedily select one more center for each plan that leaves points beyond ``disk_radius``."""
    group_ids = plans.table.groupBy("plan_name").agg(
        F.min("center_id").alias("group_id")
    )
    assigned = plans.assign(deduplicate_points(points), "point_id", "v", "weight")
    uncovered_weight = F.when(F.col("distance") > disk_radius, F.col("weight")).alias(
        "weight"
    )
    candidates = materialize(
        lookup_join(assigned, group_ids, ["plan_name"]).select(
            "plan_name", "group_id", "point_id", "v", uncovered_weight
        )
    )
    next_centers = find_densest_balls(
        candidates, ball_radius, dimension
    ).withColumnRenamed("v", "site")
    covered_weight = F.when(
        distance("v", "site", dimension) <= disk_radius, F.col("weight")
    )
    return (
        lookup_join(
            candidates.filter("weight > 0").drop("point_id"), next_centers, ["group_id"]
        )
        .groupBy("plan_name", "point_id", "ball_weight")
        .agg(
            F.sum("weight").alias("n_uncovered"),
            F.sum(covered_weight).alias("newly_covered"),
        )
        .select("plan_name", "n_uncovered", "point_id", "ball_weight", "newly_covered")
    )


def run_trimmed_kmeans(
    points: DataFrame, plan: Centers, z: int, iterations: int, dimension: int
) -> DataFrame:
    """Move each center to the mean of its inliers, ``iterations`` times.

    Centers without inliers are unchanged. Returns the plan with ``n_points``, the inlier count from
    the last iteration, and those inliers' ``mean_distance`` to the final center.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    centroids = None
    for _ in range(iterations):
        plan = plan if centroids is None else Centers(centroids)
        inliers = assign_with_outliers(points, plan, z, "v").filter("NOT is_outlier")
        means = aggregate_per_axis(inliers, ["center_id"], dimension, mean="avg")
        centroids = materialize(
            plan.table.join(means, "center_id", "left").selectExpr(
                "plan_name", "center_id", "coalesce(mean, v) AS v"
            )
        )
    cluster_stats = (
        lookup_join(
            inliers, centroids.selectExpr("center_id", "v AS place"), ["center_id"]
        )
        .groupBy("center_id")
        .agg(
            F.count("*").alias("n_points"),
            F.avg(distance("v", "place", dimension)).alias("mean_distance"),
        )
    )
    return centroids.join(cluster_stats, "center_id", "left").fillna({"n_points": 0})
