"""Queries that evaluate how well manually defined depot plans cover the pickups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions.calendar import day_of
from ambit.operators.clustering import clusters, objective
from ambit.operators.skew import with_group_aggregates
from ambit.operators.spatial import extent
from ambit.plans import assignments
from ambit.queries.sql_views import DEPOTS_SQL, PICKUPS_SQL, assigned_sql, distance_sql
from ambit.queries.tables import PICKUP_DIMENSION, read_depots, read_pickups
from ambit.runtime import new_output_dir, write_table
from ambit.sources.store import TableStore

N_OUTLIERS = 100
SERVICE_RADIUS = 0.05
# Candidate centers are scored within the ball radius; once selected, they cover the disk radius.
SITE_BALL_RADIUS = 0.00505
SITE_DISK_RADIUS = 0.01515

RANKED_SQL = f"""(
    SELECT *, (row_number() OVER (ORDER BY distance DESC, point_id))::INTEGER AS outlier_rank
    FROM {assigned_sql("current")})"""

MEMBER_RADII_SQL = f"""(
    WITH members AS (SELECT * FROM {RANKED_SQL} WHERE outlier_rank > {N_OUTLIERS})
    SELECT center_id, a.point_id, a.distance, max({distance_sql("a.v", "b.v", 2)}) AS own_radius
    FROM members a JOIN members b USING (center_id) GROUP BY ALL)"""


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to its nearest taxi stand."""
    assigned_df = read_depots(spark, data_dir, "stands").assign(
        read_pickups(spark, data_dir), "point_id"
    )
    return assigned_df.select("point_id", "center_id", "distance")


NEAREST_CENTER_SQL = (
    f"SELECT point_id, center_id, distance FROM {assigned_sql('stands')}"
)


def uncovered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups outside the service radius of every current depot."""
    points_df = read_pickups(spark, data_dir).select("point_id", "v")
    return clusters.uncovered(
        points_df, read_depots(spark, data_dir, "current"), SERVICE_RADIUS
    )


UNCOVERED_POINTS_SQL = f"""
SELECT point_id, v FROM {PICKUPS_SQL}
ANTI JOIN (SELECT * FROM {assigned_sql("current")} WHERE distance <= {SERVICE_RADIUS})
USING (point_id)"""


def center_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups assigned to each center in each plan."""
    return clusters.weights(read_pickups(spark, data_dir), read_depots(spark, data_dir))


CENTER_WEIGHTS_SQL = f"""
SELECT center_id, plan_name, count(point_id) AS weight
FROM {DEPOTS_SQL} LEFT JOIN {assigned_sql()} USING (center_id, plan_name) GROUP BY ALL"""


def kcenter_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's covering radius, allowing 0, 100 or 300 outliers."""
    points_df = read_pickups(spark, data_dir)
    plans = read_depots(spark, data_dir)
    return objective.compute_plan_objectives(points_df, plans, zs=(0, 100, 300))


KCENTER_OBJECTIVE_SQL = f"""
SELECT plan_name, z, coalesce(list_min(longest[1:z + 1]), 0) AS objective
FROM (SELECT DISTINCT plan_name, unnest([0, 100, 300]) AS z FROM {DEPOTS_SQL})
LEFT JOIN (SELECT plan_name, max(distance, 301) AS longest FROM {assigned_sql()} GROUP BY ALL)
USING (plan_name)"""


def approx_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plan's covering radius, allowing 1%, 5% or 10% outliers."""
    assigned_df = read_depots(spark, data_dir).assign(read_pickups(spark, data_dir))
    return objective.estimate_objectives(assigned_df, percents=(1, 5, 10))


def daily_plan_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current plan's daily covering radius, excluding each day's farthest 1% of pickups."""
    pickups_df = read_pickups(spark, data_dir).filter(F.isnotnull("ts"))
    pickups_df = pickups_df.withColumn("pickup_date", day_of("ts"))
    assigned_df = read_depots(spark, data_dir, "current").assign(
        pickups_df, "pickup_date"
    )
    return objective.compute_trimmed_objective(assigned_df, "pickup_date", percent=1)


DAILY_PLAN_OBJECTIVE_SQL = f"""
SELECT ts::DATE AS pickup_date, count(*) AS n_points, count(*) // 100 AS z,
       list(distance ORDER BY distance DESC)[count(*) // 100 + 1] AS objective,
       max(distance) AS max_distance
FROM {assigned_sql("current")} WHERE ts IS NOT NULL GROUP BY ALL"""


def outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers excluded from the current plan's objective, ranked by descending distance."""
    assigned_df = read_depots(spark, data_dir, "current").assign(
        read_pickups(spark, data_dir), "point_id"
    )
    outliers_df = objective.farthest_points(assigned_df, N_OUTLIERS)
    return outliers_df.select("outlier_rank", "point_id", "center_id", "distance")


OUTLIER_POINTS_SQL = f"""
SELECT outlier_rank, point_id, center_id, distance
FROM {RANKED_SQL} WHERE outlier_rank <= {N_OUTLIERS}"""


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current cluster's size, radius, mean distance and exact diameter, excluding outliers."""
    points_df = read_pickups(spark, data_dir)
    plan = read_depots(spark, data_dir, "current")
    return clusters.profile_clusters(points_df, plan, N_OUTLIERS, PICKUP_DIMENSION)


CLUSTER_PROFILE_SQL = f"""
SELECT c.center_id, count(m.point_id) AS n_points,
       count(r.point_id) - count(m.point_id) AS n_outliers, max(m.distance) AS radius,
       avg(m.distance) AS mean_distance, max(m.own_radius) AS diameter
FROM {DEPOTS_SQL} c LEFT JOIN {RANKED_SQL} r USING (center_id)
LEFT JOIN {MEMBER_RADII_SQL} m USING (point_id)
WHERE c.plan_name = 'current' GROUP BY ALL"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of each cluster in the current plan, excluding 100 outliers."""
    plan = read_depots(spark, data_dir, "current")
    return clusters.estimate_silhouettes(
        read_pickups(spark, data_dir), plan, N_OUTLIERS, PICKUP_DIMENSION
    )


def cluster_recenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the member of each current cluster that would minimize its radius if used as the center."""
    points_df = read_pickups(spark, data_dir)
    plan = read_depots(spark, data_dir, "current")
    return clusters.recenter(points_df, plan, N_OUTLIERS, PICKUP_DIMENSION)


CLUSTER_RECENTER_SQL = f"""
SELECT center_id, max(distance) AS radius_before,
       first(point_id ORDER BY own_radius, point_id) AS best_point_id,
       min(own_radius) AS radius_after
FROM {MEMBER_RADII_SQL} GROUP BY ALL"""


def center_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closing each current depot would affect its assigned pickups and the objective."""
    points_df = read_pickups(spark, data_dir)
    plan = read_depots(spark, data_dir, "current")
    return clusters.center_removal_impact(points_df, plan, N_OUTLIERS)


CENTER_CLOSURE_IMPACT_SQL = f"""
WITH centers AS (SELECT * FROM {DEPOTS_SQL} WHERE plan_name = 'current'),
rerouted AS (
    SELECT closed.center_id, p.point_id, p.center_id = closed.center_id AS moves, p.distance,
           min({distance_sql("p.v", "other.v", 2)}) AS detour
    FROM centers closed JOIN centers other ON closed.center_id <> other.center_id
    LEFT JOIN {assigned_sql("current")} p ON p.plan_name = closed.plan_name GROUP BY ALL)
SELECT center_id, count(*) FILTER (moves) AS n_points,
       avg(detour) FILTER (moves) AS mean_fallback_distance,
       coalesce(list_min(max(distance, {N_OUTLIERS + 1})), 0) AS objective_before,
       coalesce(list_min(max(detour, {N_OUTLIERS + 1})), 0) AS objective_after
FROM rerouted GROUP BY ALL"""


def next_center_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each plan's next center: the site with the most uncovered pickups within the ball radius."""
    points_df = read_pickups(spark, data_dir)
    plans = read_depots(spark, data_dir)
    return clusters.select_next_centers(
        points_df, plans, SITE_BALL_RADIUS, SITE_DISK_RADIUS, PICKUP_DIMENSION
    )


NEXT_CENTER_SITE_SQL = f"""
WITH unserved AS (
    SELECT *, count(*) OVER (PARTITION BY plan_name) AS n_uncovered
    FROM {assigned_sql()} WHERE distance > {SITE_DISK_RADIUS})
SELECT * FROM (
    SELECT u.plan_name, u.n_uncovered, p.point_id,
           count(*) FILTER ({distance_sql("p.v", "u.v", 2)} <= {SITE_BALL_RADIUS}) AS ball_weight,
           count(*) FILTER ({distance_sql("p.v", "u.v", 2)} <= {SITE_DISK_RADIUS}) AS newly_covered
    FROM {PICKUPS_SQL} p JOIN unserved u ON u.v[1] BETWEEN p.v[1] - 0.016 AND p.v[1] + 0.016
    GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY plan_name ORDER BY ball_weight DESC, point_id) = 1"""


def solution_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum distance between centers in each plan, or 0 for a single-center plan."""
    centers_df = read_depots(spark, data_dir).table.withColumnRenamed(
        "center_id", "point_id"
    )
    grouped_df = with_group_aggregates(
        centers_df, ["plan_name"], group_id=F.min("point_id")
    )
    diameters_df = extent.diameters(grouped_df, PICKUP_DIMENSION)
    return diameters_df.join(
        centers_df, diameters_df.group_id == centers_df.point_id
    ).select("plan_name", "diameter")


SOLUTION_DIAMETER_SQL = f"""
SELECT plan_name, max({distance_sql("a.v", "b.v", 2)}) AS diameter
FROM {DEPOTS_SQL} a JOIN {DEPOTS_SQL} b USING (plan_name) GROUP BY ALL"""


def assignment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch stored assignments from the current to the proposed plan and summarize the reassignments."""
    store = TableStore(spark, new_output_dir(spark, "assignments"))
    assignments.assign_points(
        read_pickups(spark, data_dir), read_depots(spark, data_dir, "current"), store
    )
    assignments.switch_plan(read_depots(spark, data_dir, "proposed"), store)
    return assignments.summarize_reassignments(store)


ASSIGNMENT_MOVES_SQL = f"""
SELECT a.center_id AS from_center_id, b.center_id AS to_center_id, count(*) AS n_points,
       avg(a.distance) AS mean_distance_before, avg(b.distance) AS mean_distance_after
FROM {assigned_sql("current")} a JOIN {assigned_sql("proposed")} b USING (point_id) GROUP BY ALL"""


def trimmed_means_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the proposed depots with five iterations of trimmed k-means, excluding outliers."""
    points_df = read_pickups(spark, data_dir)
    plan = read_depots(spark, data_dir, "proposed")
    refitted_df = clusters.run_trimmed_kmeans(
        points_df, plan, N_OUTLIERS, 5, PICKUP_DIMENSION
    )
    return write_table(refitted_df, new_output_dir(spark, "refitted-plan")).selectExpr(
        "center_id", "v[0] AS lat", "v[1] AS lon", "n_points", "mean_distance"
    )
