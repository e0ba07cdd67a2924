"""Distance, density and extent queries over point tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions.calendar import day_of
from ambit.operators.clustering import zones
from ambit.operators.groups import deduplicate_points
from ambit.operators.spatial import balls, extent, nets, pairs
from ambit.queries.sql_views import PICKUPS_SQL, SENSORS_SQL, distance_sql, points_sql
from ambit.queries.tables import (
    EMBEDDING_DIMENSION,
    PICKUP_DIMENSION,
    SENSOR_DIMENSION,
    WEIGHTED_DIMENSION,
    read_embeddings,
    read_pickups,
    sensor_points,
    read_weighted_points,
)
from ambit.runtime import create_local_df, materialize, new_output_dir, write_table

SAME_SPOT_RADIUS = 0.00025
SAME_BLOCK_RADIUS = 0.00205
WALKING_RADIUS = 0.01005
SENSOR_BALL_RADIUS = 6.0


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the pairwise distances within each weighted point set."""
    distances_df = pairs.compute_pairwise_distances(
        read_weighted_points(spark, data_dir), "set_id", WEIGHTED_DIMENSION
    )
    return write_table(distances_df, new_output_dir(spark, "distances"))


PAIRWISE_DISTANCES_SQL = f"""
WITH points AS {points_sql("weighted_points", WEIGHTED_DIMENSION)}
SELECT a.set_id, a.point_id AS point_a, b.point_id AS point_b,
       {distance_sql("a.v", "b.v", WEIGHTED_DIMENSION)} AS distance
FROM points a JOIN points b ON a.set_id = b.set_id AND a.point_id < b.point_id"""


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of distinct pickup locations within SAME_SPOT_RADIUS of each other."""
    return pairs.pairs_within(read_pickups(spark, data_dir), SAME_SPOT_RADIUS)


RADIUS_PAIRS_SQL = f"""
WITH places AS (SELECT v, min(point_id) AS id, count(*) AS n FROM {PICKUPS_SQL} GROUP BY v)
SELECT a.id AS location_a, b.id AS location_b, {distance_sql("a.v", "b.v", 2)} AS distance,
       a.n * b.n AS n_point_pairs
FROM places a JOIN places b ON b.v[1] BETWEEN a.v[1] - 0.001 AND a.v[1] + 0.001
WHERE a.id < b.id AND distance <= {SAME_SPOT_RADIUS}"""


def ball_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup's local density as the exact number of pickups within SAME_BLOCK_RADIUS."""
    return balls.compute_point_densities(
        read_pickups(spark, data_dir), SAME_BLOCK_RADIUS, PICKUP_DIMENSION
    )


BALL_MEMBERS_SQL = f"""(
    SELECT a.*, b.ts AS member_ts
    FROM {PICKUPS_SQL} a JOIN {PICKUPS_SQL} b ON b.v[1] BETWEEN a.v[1] - 0.003 AND a.v[1] + 0.003
    WHERE {distance_sql("a.v", "b.v", 2)} <= {SAME_BLOCK_RADIUS})"""

BALL_WEIGHTS_SQL = (
    f"SELECT point_id, count(*) AS ball_weight FROM {BALL_MEMBERS_SQL} GROUP BY ALL"
)


def densest_ball_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, find the pickup with the most same-day pickups within SAME_BLOCK_RADIUS."""
    pickups_df = read_pickups(spark, data_dir).filter(F.isnotnull("ts"))
    pickups_df = pickups_df.withColumn(
        "group_id", F.unix_date(day_of("ts")).cast("bigint")
    )
    locations_df = materialize(deduplicate_points(pickups_df, ["group_id"]))
    daily_totals_df = locations_df.groupBy("group_id").agg(
        F.sum("weight").alias("n_points")
    )
    densest_df = balls.find_densest_balls(
        locations_df, SAME_BLOCK_RADIUS, PICKUP_DIMENSION
    ).join(daily_totals_df, "group_id")
    pickup_date = F.date_from_unix_date(F.col("group_id").cast("int")).alias(
        "pickup_date"
    )
    return densest_df.select(pickup_date, "point_id", "v", "ball_weight", "n_points")


DENSEST_BALL_BY_DAY_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY pickup_date) AS n_points
FROM (SELECT ts::DATE AS pickup_date, point_id, v, count(*) AS ball_weight
      FROM {BALL_MEMBERS_SQL} WHERE ts::DATE = member_ts::DATE GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY ball_weight DESC, point_id) = 1"""


def dense_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected dense zones and the pickups outside them, to help choose k and z."""
    return zones.find_dense_zones(
        read_pickups(spark, data_dir), SAME_BLOCK_RADIUS, 5, 0.001, PICKUP_DIMENSION
    )


def isolated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor readings with fewer than three neighbours, to help choose the number of outliers."""
    return balls.find_isolated_points(
        sensor_points(spark, data_dir), SENSOR_BALL_RADIUS, 3, SENSOR_DIMENSION
    )


ISOLATED_POINTS_SQL = f"""
SELECT a.point_id, (count(*) - 1)::INTEGER AS n_neighbours
FROM {SENSORS_SQL} a JOIN {SENSORS_SQL} b ON b.v[1] BETWEEN a.v[1] - 7 AND a.v[1] + 7
WHERE {distance_sql("a.v", "b.v", SENSOR_DIMENSION)} <= {SENSOR_BALL_RADIUS}
GROUP BY ALL HAVING n_neighbours < 3"""


def approx_ball_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor reading's local density in time linear in the number of readings."""
    return balls.estimate_densities(sensor_points(spark, data_dir), SENSOR_BALL_RADIUS)


def point_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact diameter of the sensor readings and the IDs of the farthest pair."""
    farthest_pair = extent.find_farthest_pair(
        sensor_points(spark, data_dir), SENSOR_DIMENSION
    )
    schema = "diameter double, point_a bigint, point_b bigint, n_points bigint"
    return create_local_df(
        spark, [farthest_pair.asDict()] if farthest_pair else [], schema
    )


POINT_DIAMETER_SQL = f"""
SELECT {distance_sql("a.v", "b.v", SENSOR_DIMENSION)} AS diameter, a.point_id AS point_a,
       b.point_id AS point_b, (SELECT count(*) FROM {SENSORS_SQL}) AS n_points
FROM {SENSORS_SQL} a JOIN {SENSORS_SQL} b ON a.point_id < b.point_id
ORDER BY diameter DESC, point_a, point_b LIMIT 1"""


def approx_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on the diameter of the embeddings, at most a factor of 2 apart."""
    bounds = extent.compute_diameter_bounds(
        read_embeddings(spark, data_dir), EMBEDDING_DIMENSION
    )
    base_schema = "n_points bigint, point_a bigint, point_b bigint"
    schema = f"{base_schema}, lower_bound double, upper_bound double"
    bounds_df = create_local_df(spark, [bounds.asDict()] if bounds else [], schema)
    return bounds_df.withColumnsRenamed({"point_a": "vec_a", "point_b": "vec_b"})


def radius_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select well-separated centers that cover every pickup within WALKING_RADIUS."""
    return nets.cover_at_radius(
        read_pickups(spark, data_dir), WALKING_RADIUS, PICKUP_DIMENSION
    )
