"""Readers for the input tables used by the queries."""

from pyspark.sql import DataFrame, SparkSession

from ambit.operators.counting.popularity import purchases
from ambit.operators.spatial.assignment import Centers
from ambit.sources.points import filter_valid_points

PICKUP_DIMENSION = 2
WEIGHTED_DIMENSION = 3
SENSOR_DIMENSION = 7
EMBEDDING_DIMENSION = 64


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def bought(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases(table(spark, data_dir, "invoice_rows"))


def read_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_points(table(spark, data_dir, "pickups"), PICKUP_DIMENSION)


def sensor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_points(
        table(spark, data_dir, "sensor_points"), SENSOR_DIMENSION
    )


def read_weighted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_points(
        table(spark, data_dir, "weighted_points"), WEIGHTED_DIMENSION
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = table(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS point_id", "CAST(embedding AS array<double>) AS v"
    )
    return filter_valid_points(embeddings, EMBEDDING_DIMENSION)


def read_depots(
    spark: SparkSession, data_dir: str, plan_name: str | None = None
) -> Centers:
    """Read the valid centers of one plan, or of all plans if ``plan_name`` is None."""
    centers = filter_valid_points(
        table(spark, data_dir, "depot_plans"), PICKUP_DIMENSION
    )
    return Centers(
        centers if plan_name is None else centers.filter(centers.plan_name == plan_name)
    )
