"""Segment customers by k-center with outliers, so extreme accounts do not distort the segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.operators.clustering.clusters import assign_with_outliers
from ambit.operators.clustering.coreset import (
    build_partition_coresets,
    hash_partition_id,
    required_coreset_size,
    solve_summaries,
)
from ambit.operators.clustering.radius_search import Problem
from ambit.operators.groups import as_single_group, deduplicate_points
from ambit.operators.spatial.assignment import Centers, explode_centers
from ambit.runtime import materialize, write_table

# A fine-grained coreset and radius search keep the objective below 3.99 times the optimum.
ALPHA = 0.18
BISECTIONS = 5


def build_customer_features(purchases_df: DataFrame) -> DataFrame:
    """Build a feature vector per customer: log of distinct products and log of total quantity."""
    return (
        purchases_df.groupBy(F.col("customer_id").alias("point_id"))
        .agg(
            F.count_distinct("product").alias("n_products"),
            F.sum("quantity").alias("total_quantity"),
        )
        .withColumn("v", F.array(F.log("n_products"), F.log("total_quantity")))
    )


def segment_customers(
    purchases_df: DataFrame, k: int, z: int, output: str, n_partitions: int = 2
) -> DataFrame:
    """Write up to ``k`` customers as centers, and return each customer with its nearest center."""
    problem = Problem(k, z, ALPHA)
    customers = materialize(build_customer_features(purchases_df))
    distinct_points = materialize(deduplicate_points(customers))
    coresets = build_partition_coresets(
        distinct_points,
        hash_partition_id(n_partitions),
        required_coreset_size(problem, 2, ALPHA),
    )
    merged_coreset = as_single_group(materialize(coresets.filter("weight > 0")))
    centers = explode_centers(
        solve_summaries(merged_coreset, "group_id", problem, BISECTIONS)
    )
    plan = Centers(
        write_table(centers.withColumn("plan_name", F.lit("segments")), output)
    )
    return assign_with_outliers(
        customers, plan, z, "n_products", "total_quantity"
    ).selectExpr(
        "point_id AS customer_id",
        "n_products",
        "total_quantity",
        "center_id AS center_customer_id",
        "distance",
        "is_outlier",
    )
