"""Cluster products by adoption curve, using k-center with one dimension per day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambit.functions.calendar import day_of
from ambit.operators.clustering.kcenter import FULL_REPORT_SCHEMA
from ambit.operators.clustering.radius_search import Problem
from ambit.operators.counting.popularity import purchases
from ambit.operators.ordering import with_row_number
from ambit.operators.skew import lookup_join
from ambit.plans.kcenter import write_solution_outputs, solve_points
from ambit.plans.results import JobResult
from ambit.runtime import materialize, compute_num_tasks

COORDINATES_PER_TASK = 4_000_000


def build_adoption_curves(purchases_df: DataFrame) -> DataFrame:
    """Build one adoption vector per ``product``, with 1-based ids in product name order.

    Each date with any purchase is a coordinate holding the cumulative share of the product's
    distinct customers up to that date. Purchases with a null timestamp are ignored.
    """
    dated = purchases_df.filter(F.isnotnull("ts")).withColumn("day", day_of("ts"))
    days = materialize(with_row_number(dated.select("day").distinct(), "day", "axis"))
    dimension = days.count()
    first_purchases = dated.groupBy("product", "customer_id").agg(
        F.min("day").alias("day")
    )
    new_customers = lookup_join(
        first_purchases.groupBy("product", "day").count(), days, ["day"]
    )

    product_window = Window.partitionBy("product")
    running_window = product_window.orderBy("axis")
    steps = new_customers.select(
        "product",
        "axis",
        (
            F.sum("count").over(running_window) / F.sum("count").over(product_window)
        ).alias("share"),
        (F.lead("axis", 1, dimension + 1).over(running_window) - F.col("axis")).alias(
            "n_days"
        ),
    )
    # Most curves have few steps, so assign ids and repartition before expanding to dense vectors.
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("axis", "share", "n_days"))
    ).alias("steps")
    curves = with_row_number(
        steps.groupBy("product").agg(sorted_steps), "product", "point_id"
    )
    n_tasks = compute_num_tasks(
        purchases_df.sparkSession, curves.count() * dimension, COORDINATES_PER_TASK
    )
    vector_expr = """concat(
        array_repeat(0D, int(steps[0].axis) - 1),
        flatten(transform(steps, step -> array_repeat(step.share, int(step.n_days))))) AS v"""
    repartitioned = curves.repartition(n_tasks, "point_id")
    return materialize(repartitioned.selectExpr("product", vector_expr, "point_id"))


def run(spark: SparkSession, path: str, k: int, z: int, output: str) -> JobResult:
    """Cluster adoption curves from a typed Parquet invoice table; write centers and a report."""
    problem = Problem(k, z)
    curves = build_adoption_curves(purchases(spark.read.parquet(path)))
    if record := solve_points(curves, problem):
        center_curves = curves.filter(F.col("point_id").isin(record["center_ids"]))
        product_by_id = dict(center_curves.select("point_id", "product").collect())
        record["center_products"] = [
            product_by_id[point_id] for point_id in record["center_ids"]
        ]
        record["dimension"] = len(record["centers"][0])
    schema = f"{FULL_REPORT_SCHEMA}, dimension int, center_products array<string>"
    return write_solution_outputs(spark, problem, record, schema, {}, output)
