"""Clustering queries: farthest-first traversal, coresets and k-center with outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.operators.clustering import coreset, kcenter
from ambit.operators.clustering.disk_cover import greedy_cover
from ambit.operators.clustering.radius_search import Problem
from ambit.operators.clustering.traversal import traverse_table
from ambit.plans import adoption, coreset_kcenter, segments
from ambit.plans.kcenter import solve_each_file, solve_dataset
from ambit.plans.outlier_model import OutlierModel, flag_readings
from ambit.queries.coverage import SITE_BALL_RADIUS, SITE_DISK_RADIUS
from ambit.queries.sql_views import SENSORS_SQL, distance_sql
from ambit.queries.tables import (
    PICKUP_DIMENSION,
    SENSOR_DIMENSION,
    bought,
    read_embeddings,
    read_pickups,
    sensor_points,
    table_path,
    read_weighted_points,
)
from ambit.runtime import new_output_dir, write_table
from ambit.sources.points import read_point_set

SMALL_SETS_PROBLEM = Problem(k=3, z=3)
PICKUPS_PROBLEM = Problem(k=10, z=100)
SENSORS_PROBLEM = Problem(k=9, z=200, alpha=coreset.CORESET_ALPHA)

GUESS_COLUMNS = ("initial_guess", "final_guess", "n_guesses")
QUALITY_COLUMNS = ("objective", "diameter", "solution_diameter")


def _read_weighted_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weighted_points(spark, data_dir).filter("weight >= 0")


def kcenter_per_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve k-center per raw point file and report radius guesses, centers, objective and diameters."""
    input_path = table_path(data_dir, "point_files")
    output_dir = new_output_dir(spark, "kcenter-per-file")
    report_df = solve_each_file(
        spark, input_path, SMALL_SETS_PROBLEM.k, SMALL_SETS_PROBLEM.z, output_dir
    ).table
    center_positions = F.col("center_positions").cast("array<int>")
    return report_df.select(
        "file_id", "n_points", *GUESS_COLUMNS, center_positions, *QUALITY_COLUMNS
    )


def kcenter_whole_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact greedy k-center solution over all pickups, without a coreset."""
    input_path = table_path(data_dir, "pickups")
    output_dir = new_output_dir(spark, "kcenter")
    report_df = solve_dataset(
        spark,
        input_path,
        PICKUPS_PROBLEM.k,
        PICKUPS_PROBLEM.z,
        output_dir,
        PICKUP_DIMENSION,
    ).table
    return report_df.select("n_points", *GUESS_COLUMNS, "center_ids", *QUALITY_COLUMNS)


def kcenter_high_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by daily adoption curve, using up to 10 centers and allowing 100 outliers."""
    input_path = table_path(data_dir, "invoice_rows")
    output_dir = new_output_dir(spark, "adoption-kcenter")
    report_df = adoption.run(spark, input_path, k=10, z=100, output=output_dir).table
    return report_df.select(
        "n_points",
        "dimension",
        *GUESS_COLUMNS[1:],
        "center_products",
        *QUALITY_COLUMNS[:2],
    )


def coreset_kcenter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve k-center on per-partition coresets of the raw sensor lines and evaluate on all lines."""
    input_path = table_path(data_dir, "sensor_lines")
    output_dir = new_output_dir(spark, "coreset-kcenter")
    n_partitions = coreset.DEFAULT_PARTITIONS
    result = coreset_kcenter.run(
        spark,
        input_path,
        SENSORS_PROBLEM.k,
        SENSORS_PROBLEM.z,
        n_partitions,
        output_dir,
        SENSOR_DIMENSION,
    )
    return result.table.select(
        "n_points", "n_partitions", *GUESS_COLUMNS, "centers", "objective"
    )


def coreset_kcenter_resumable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve k-center for the pickups using one stored coreset per dispatch file."""
    input_path = table_path(data_dir, "pickups")
    output_dir = new_output_dir(spark, "resumable-kcenter")
    result = coreset_kcenter.run_resumable(
        spark,
        input_path,
        PICKUPS_PROBLEM.k,
        PICKUPS_PROBLEM.z,
        output_dir,
        PICKUP_DIMENSION,
    )
    return result.table.select(
        "n_points", "coreset_size", *GUESS_COLUMNS, "center_ids", "objective"
    )


def coreset_partition_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coreset solutions with the sensor readings partitioned by ID into 16 and 32 groups."""
    points_df = sensor_points(spark, data_dir)
    output_dir = new_output_dir(spark, "partition-sweep")

    def solve(n_groups: int) -> DataFrame:
        partition_key = F.pmod("point_id", F.lit(n_groups))
        run_dir = f"{output_dir}/{n_groups}"
        return coreset_kcenter.cluster_partitions(
            points_df, partition_key, n_groups, SENSORS_PROBLEM, run_dir
        ).table

    results_df = (
        solve(16).union(solve(32)).withColumnRenamed("n_partitions", "n_groups")
    )
    return results_df.select(
        "n_groups", "final_guess", "n_guesses", "center_ids", "objective"
    )


def kcenter_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centers and the objective for the sensor readings across nine combinations of k and z."""
    points_df = sensor_points(spark, data_dir)
    return coreset_kcenter.sweep_parameters(points_df, ks=(6, 9, 12), zs=(0, 200, 300))


def coreset_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a coreset of k + z + 1 weighted pickups for each dispatch file."""
    return coreset.coreset_of_files(
        read_pickups(spark, data_dir), PICKUPS_PROBLEM.witnesses
    )


def coreset_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the per-file coresets into a single stored coreset of k + z + 1 pickups."""
    output_dir = new_output_dir(spark, "coreset-merge")
    file_coresets_df = write_table(
        coreset_by_file(spark, data_dir), f"{output_dir}/files"
    )
    return coreset_kcenter.merge_file_coresets(
        file_coresets_df, PICKUPS_PROBLEM.witnesses, f"{output_dir}/merged"
    )


def coreset_error_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the approximation error of per-file pickup coresets of size 11, 31 and 111."""
    return coreset.error_by_size(
        read_pickups(spark, data_dir), "file_id", sizes=(11, 31, 111)
    )


def farthest_first_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 100 sensor readings by farthest-first traversal, with the covering radius after each step."""
    centers_df = traverse_table(sensor_points(spark, data_dir), 100)
    return centers_df.select("pick_rank", "point_id", "v", "radius")


def embedding_kcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 farthest-first centers from the embeddings, with each cluster's size and radius."""
    return traverse_table(read_embeddings(spark, data_dir), 10).selectExpr(
        "pick_rank AS center_rank", "point_id AS vec_id", "weight", "spread AS radius"
    )


def greedy_disk_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 10 pickups as fixed-radius disk centers and report each one's marginal coverage."""
    return greedy_cover(
        read_pickups(spark, data_dir),
        PICKUPS_PROBLEM.k,
        SITE_BALL_RADIUS,
        SITE_DISK_RADIUS,
    )


def radius_search_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensor readings' initial radius guess per z, and the fallback distance for a zero guess."""
    return kcenter.compute_initial_guesses(
        sensor_points(spark, data_dir), SENSORS_PROBLEM.k, zs=(0, 3, 100, 300)
    )


RADIUS_SEARCH_START_SQL = f"""
WITH points AS (SELECT *, row_number() OVER (ORDER BY point_id) AS place FROM {SENSORS_SQL}),
gaps AS NOT MATERIALIZED (
    SELECT {distance_sql("a.v", "b.v", SENSOR_DIMENSION)} AS gap, a.point_id AS a, b.point_id AS b,
           b.place
    FROM points a JOIN points b ON a.place < b.place),
closest AS (SELECT * FROM gaps WHERE gap > 0 ORDER BY gap, a, b LIMIT 1)
SELECT z,
       if((SELECT count(*) FROM points) > {SENSORS_PROBLEM.k} + z,
          (SELECT min(gap) / 2 FROM gaps WHERE place <= {SENSORS_PROBLEM.k} + z + 1), 0) AS initial_guess,
       (SELECT gap FROM closest) AS least_distance, (SELECT a FROM closest) AS point_a,
       (SELECT b FROM closest) AS point_b
FROM (SELECT unnest([0, 3, 100, 300]) AS z)"""


def weighted_kcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve k-center per weighted set with the radii for raw points (alpha=0) and coresets (alpha=2)."""
    weighted_sets_df = _read_weighted_sets(spark, data_dir)
    return kcenter.compare_alphas(
        weighted_sets_df,
        "set_id",
        SMALL_SETS_PROBLEM.k,
        SMALL_SETS_PROBLEM.z,
        alphas=(0, 2),
    )


def weighted_kcenter_tight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 3.28-approximate k-center solution for each weighted set using bisection."""
    weighted_sets_df = _read_weighted_sets(spark, data_dir)
    return kcenter.solve_sets_with_bisection(
        weighted_sets_df, "set_id", SMALL_SETS_PROBLEM.k, SMALL_SETS_PROBLEM.z
    )


def kcenter_guess_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the radius guesses for each weighted set until all weight is covered."""
    return kcenter.trace_guesses(
        _read_weighted_sets(spark, data_dir), "set_id", Problem(k=3, z=0)
    )


def outlier_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier model on historical sensor readings and count the outliers in each new file."""
    output_dir = new_output_dir(spark, "outlier-model")
    fitted_model = OutlierModel.fit(
        sensor_points(spark, data_dir), SENSORS_PROBLEM.k, SENSORS_PROBLEM.z
    )
    fitted_model.save(spark, f"{output_dir}/model")
    model = OutlierModel.load(spark, f"{output_dir}/model")
    readings_df = read_point_set(
        spark, table_path(data_dir, "sensor_lines"), SENSOR_DIMENSION
    )
    outlier_counts_df = flag_readings(
        readings_df.filter(F.isnull("fault")), model, f"{output_dir}/flagged"
    )
    center_ids = F.lit(model.center_ids).cast("array<bigint>")
    return outlier_counts_df.withColumns(
        {"center_ids": center_ids, "radius": F.lit(model.radius)}
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into 10 segments by purchase variety and volume, flagging 100 outliers."""
    output_dir = new_output_dir(spark, "segments")
    return segments.segment_customers(
        bought(spark, data_dir), k=10, z=100, output=output_dir
    )
