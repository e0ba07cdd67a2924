"""k-center with outliers for large tables: build a coreset per partition, solve, then score.

The objective is measured exactly over all points, and is at most 24 times the optimum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.operators.clustering.coreset import (
    CORESET_ALPHA,
    DEFAULT_PARTITIONS,
    coreset_of_files,
    build_partition_coresets,
    hash_partition_id,
    with_global_position,
    reduce_coreset,
    solve_coreset,
)
from ambit.operators.clustering.kcenter import CENTERS_SCHEMA, SEARCH_SCHEMA
from ambit.operators.clustering.objective import score_plans
from ambit.operators.clustering.radius_search import Problem
from ambit.operators.groups import build_keyed_schema
from ambit.operators.skew import lookup_join
from ambit.plans.kcenter import write_solution_outputs, read_valid_points
from ambit.plans.results import JobResult
from ambit.runtime import Stopwatch, create_local_df, materialize, write_table
from ambit.sources.files import count_sequential_paths
from ambit.sources.store import TableStore, TableSpec
from ambit.sources.text import Source

REPORT_SCHEMA = f"n_points bigint, n_partitions int, coreset_size bigint, {SEARCH_SCHEMA}, {CENTERS_SCHEMA}, objective double"
FILES_PER_COMMIT = 10_000


def _solve_and_score(
    points: DataFrame, coreset: DataFrame, problem: Problem, stopwatch: Stopwatch
) -> dict:
    n_points, size = coreset.agg(F.sum("weight"), F.count("*")).first()
    if not size:
        return {}
    with stopwatch.phase("solver"):
        (solution,) = solve_coreset(coreset, [problem])
    with stopwatch.phase("scoring"):
        objective = score_plans(points, [solution.centers], [problem.z])[0][problem.z]
    return solution._asdict() | {
        "n_points": n_points,
        "coreset_size": size,
        "objective": objective,
    }


def cluster_partitions(
    points: DataFrame,
    part: Column,
    n_partitions: int,
    problem: Problem,
    output: str,
    upstream_metrics: dict | None = None,
) -> JobResult:
    """Cluster points partitioned by ``part`` (0 to ``n_partitions - 1``); write the ``coreset``."""
    stopwatch = Stopwatch()
    with stopwatch.phase("coreset"):
        partition_coresets = build_partition_coresets(points, part, problem.witnesses)
        coreset = write_table(partition_coresets, f"{output}/coreset")
    if record := _solve_and_score(points, coreset, problem, stopwatch):
        record["n_partitions"] = n_partitions
    metrics = (upstream_metrics or {}) | stopwatch.figures
    return write_solution_outputs(
        points.sparkSession, problem, record, REPORT_SCHEMA, metrics, output
    )


def run(
    spark: SparkSession,
    source: Source,
    k: int,
    z: int,
    n_partitions: int,
    output: str,
    dimension: int | None = None,
    strict: bool = False,
) -> JobResult:
    """Read point files, hash the points into ``n_partitions`` partitions, and cluster them."""
    problem = Problem(k, z, CORESET_ALPHA)
    stopwatch = Stopwatch()
    if n_partitions < 1:
        raise ValueError("the number of partitions must be at least 1")
    with stopwatch.phase("reading"):
        points, rejected = read_valid_points(spark, source, output, dimension, strict)
    points = points.select("point_id", "v")
    metrics = rejected | stopwatch.figures
    return cluster_partitions(
        points, hash_partition_id(n_partitions), n_partitions, problem, output, metrics
    )


def store_file_coresets(
    points: DataFrame,
    size: int,
    store: TableStore,
    files_per_commit: int = FILES_PER_COMMIT,
) -> DataFrame:
    """Build and store any missing coresets, and return the coresets of the files in ``points``.

    Coresets are committed in batches, so an interruption loses at most one batch. A text file's
    point ids shift when a file is added before it, so stored ids are offset by the change in their
    file's first id.
    """
    coreset_schema = "pick_rank int, point_id bigint, v array<double>, weight bigint, first_id bigint"
    table = TableSpec(
        "coresets", build_keyed_schema(points, ["file_id"], coreset_schema)
    )
    if (
        store.versions()
        and store.read(table).agg(F.max("pick_rank")).first()[0] != size
    ):
        raise ValueError(f"{store.path} holds coresets of another size than {size}")
    files = materialize(
        points.groupBy("file_id").agg(F.min("point_id").alias("first_id"))
    )
    while True:
        stored = store.read(table).withColumnRenamed("first_id", "first_id_then")
        pending_files = files.join(
            stored.filter("pick_rank = 1"), "file_id", "left_anti"
        )
        batch_files = F.broadcast(
            pending_files.orderBy("file_id").limit(files_per_commit)
        )
        min_file_id, max_file_id = batch_files.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        if min_file_id is None:
            break
        batch_points = points.filter(
            F.col("file_id").between(min_file_id, max_file_id)
        ).join(batch_files, "file_id")
        with store.batch() as write:
            write(
                table, coreset_of_files(batch_points, size).join(batch_files, "file_id")
            )
    return lookup_join(stored, files, ["file_id"], "inner").selectExpr(
        "file_id",
        "pick_rank",
        "point_id + (first_id - first_id_then) AS point_id",
        "v",
        "weight",
    )


def run_resumable(
    spark: SparkSession,
    source: Source,
    k: int,
    z: int,
    base_dir: str,
    dimension: int | None = None,
    strict: bool = False,
) -> JobResult:
    """Run the job with one stored coreset per input file. Input files must be immutable.

    ``base_dir`` stores the ``coresets``, so a rerun builds only those that are missing. Every run
    writes its centers and report to the next numbered directory under ``runs``.
    """
    problem = Problem(k, z, CORESET_ALPHA)
    stopwatch = Stopwatch()
    store = TableStore(spark, f"{base_dir}/coresets")
    runs_dir = f"{base_dir}/runs/"
    output = f"{runs_dir}{count_sequential_paths(spark, runs_dir)}"
    with stopwatch.phase("reading"):
        points, rejected = read_valid_points(spark, source, output, dimension, strict)
    points = points.select("file_id", "point_id", "v")
    with stopwatch.phase("coreset"):
        file_coresets = store_file_coresets(points, problem.witnesses, store)
        coreset = with_global_position(file_coresets, problem.witnesses)
    record = _solve_and_score(points, coreset, problem, stopwatch)
    return write_solution_outputs(
        spark, problem, record, REPORT_SCHEMA, rejected | stopwatch.figures, output
    )


def merge_file_coresets(file_coresets: DataFrame, size: int, output: str) -> DataFrame:
    """Merge per-file coresets of ``size`` points into one of the same size, and write it."""
    return write_table(
        reduce_coreset(with_global_position(file_coresets, size), size), output
    )


def sweep_parameters(
    points: DataFrame,
    ks: Sequence[int],
    zs: Sequence[int],
    n_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Cluster for every combination of k and z, using one coreset and one scoring scan.

    Each combination gets the best of all solutions with at most k centers, including plain
    farthest-first traversal, so the objective is non-increasing in k and z.
    """
    spark = points.sparkSession
    n_points = points.count()
    schema = "k int, z int, n_points bigint, center_ids array<bigint>, objective double"
    if not n_points:
        return create_local_df(spark, [], schema)
    problems = [Problem(k, z, CORESET_ALPHA) for k in ks for z in zs]
    partition_id = hash_partition_id(n_partitions)
    coreset = materialize(
        build_partition_coresets(
            points, partition_id, max(p.witnesses for p in problems)
        )
    )
    farthest_first = sorted(reduce_coreset(coreset, max(ks)).collect())
    plans = [
        dict(zip(s.center_ids, s.centers)) for s in solve_coreset(coreset, problems)
    ]
    plans += [{row.point_id: row.v for row in farthest_first[:k]} for k in ks]
    scores = score_plans(points, [list(plan.values()) for plan in plans], zs)

    def select_best_plan(k: int, z: int) -> dict:
        objective, ids = min(
            (s[z], list(plan)) for s, plan in zip(scores, plans) if len(plan) <= k
        )
        return {
            "k": k,
            "z": z,
            "n_points": n_points,
            "center_ids": ids,
            "objective": objective,
        }

    return create_local_df(
        spark, [select_best_plan(k, z) for k in ks for z in zs], schema
    )
