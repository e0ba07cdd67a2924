"""k-center with outliers solved directly on the points, each a candidate of weight 1."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.operators.clustering.kcenter import (
    FULL_REPORT_SCHEMA,
    build_full_report,
    solve_sets,
)
from ambit.operators.clustering.point_sets import report_on_table
from ambit.operators.clustering.radius_search import Problem
from ambit.operators.spatial.assignment import explode_centers
from ambit.plans.results import (
    JobResult,
    ValidatedInput,
    write_summary,
    quarantine_invalid_rows,
)
from ambit.runtime import create_local_df, with_min_partitions, write_table
from ambit.sources.points import ERROR_TYPES, parse_point_files, read_point_set
from ambit.sources.text import Source, read_ordered_lines

# Display labels for solution metrics in the job summary.
LABELS = {
    "n_points": "Number of points",
    "dimension": "Dimension",
    "n_partitions": "Number of partitions L",
    "coreset_size": "Coreset size",
    "initial_guess": "Initial guess",
    "final_guess": "Final guess",
    "n_guesses": "Number of guesses",
    "objective": "Objective function",
    "diameter": "Diameter of the points",
    "solution_diameter": "Diameter of the centers",
    "solver_ms": "Time of solver (ms)",
}


def read_valid_points(
    spark: SparkSession,
    source: Source,
    output: str,
    dimension: int | None,
    strict: bool,
) -> ValidatedInput:
    """Read one point set, quarantining invalid rows in ``rejected`` under the output directory."""
    parsed = read_point_set(spark, source, dimension)
    return quarantine_invalid_rows(
        parsed, parsed.drop("fault").columns, ERROR_TYPES, output, strict
    )


def write_solutions(
    report: DataFrame, output: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Write the ``report`` table, and a ``centers`` table with one row per center."""
    report = write_table(report, f"{output}/report")
    explode_centers(report, *group_cols).write.parquet(f"{output}/centers")
    return report


def write_solution_outputs(
    spark: SparkSession,
    problem: Problem,
    record: dict,
    schema: str,
    extra_metrics: dict,
    output: str,
) -> JobResult:
    """Write centers, report and a summary with ``extra_metrics``.

    An empty ``record`` means the input had no points.
    """
    report = create_local_df(spark, [record] if record else [], schema)
    metrics = {"Number of centers k": problem.k, "Number of outliers z": problem.z}
    metrics |= {label: record[name] for name, label in LABELS.items() if name in record}
    return write_summary(
        write_solutions(report, output), output, metrics | extra_metrics
    )


def solve_each_file(
    spark: SparkSession,
    source: Source,
    k: int,
    z: int,
    output: str,
    strict: bool = False,
) -> JobResult:
    """Solve each point file independently, using its own dimension and line order."""
    problem = Problem(k, z)
    parsed = parse_point_files(with_min_partitions(read_ordered_lines(spark, source)))
    quarantine_cols = ["line_id", "file_id", "line_text"]
    points, rejected = quarantine_invalid_rows(
        parsed, quarantine_cols, ERROR_TYPES, output, strict
    )
    solutions = solve_sets(
        points.withColumnRenamed("line_id", "point_id"), "file_id", problem
    )
    report = write_solutions(solutions, output, ["file_id"])
    n_files, solver_ms = report.agg(F.count("*"), F.sum("solver_ms")).first()
    metrics = {"Files solved": n_files, LABELS["solver_ms"]: solver_ms or 0}
    return write_summary(report, output, metrics | rejected)


def solve_points(points: DataFrame, problem: Problem) -> dict:
    """Solve with unit weights; return a ``FULL_REPORT_SCHEMA`` record, or ``{}`` if no points."""
    points = points.select("point_id", "v")
    records = report_on_table(
        points,
        lambda point_set: [build_full_report(point_set, problem)],
        FULL_REPORT_SCHEMA,
    )
    return records[0] if records else {}


def solve_dataset(
    spark: SparkSession,
    source: Source,
    k: int,
    z: int,
    output: str,
    dimension: int | None = None,
    strict: bool = False,
) -> JobResult:
    """Solve all points in ``source`` as one problem, with the same algorithm as for small inputs."""
    problem = Problem(k, z)
    points, rejected = read_valid_points(spark, source, output, dimension, strict)
    record = solve_points(points, problem)
    return write_solution_outputs(
        spark, problem, record, FULL_REPORT_SCHEMA, rejected, output
    )
