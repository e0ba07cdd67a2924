"""k-center with outliers for many point sets at once.

Input rows contain a set key, ``point_id``, ``v`` and an optional non-negative ``weight``.
Ascending ``point_id`` order is used to seed the search and break ties.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ambit.operators.clustering.point_sets import report_per_set
from ambit.operators.clustering.radius_search import (
    PointSet,
    Problem,
    describe_search,
    compute_initial_radius,
    compute_objective,
    search_radius,
    search_radius_with_bisection,
    compute_solution_diameter,
)
from ambit.operators.groups import deduplicate_points
from ambit.operators.spatial.pairs import find_closest_pair
from ambit.runtime import create_local_df, materialize

SEARCH_SCHEMA = "initial_guess double, final_guess double, n_guesses int"
CENTERS_SCHEMA = "center_ids array<bigint>, centers array<array<double>>"
FULL_REPORT_SCHEMA = (
    f"n_points bigint, {SEARCH_SCHEMA}, {CENTERS_SCHEMA}, center_positions array<bigint>, objective double, "
    "diameter double, solution_diameter double, solver_ms bigint"
)


def build_full_report(point_set: PointSet, problem: Problem) -> dict:
    """Solve one point set of positive weight and return a ``FULL_REPORT_SCHEMA`` record."""
    start_time = point_set.clock()
    attempts = search_radius(point_set, problem)
    solution = attempts[-1]
    solver_ms = int(1000 * (point_set.clock() - start_time))
    return describe_search(attempts) | {
        "n_points": point_set.n_points,
        "center_ids": solution.center_ids,
        "centers": solution.centers,
        "center_positions": point_set.positions(solution.center_ids),
        "objective": compute_objective(point_set, solution.centers, problem.z),
        "diameter": point_set.diameter(),
        "solution_diameter": compute_solution_diameter(solution.centers),
        "solver_ms": solver_ms,
    }


def compute_initial_guesses(points: DataFrame, k: int, zs: Sequence[int]) -> DataFrame:
    """Return the whole table's initial radius guess and closest distinct pair for each ``z``."""
    problems = [Problem(k, z) for z in zs]
    sorted_points = points.select("point_id", "v").orderBy("point_id")
    seed_points = [
        row.v
        for row in sorted_points.take(max(problem.witnesses for problem in problems))
    ]
    closest_pair = find_closest_pair(materialize(deduplicate_points(points)))
    pair_fields = dict(
        zip(("least_distance", "point_a", "point_b"), closest_pair or ())
    )
    records = [
        {"z": p.z, "initial_guess": compute_initial_radius(seed_points, p)}
        | pair_fields
        for p in problems
    ]
    schema = "z int, initial_guess double, least_distance double, point_a bigint, point_b bigint"
    return create_local_df(points.sparkSession, records, schema)


def solve_sets(points: DataFrame, by: str, problem: Problem) -> DataFrame:
    """Solve each point set and return one ``FULL_REPORT_SCHEMA`` row per set."""
    return report_per_set(
        points,
        by,
        lambda point_set: [build_full_report(point_set, problem)],
        FULL_REPORT_SCHEMA,
    )


def compare_alphas(
    points: DataFrame, by: str, k: int, z: int, alphas: Sequence[int]
) -> DataFrame:
    """Return the search summary and selected centers for each set and ``alpha``."""
    problems = [Problem(k, z, alpha) for alpha in alphas]

    def build_report(point_set: PointSet) -> list[dict]:
        attempts_by_alpha = {
            problem.alpha: search_radius(point_set, problem) for problem in problems
        }
        return [
            {
                "alpha": alpha,
                **describe_search(attempts),
                "center_ids": attempts[-1].center_ids,
                "uncovered_weight": attempts[-1].uncovered,
            }
            for alpha, attempts in attempts_by_alpha.items()
        ]

    schema = (
        f"alpha int, {SEARCH_SCHEMA}, center_ids array<bigint>, uncovered_weight bigint"
    )
    return report_per_set(points, by, build_report, schema)


def trace_guesses(points: DataFrame, by: str, problem: Problem) -> DataFrame:
    """Return one row per set and radius guess, with the weight left uncovered."""

    def build_report(point_set: PointSet) -> list[dict]:
        return [
            {
                "guess_number": guess_number,
                "radius": attempt.radius,
                "n_centers": len(attempt.center_ids),
                "uncovered_weight": attempt.uncovered,
                "accepted": attempt.uncovered <= problem.z,
            }
            for guess_number, attempt in enumerate(
                search_radius(point_set, problem, trace=True), start=1
            )
        ]

    schema = "guess_number int, radius double, n_centers int, uncovered_weight bigint"
    return report_per_set(points, by, build_report, f"{schema}, accepted boolean")


def solve_sets_with_bisection(
    points: DataFrame, by: str, k: int, z: int, bisections: int = 3
) -> DataFrame:
    """Return at least one center and the exact weighted ``objective`` for each set.

    Doubling alone guarantees a 6-approximation. Bisecting the last interval three times improves
    the factor to 3.28.
    """
    problem = Problem(k, z)

    def build_report(point_set: PointSet) -> list[dict]:
        solution = search_radius_with_bisection(point_set, problem, 0.0, bisections)
        center_ids = solution.center_ids
        centers = solution.centers
        if not center_ids:
            center_ids, centers = point_set.head(1)
        objective = compute_objective(point_set, centers, z)
        return [
            {
                "total_weight": point_set.total_weight,
                "center_ids": center_ids,
                "objective": objective,
            }
        ]

    schema = "total_weight bigint, center_ids array<bigint>, objective double"
    return report_per_set(points, by, build_report, schema)
