"""Weighted k-center with outliers as a search over radii (Charikar et al., 2001).

For each radius guess, a greedy cover selects up to k centers. Each center is the point whose ball
contains the most uncovered weight, and it covers a larger disk. A guess is feasible if the
uncovered weight is at most z. The same search runs on in-memory and distributed point sets.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np

from ambit.kernels.geometry import distances, find_two_nearest

Coordinates = Sequence[Sequence[float]]


@dataclass(frozen=True)
class Problem:
    """A k-center problem with up to ``k`` centers and a total outlier weight of at most ``z``.

    ``alpha`` expands the ball and disk for points that represent others up to ``alpha`` optimal
    radii away: 0 for raw points, 2 for a coreset of k + z + 1 points (Ceccarello et al., 2019).
    """

    k: int
    z: int
    alpha: float = 0

    def __post_init__(self) -> None:
        if self.k < 1 or self.z < 0 or self.alpha < 0:
            raise ValueError(f"k must be at least 1, z and alpha at least 0: {self}")

    @property
    def witnesses(self) -> int:
        """The number of points needed to guarantee that two share a center in any solution."""
        return self.k + self.z + 1

    def disks(self, radius: float) -> tuple[float, float]:
        """Return the ball radius for scoring candidates and the disk radius for covering points."""
        return (1 + 2 * self.alpha) * radius, (3 + 4 * self.alpha) * radius


class Attempt(NamedTuple):
    """The result of the greedy cover for one radius guess."""

    radius: float
    center_ids: list[int]
    centers: Coordinates
    uncovered: int


class PointSet(Protocol):
    """Interface to a non-empty set of weighted points, used by the radius search and reports."""

    n_points: int
    total_weight: int

    def clock(self) -> float:
        """Return a timer value in seconds that includes time spent on this set's queries."""

    def head(self, n: int) -> tuple[list[int], Coordinates]:
        """Return the ids and coordinates of the first ``n`` points, ordered by id."""

    def least_distance(self) -> float | None:
        """Return the minimum positive pairwise distance, or None if there is none."""

    def attempts(
        self, radii: Iterable[float], problem: Problem, trace: bool = False
    ) -> Iterator[Attempt]:
        """Lazily yield the greedy cover for each radius.

        Unless ``trace`` is set, an infeasible guess may be returned with no centers and only a
        lower bound on its uncovered weight.
        """

    def farthest_from(
        self, centers: Coordinates, n: int
    ) -> Iterable[tuple[float, int]]:
        """Return (distance, weight) of the ``n`` positive-weight points farthest from the centers."""

    def diameter(self) -> float:
        """Return the maximum pairwise distance."""

    def positions(self, ids: Sequence[int]) -> list[int]:
        """Return the 1-based rank of each given point when the set is ordered by id."""


# Maps a point set to its output records. Must have no side effects.
Report = Callable[[PointSet], list[dict]]


def compute_initial_radius(first_points: Coordinates, problem: Problem) -> float:
    """Return half the minimum distance among the first k + z + 1 points, or 0 if there are fewer."""
    if len(first_points) < problem.witnesses:
        return 0.0
    x = np.array(first_points[: problem.witnesses]).T
    _, _, neighbor_distances = find_two_nearest(x, x)
    return float(neighbor_distances.min()) / 2


def _generate_radius_guesses(points: PointSet, radius: float) -> Iterator[float]:
    """Yield doubling radii. As 0 cannot be doubled, half the minimum positive distance follows it."""
    if radius == 0:
        yield radius
        radius = (points.least_distance() or 0) / 2
    while radius > 0:
        yield radius
        radius *= 2


def search_radius(
    points: PointSet,
    problem: Problem,
    initial_radius: float | None = None,
    trace: bool = False,
) -> list[Attempt]:
    """Double the radius until it is feasible. Return all attempts; the last is the solution."""
    if initial_radius is None:
        initial_radius = compute_initial_radius(
            points.head(problem.witnesses)[1], problem
        )
    attempts = []
    for attempt in points.attempts(
        _generate_radius_guesses(points, initial_radius), problem, trace
    ):
        attempts.append(attempt)
        if attempt.uncovered <= problem.z:
            break
    return attempts


def describe_search(attempts: Sequence[Attempt]) -> dict:
    return {
        "initial_guess": attempts[0].radius,
        "final_guess": attempts[-1].radius,
        "n_guesses": len(attempts),
    }


def search_radius_with_bisection(
    points: PointSet, problem: Problem, lower_bound: float, bisections: int
) -> Attempt:
    """Double the radius until it is feasible, then bisect between it and the last failed guess.

    A failed guess is always below the optimal radius, so the returned radius is less than twice the
    optimum. Each bisection reduces this factor to its square root. ``lower_bound`` is the initial
    guess and must not exceed the optimal radius.
    """
    *failures, best = search_radius(points, problem, lower_bound)
    infeasible_radius = failures[-1].radius if failures else 0
    for _ in range(bisections if infeasible_radius else 0):
        attempt = next(
            points.attempts(
                [math.sqrt(infeasible_radius) * math.sqrt(best.radius)], problem
            )
        )
        if attempt.uncovered <= problem.z:
            best = attempt
        else:
            infeasible_radius = attempt.radius
    return best


def compute_objective(points: PointSet, centers: Coordinates, z: int) -> float:
    """Return the minimum radius around the centers that leaves at most ``z`` weight uncovered."""
    cumulative_weight = 0
    for distance, weight in points.farthest_from(centers, z + 1):
        cumulative_weight += weight
        if cumulative_weight > z:
            return float(distance)
    return 0.0


def compute_solution_diameter(centers: Coordinates) -> float:
    x = np.array(centers).T
    return float(distances(x, x).max())
