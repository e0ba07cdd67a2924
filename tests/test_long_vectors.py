"""Test that large high-dimensional sets give exact results with few full-vector comparisons."""

import numpy as np
import pytest

from ambit.kernels import sketches
from ambit.kernels.sketches import Sketcher
from ambit.operators.clustering.kcenter import solve_sets, trace_guesses
from ambit.operators.clustering.radius_search import Problem
from ambit.operators.spatial.sketched import SketchedSets
from ambit.plans.kcenter import solve_points
from tests import brute_force as brute
from tests.support import assert_rows_equal, create_df, create_points_df


def make_adoption_curves(n_curves: int, n_days: int) -> np.ndarray:
    """Generate synthetic cumulative adoption curves, most of which have few steps."""
    rng = np.random.default_rng(1)
    adoption_days = (
        rng.integers(0, n_days, n_steps) for n_steps in rng.geometric(0.2, n_curves)
    )
    return np.array(
        [
            np.less_equal.outer(days, range(n_days)).mean(axis=0)
            for days in adoption_days
        ]
    )


@pytest.fixture
def small_tiles(monkeypatch):
    limits = {
        "clustering.point_sets.TASK_SET_POINTS": 10,
        "clustering.sketched_cover.DIRECT_CANDIDATES": 40,
        "spatial.sketched.TILE_BYTES": 80_000,
        "spatial.sketched.SAMPLE_POINTS": 100,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"ambit.operators.{name}", value)


@pytest.mark.parametrize("n_sampled", [0, 1, 60])
@pytest.mark.parametrize("heaviest", [5, 2**50])
@pytest.mark.parametrize(
    "scale, shift, stray",
    [
        (1, 0, 0),
        (1e-160, 0, 0),
        (1e100, 0, 0),
        (1, 1e9, 0),
        (1, 0, 1e15),
        (1, 0, 1e200),
    ],
)
def test_sketches_have_no_false_negatives(
    monkeypatch, n_sampled, heaviest, scale, shift, stray
):
    monkeypatch.setattr(sketches, "CELL_QUERIES", 16)
    monkeypatch.setattr(sketches, "CELL_TARGETS", 64)
    x = make_adoption_curves(120, 60) * scale + shift
    x[[30, 100], 5] += stray
    weights = np.random.default_rng(2).integers(0, heaviest, len(x))
    sketcher = Sketcher.fit(x[:n_sampled].T)
    sketched = sketcher.sketch(x.T)
    with np.errstate(over="ignore"):
        distances = brute.distance_matrix(x, x)
    for radius in [0.0, 2.0 * scale, *distances[0, 1:4].tolist()]:
        expected = (distances <= radius) @ weights
        assert (
            sketcher.ball_ceilings(sketched, sketched, weights, radius) >= expected
        ).all()
        assert (sketcher.ball_sums(x.T, x.T, weights, radius) == expected).all()


def test_sketches_prune_most_full_vector_comparisons(spark, small_tiles, monkeypatch):
    x = make_adoption_curves(800, 90)
    original_meet = SketchedSets.meet
    query_counts = []

    def spy_meet(self, sources, sizes, kernel, schema, sketchers=None):
        query_counts.extend(
            n_queries for n_queries, _ in sizes.values() if not sketchers
        )
        return original_meet(self, sources, sizes, kernel, schema, sketchers)

    monkeypatch.setattr(SketchedSets, "meet", spy_meet)
    result = solve_points(create_points_df(spark, x), Problem(k=3, z=60))
    guesses = brute.guesses(x, [1] * len(x), 3, 60)
    search_stats = result["initial_guess"], result["final_guess"], result["n_guesses"]
    assert (
        search_stats == brute.summarize_search(guesses)
        and result["center_ids"] == guesses[-1].chosen
    )
    assert result["objective"] == brute.compute_objective(x, x[guesses[-1].chosen], 60)
    assert result["diameter"] == brute.distance_matrix(x, x).max()
    assert query_counts and max(query_counts) < len(x) / 4


def test_batched_weighted_sets_with_ties_match_brute_force(spark, small_tiles):
    rng = np.random.default_rng(3)
    weighted_sets = [
        ((rng.random((90, 40)) < 0.06) * 1.0, rng.integers(0, 4, 90)),
        (make_adoption_curves(70, 40), rng.integers(0, 4, 70)),
        (np.ones((8, 40)), np.ones(8, dtype=int)),
        (np.eye(40)[:4], np.full(4, 5)),
    ]
    rows = [
        (set_id, i, x[i].tolist(), int(weights[i]))
        for set_id, (x, weights) in enumerate(weighted_sets)
        for i in range(len(x))
    ]
    points_df = create_df(
        spark, "name int, point_id bigint, v array<double>, weight bigint", rows
    )
    traces = [brute.guesses(x, weights, 2, 3) for x, weights in weighted_sets]
    expected = [
        (set_id, guess_number, radius, len(center_indices), uncovered, uncovered <= 3)
        for set_id, trace in enumerate(traces)
        for guess_number, (radius, center_indices, uncovered) in enumerate(
            trace, start=1
        )
    ]
    assert_rows_equal(trace_guesses(points_df, "name", Problem(2, 3)), expected)
    result_df = solve_sets(points_df, "name", Problem(2, 3)).select(
        "name", "center_ids", "diameter"
    )
    diameters = [float(brute.distance_matrix(x, x).max()) for x, _ in weighted_sets]
    assert_rows_equal(
        result_df,
        [
            (set_id, trace[-1].chosen, diameters[set_id])
            for set_id, trace in enumerate(traces)
        ],
    )
