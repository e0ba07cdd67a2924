"""Test that pruned searches match a full distance matrix bit for bit, including ties."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ambit.kernels import geometry
from ambit.kernels.blocks import Block
from ambit.kernels.traversal import compact_summary, farthest_first_traversal
from ambit.operators.clustering.coreset import required_coreset_size
from ambit.operators.clustering.point_sets import BlockPoints
from ambit.operators.clustering.radius_search import (
    Problem,
    compute_objective,
    search_radius,
    search_radius_with_bisection,
)
from tests import brute_force as brute

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
radii = st.sampled_from([0.0, 0.1, 0.2, 0.3, 0.5, 2.0])


@pytest.fixture(autouse=True, scope="module")
def deep_searches():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(geometry, "LEAF_QUERIES", 2)
        patch.setattr(geometry, "LEAF_PAIRS", 4)
        patch.setattr(geometry, "SCREENED_PAIRS", 100)
        patch.setattr("ambit.operators.clustering.point_sets.MATRIX_POINTS", 15)
        patch.setattr("ambit.operators.clustering.point_sets.SCREENED_POINTS", 5)
        yield


@st.composite
def blocks(draw, max_points=40, least_weight=0):
    """Generate weighted points on a 0.1-spaced lattice, so distances often tie or differ by one bit."""
    n = draw(st.integers(1, max_points))
    dimension = draw(st.sampled_from([1, 2, 2, 3, 9, 20, 20]))
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    x = rng.integers(0, draw(st.sampled_from([1, 3, 8, 60])), (dimension, n)) * 0.1
    return Block(np.arange(n), x, rng.integers(least_weight, 4, n))


def block_distance_matrix(block: Block) -> np.ndarray:
    return brute.distance_matrix(block.x.T, block.x.T)


@hypothesis_settings
@given(blocks(), radii)
def test_ball_sums(block, radius):
    sums = geometry.ball_sums(block.x, block.x, block.weights, radius)
    assert (
        sums.tolist()
        == ((block_distance_matrix(block) <= radius) @ block.weights).tolist()
    )


@hypothesis_settings
@given(blocks(), radii)
def test_pairs_within_radius(block, radius):
    batches = geometry.find_pairs_within_radius(block.x, block.x, radius)
    pairs = [pair for i, j, _ in batches for pair in zip(i, j)]
    assert sorted(pairs) == list(
        zip(*np.nonzero(block_distance_matrix(block) <= radius))
    )


@hypothesis_settings
@given(blocks())
def test_two_nearest_and_farthest(block):
    distances = block_distance_matrix(block)[:, ::3]
    indices, nearest, second_nearest = geometry.find_two_nearest(
        block.x, block.x[:, ::3]
    )
    sorted_distances = np.sort(
        np.pad(distances, ((0, 0), (0, 1)), constant_values=np.inf)
    )
    assert indices.tolist() == distances.argmin(axis=1).tolist()
    assert (nearest.tolist(), second_nearest.tolist()) == (
        sorted_distances[:, 0].tolist(),
        sorted_distances[:, 1].tolist(),
    )
    indices, max_distances = geometry.farthest(block.x, block.x[:, ::3])
    assert indices.tolist() == distances.argmax(axis=1).tolist()
    assert max_distances.tolist() == distances.max(axis=1).tolist()


@hypothesis_settings
@given(blocks())
def test_closest_distinct_pair(block):
    distances = block_distance_matrix(block)
    expected = min(
        ((distances[i, j], i, j) for i, j in zip(*np.nonzero(distances))), default=None
    )
    assert geometry.find_closest_distinct_pair(block, block) == expected


@hypothesis_settings
@given(blocks(), radii)
def test_min_neighbours_check_has_no_false_positives(block, radius):
    is_dense = geometry.has_min_neighbours_in_cell(
        block.x, radius, company=3, cell_size=8
    )
    assert ((block_distance_matrix(block) <= radius).sum(axis=1)[is_dense] > 3).all()


@hypothesis_settings
@given(blocks(max_points=14), radii, st.integers(1, 3))
def test_uncoverable_weight_is_a_lower_bound(block, radius, k):
    lower_bound = geometry.uncoverable_weight(
        block.x, block.x, block.weights, k, radius, enough=100
    )
    assert (
        lower_bound == 0
        or brute.optimum(block.x.T, k, lower_bound - 1, block.weights) > radius
    )


@hypothesis_settings
@given(blocks(), st.integers(1, 12))
def test_traversal(block, size):
    coreset = farthest_first_traversal(block, size)
    expected = brute.build_coreset(
        list(zip(block.ids, block.x.T.tolist(), block.weights)), size
    )
    assert (
        list(zip(coreset["point_id"], coreset["v"].to_pylist(), coreset["weight"]))
        == expected
    )


@hypothesis_settings
@given(blocks(max_points=30), st.sampled_from([2, 1.5, 1]))
def test_required_coreset_size_satisfies_error_bound(block, error):
    size = min(
        required_coreset_size(Problem(k=2, z=1), len(block.x), error), block.ids.size
    )
    assert (
        farthest_first_traversal(block, size)["radius"][-1]
        <= error * brute.optimum(block.x.T, 2, 1) + 1e-12
    )


@hypothesis_settings
@given(blocks(least_weight=1), radii)
def test_compaction_preserves_total_weight_and_respects_error_budget(block, budget):
    spreads = np.linspace(0, budget, block.ids.size)
    compacted = compact_summary(block, spreads, budget)
    assert (
        sum(compacted["weight"]) == block.weights.sum()
        and max(compacted["spread"]) <= budget
    )
    required_spreads = (
        block_distance_matrix(block)[:, compacted["point_id"]] + spreads[:, None]
    )
    assert (required_spreads <= compacted["spread"]).any(axis=1).all()


@hypothesis_settings
@given(blocks(), st.integers(1, 3), st.integers(0, 4), st.sampled_from([0, 2]))
def test_radius_search(block, k, z, alpha):
    points = BlockPoints(block)
    problem = Problem(k, z, alpha)
    traced = search_radius(points, problem, trace=True)
    pruned = search_radius(points, problem)
    expected = brute.guesses(block.x.T, block.weights, k, z, alpha)
    assert [(a.radius, a.center_ids, a.uncovered) for a in traced] == expected
    assert [a.radius for a in pruned] == [a.radius for a in traced] and pruned[
        -1
    ] == traced[-1]


@hypothesis_settings
@given(blocks(max_points=14, least_weight=1), st.integers(1, 3), st.integers(0, 4))
def test_bisection_search_satisfies_approximation_bound(block, k, z):
    points = BlockPoints(block)
    centers = search_radius_with_bisection(
        points, Problem(k, z), 0.0, bisections=3
    ).centers
    assert compute_objective(points, centers, z) <= 3.28 * brute.optimum(
        block.x.T, k, z, block.weights
    )


@pytest.mark.parametrize("k, z", [(0, 0), (1, -1)])
def test_rejects_invalid_kcenter_parameters(k, z):
    with pytest.raises(ValueError):
        Problem(k, z)
