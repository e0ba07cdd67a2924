"""Test geometric operators on point distributions that defeat pruning or contain many ties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ambit.operators.clustering.disk_cover import greedy_cover
from ambit.operators.clustering.kcenter import solve_sets
from ambit.operators.clustering.radius_search import Problem
from ambit.operators.clustering.silhouette import estimate_mean_silhouettes
from ambit.operators.clustering.traversal import traverse_groups, traverse_table
from ambit.operators.clustering.zones import find_dense_zones
from ambit.operators.groups import as_single_group, deduplicate_points
from ambit.operators.spatial import balls, extent
from ambit.operators.spatial.nets import cover_at_radius
from ambit.operators.spatial.pairs import find_closest_pair
from ambit.plans.kcenter import solve_dataset
from ambit.runtime import materialize
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    counted_jobs,
    create_df,
    create_points_df,
    session_settings,
    collect_tuples,
)

RNG = np.random.default_rng(3)
ANGLES = RNG.permutation(240) * 2 * np.pi / 240
POINT_CLOUDS = {
    "ring": 6 * np.c_[np.cos(ANGLES), np.sin(ANGLES)],
    "lattice": RNG.permutation(np.argwhere(np.ones((16, 16)))) * 1.0,
    "speck_and_dust": np.r_[RNG.random((200, 3)) / 100, RNG.normal(0, 3, (60, 3))],
    "one_place": np.ones((30, 2)),
    "cube_corners": (RNG.random((90, 40)) < 0.06) * 1.0,
}


@pytest.fixture(params=POINT_CLOUDS)
def x(request, tiny_limits) -> np.ndarray:
    return POINT_CLOUDS[request.param]


def test_densities(spark, x):
    expected = (brute.distance_matrix(x, x) <= 2).sum(axis=1).tolist()
    assert_rows_equal(
        balls.compute_point_densities(create_points_df(spark, x), 2.0, x.shape[1]),
        enumerate(expected),
    )


def test_closest_and_farthest_pair(spark, x):
    distances = brute.distance_matrix(x, x)
    points_df = create_points_df(spark, x)
    pairs = [(distances[i, j], i, j) for i, j in zip(*np.triu_indices(len(x), 1))]
    closest = min((pair for pair in pairs if pair[0] > 0), default=None)
    assert find_closest_pair(materialize(deduplicate_points(points_df))) == closest
    farthest = max(pairs, key=lambda pair: pair[0])
    assert extent.find_farthest_pair(points_df, x.shape[1]) == (*farthest, len(x))


def test_minimax_center(spark, x):
    radii = brute.distance_matrix(x, x).max(axis=1)
    result_df = extent.find_minimax_centers(
        as_single_group(create_points_df(spark, x)), x.shape[1]
    )
    assert collect_tuples(result_df) == [(0, radii.argmin(), radii.min())]


def test_greedy_cover(spark, x):
    steps = brute.greedy_steps(brute.distance_matrix(x, x), [1] * len(x), 5, 1.0, 3.0)
    expected = [(rank, *step) for rank, step in enumerate(steps, start=1)]
    assert_rows_equal(greedy_cover(create_points_df(spark, x), 5, 1.0, 3.0), expected)


def test_traversal_corrects_mispredicted_centers(spark):
    x = np.random.default_rng(5).integers(0, 200, (6_000, 2)) * 1.0
    centers_df = traverse_table(create_points_df(spark, x), 25).orderBy("pick_rank")
    assert [row.point_id for row in centers_df.collect()] == brute.farthest_first(x, 25)


def test_large_group_traversal_corrects_mispredicted_centers(spark, monkeypatch):
    monkeypatch.setattr("ambit.operators.clustering.traversal.TASK_POINTS", 1_000)
    x = np.random.default_rng(6).integers(0, 200, (3_000, 2)) * 1.0
    points_df = create_points_df(spark, x).withColumn(
        "half", F.expr("point_id DIV 1500")
    )
    expected = [
        (half, rank, *center)
        for half, ids in enumerate((range(1_500), range(1_500, 3_000)))
        for rank, center in enumerate(
            brute.build_coreset([(i, x[i].tolist(), 1) for i in ids], 12), 1
        )
    ]
    centers_df = traverse_groups(points_df, ["half"], 12)
    assert_rows_equal(
        centers_df.select("half", "pick_rank", "point_id", "v", "weight"), expected
    )


def test_single_point_has_no_farthest_pair_or_diameter_bounds(spark):
    single_point_df = create_points_df(spark, [[1.0, 2.0]])
    assert extent.find_farthest_pair(single_point_df, 2) is None
    assert extent.compute_diameter_bounds(single_point_df, 2) is None


def test_diameter_bounds_are_zero_for_identical_points(spark):
    assert extent.compute_diameter_bounds(
        create_points_df(spark, np.ones((3, 2))), 2
    ) == (3, 0, 1, 0, 0)


def test_group_diameters_and_radii_for_concentric_rings(spark, tiny_limits):
    group_ids = np.arange(240) % 20
    x = POINT_CLOUDS["ring"] * (1 + group_ids[:, None])
    points_df = create_points_df(spark, x).withColumn(
        "group_id", F.col("point_id") % 20
    )
    radii = [
        brute.distance_matrix(x[group_ids == g], x[group_ids == g]).max(axis=1).tolist()
        for g in range(20)
    ]
    diameters_df = extent.diameters(points_df, 2)
    centers_df = extent.find_minimax_centers(points_df, 2)
    assert_rows_equal(
        diameters_df.select("group_id", "diameter"), enumerate(map(max, radii))
    )
    assert_rows_equal(
        centers_df.select("group_id", "radius"), enumerate(map(min, radii))
    )


def assert_densities_close(
    estimates_df, x: np.ndarray, radius: float, rel_tol: float, abs_tol_fraction: float
) -> None:
    estimates = estimates_df.toArrow().sort_by("point_id")["weight_estimate"].to_numpy()
    sample_indices = np.arange(0, len(x), len(x) // 400)
    expected = np.array(
        [(np.square(x - x[i]).sum(axis=1) <= radius**2).sum() for i in sample_indices]
    )
    assert len(estimates) == len(x) and estimates.min() >= 1
    errors = np.abs(estimates[sample_indices] - expected)
    assert (
        errors.any()
        and (errors < np.maximum(rel_tol * expected, abs_tol_fraction * len(x))).all()
    )


def test_density_estimates_in_seven_dimensions(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(0, 6, (9, 7))[rng.integers(0, 9, 120_000)] + rng.normal(
        0, 1.6, (120_000, 7)
    )
    assert_densities_close(
        balls.estimate_densities(create_points_df(spark, x), 6.0), x, 6.0, 0.1, 0.005
    )


def test_density_estimates_when_batch_weight_is_below_sampling_step(spark):
    x = np.random.default_rng(10).normal(0, 1, (4_000, 2))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        estimates_df = balls.estimate_densities(create_points_df(spark, x), 1, 0.5, 0.2)
        assert_densities_close(estimates_df, x, 1, 0.5, 0.2)


def test_grid_operators_support_or_reject_seven_dimensions(spark):
    x = np.random.default_rng(12).integers(0, 3, (300, 7)) * 1.0
    weights = (brute.distance_matrix(x, x) <= 2).sum(axis=1)
    points_df = create_points_df(spark, x)
    densest_df = balls.find_densest_balls(
        as_single_group(deduplicate_points(points_df)), 2.0, 7
    )
    assert collect_tuples(densest_df.select("point_id", "ball_weight")) == [
        (weights.argmax(), weights.max())
    ]
    with pytest.raises(ValueError, match="at most 3 dimensions"):
        cover_at_radius(points_df, 2.0, 7)


def test_long_spiral_forms_one_zone_and_noise_does_not_merge_zones(spark):
    angles = np.sqrt(np.linspace(1, 900, 2_000))
    rng = np.random.default_rng(15)
    spiral = np.c_[np.cos(angles), np.sin(angles)] * angles[:, None]
    x = rng.permutation(np.r_[spiral, rng.normal(0, 25, (700, 2))])
    zones_df = find_dense_zones(create_points_df(spark, x), 0.8, 6, 0.001, 2)
    assert_rows_equal(zones_df, brute.assign_dense_zones(x, 0.8, 6, 0.001))


def test_silhouettes_of_compact_clusters_with_outliers(spark):
    rng = np.random.default_rng(16)
    blobs = [
        (0, 0, 0.02, 900),
        (0, 300, 1, 12),
        (1, 0.3, 0.2, 500),
        (1, 5, 0.1, 500),
        (2, 9, 0, 1),
    ]
    x = np.vstack([rng.normal(mean, std, (n, 2)) for _, mean, std, n in blobs])
    labels = np.repeat([blob[0] for blob in blobs], [blob[-1] for blob in blobs])
    rows = zip(range(len(x)), x.tolist(), labels.tolist())
    members_df = create_df(
        spark, "point_id bigint, v array<double>, group_id bigint", rows
    )
    actual = dict(
        collect_tuples(estimate_mean_silhouettes(members_df, 2).drop("n_points"))
    )
    assert actual == pytest.approx(brute.mean_silhouettes(x, labels), abs=0.01)


def brute_force_solution(x: np.ndarray, k: int, z: int) -> tuple:
    attempts = brute.guesses(x, [1] * len(x), k, z)
    metrics = brute.compute_objective(x, x[attempts[-1].chosen], z), float(
        brute.distance_matrix(x, x).max()
    )
    return (
        *brute.summarize_search(attempts),
        [index + 1 for index in attempts[-1].chosen],
        *metrics,
    )


SOLUTION_COLUMNS = (
    "initial_guess final_guess n_guesses center_positions objective diameter".split()
)


def test_kcenter_on_1000_points_in_768_dimensions(spark, tmp_path):
    rng = np.random.default_rng(13)
    x = rng.normal(0, 3, (7, 768))[rng.integers(0, 7, 1_000)] + rng.normal(
        0, 1, (1_000, 768)
    )
    create_points_df(spark, x).write.parquet(f"{tmp_path}/points.parquet")
    report_df = solve_dataset(
        spark, f"{tmp_path}/points.parquet", 7, 5, f"{tmp_path}/out"
    ).table
    assert collect_tuples(report_df.select(SOLUTION_COLUMNS)) == [
        brute_force_solution(x, 7, 5)
    ]


def test_oversized_sets_are_batched_into_shared_spark_jobs(spark, monkeypatch):
    monkeypatch.setattr("ambit.operators.clustering.point_sets.TASK_SET_POINTS", 50)
    x = np.random.default_rng(14).integers(0, 40, (100, 60, 2)) * 1.0
    points_df = create_points_df(spark, x.reshape(-1, 2)).withColumn(
        "name", F.expr("point_id DIV 60")
    )
    with counted_jobs(spark) as jobs:
        result_df = solve_sets(points_df, "name", Problem(k=3, z=4)).select(
            "name", *SOLUTION_COLUMNS
        )
        assert_rows_equal(
            result_df,
            [
                (name, *brute_force_solution(vectors, 3, 4))
                for name, vectors in enumerate(x)
            ],
        )
    assert len(jobs) < 100
