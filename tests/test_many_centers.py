"""Test that assignment above the broadcast limit is exact and never collects all centers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ambit.operators.spatial import assignment
from tests import brute_force as brute
from tests.support import assert_rows_equal, create_df

POINT_SCHEMA = "point_id bigint, v array<double>"
CENTER_SCHEMA = "plan_name string, center_id bigint, v array<double>"
CENTER_LIMIT = 40

RNG = np.random.default_rng(0)
# Integer coordinates produce ties and duplicate locations. Center IDs overlap across plans.
PLANS = {
    "dense": RNG.integers(0, 25, (400, 2)).astype(float),
    "stacked": np.full((150, 2), 3.0),
    "single": np.array([[40.0, 40.0]]),
}
POINT_VECTORS = [
    *(RNG.integers(0, 50, (200, 2)) / 2).tolist(),
    *[[7.0, 7.5]] * 100,
    [-900.0, 1e6],
]
ROWS = [*enumerate(POINT_VECTORS), (0, POINT_VECTORS[0])]


def brute_force_nearest_centers(point_id: int, v: list[float], plan_name: str) -> tuple:
    (distances,) = brute.distance_matrix(np.array([v]), PLANS[plan_name])
    nearest, second_nearest = sorted([*distances.tolist(), math.inf])[:2]
    return point_id, plan_name, int(distances.argmin()), nearest, second_nearest


@pytest.fixture
def centers(spark, tiny_limits, monkeypatch) -> assignment.Centers:
    original_by_plan = assignment._by_plan

    def by_plan_with_limit_check(collected_centers):
        assert collected_centers.num_rows <= CENTER_LIMIT
        return original_by_plan(collected_centers)

    monkeypatch.setattr(assignment, "BROADCAST_CENTERS", CENTER_LIMIT)
    monkeypatch.setattr(assignment, "_by_plan", by_plan_with_limit_check)
    rows = [
        (plan_name, *center)
        for plan_name, x in PLANS.items()
        for center in enumerate(x.tolist())
    ]
    return assignment.Centers(create_df(spark, CENTER_SCHEMA, rows))


def test_assigns_each_point_in_every_plan(spark, centers):
    expected = [
        brute_force_nearest_centers(*row, plan_name)
        for row in ROWS
        for plan_name in PLANS
    ]
    assert_rows_equal(
        centers.assign(create_df(spark, POINT_SCHEMA, ROWS), "point_id"), expected
    )


def test_assigns_points_only_within_their_own_plan(spark, centers):
    plan_names = [*PLANS, "unknown"]
    plan_col = F.get(F.lit(plan_names), (F.col("point_id") % 4).cast("int"))
    points_df = create_df(spark, POINT_SCHEMA, ROWS).withColumn("own_plan", plan_col)
    expected = [
        brute_force_nearest_centers(*row, plan_names[row[0] % 4])
        for row in ROWS
        if row[0] % 4 < 3
    ]
    assert_rows_equal(centers.assign(points_df, "point_id"), expected)


def test_empty_input_returns_no_assignments(spark, centers):
    assert centers.assign(create_df(spark, POINT_SCHEMA, [])).isEmpty()
