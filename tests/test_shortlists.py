"""Pruning dense boxes preserves the selected centers and leaves few candidates to evaluate exactly."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ambit.operators.clustering.disk_cover import greedy_cover
from ambit.operators.spatial import boxes, shortlists
from ambit.operators.spatial.shortlists import BallSearch, Shortlist, build_shortlists
from tests import brute_force as brute
from tests.support import assert_rows_equal, create_points_df

RNG = np.random.default_rng(21)
POINT_CLOUDS = {
    "towns": RNG.normal(0, 4, (4, 2))[RNG.integers(0, 4, 2_000)]
    + RNG.normal(0, 0.7, (2_000, 2)),
    "lattice_of_ties": RNG.permutation(np.argwhere(np.ones((40, 40)))) / 4,
    "line": np.c_[RNG.normal(0, 4, 1_500), np.zeros(1_500), np.ones(1_500)],
    "far_strays": np.r_[RNG.normal(0, 1, (1_500, 2)), [[1e300, 0], [-1e300, 1e300]]],
}


@pytest.fixture(autouse=True)
def crowded_boxes(monkeypatch):
    monkeypatch.setattr(boxes, "MAX_PARTS", 3)
    monkeypatch.setattr(boxes, "TILE_ROWS", 700)
    monkeypatch.setattr(shortlists, "CROWDED_ROWS", 10)
    monkeypatch.setattr(shortlists, "SHORT_ROWS", 10)
    monkeypatch.setattr(shortlists, "CELL_ROWS", 1)


@pytest.mark.parametrize("x", POINT_CLOUDS.values(), ids=POINT_CLOUDS)
def test_selected_centers_match_brute_force(spark, x):
    with np.errstate(over="ignore"):
        steps = brute.greedy_steps(
            brute.distance_matrix(x, x), [1] * len(x), 4, 1.0, 3.0
        )
        expected = [(rank, *step) for rank, step in enumerate(steps, start=1)]
        assert_rows_equal(
            greedy_cover(create_points_df(spark, x), 4, 1.0, 3.0), expected
        )


def test_shortlist_is_small_and_contains_all_max_weight_balls(spark):
    x = np.random.default_rng(22).normal(0, 1, (4_000, 2))
    weights = np.arange(len(x)) % 3 * (x[:, 0] > 0)
    columns = {"box": F.lit(0), "weight": F.col("point_id") % 3}
    unpruned = Shortlist(x.min(axis=0)[:, None], x.max(axis=0)[:, None], len(x))
    search = BallSearch(0, 0, np.array([0]), 1.0, unpruned)
    pruned = build_shortlists(
        create_points_df(spark, x).withColumns(columns), [search], lambda _, x: x[0] > 0
    )
    is_candidate = pruned[0, 0].locate(x.T) >= 0
    ball_weights = (brute.distance_matrix(x, x) <= 1) @ weights
    assert is_candidate[ball_weights == ball_weights.max()].all()
    assert is_candidate.sum() == pruned[0, 0].n_rows < len(x) / 4
