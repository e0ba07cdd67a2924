"""Each query point joins each matching target in its group exactly once, in blocks of bounded size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ambit.operators.groups import as_single_group, deduplicate_points
from ambit.operators.spatial.balls import compute_ball_weights
from ambit.operators.spatial.join import spatial_join
from ambit.operators.spatial.routing import MatchMode
from ambit.runtime import materialize
from tests import brute_force as brute
from tests.support import assert_rows_equal, create_df, create_points_df, collect_tuples

N_SITES = 500
SITE_SCHEMA = (
    "group_id bigint, point_id bigint, v array<double>, reach double, weight bigint"
)
# One hot key, many small groups, and two IDs that collide when cast to double.
GROUP_IDS = [7] * 20 + [*range(-5, 15), 2**62, 2**62 + 1]

pytestmark = pytest.mark.usefixtures("tiny_limits")


class SpatialJoinScenario:
    """Random sites with mixed query and target roles. A NaN reach or zero weight represents null."""

    def __init__(self, dimension: int, reach_per_group: bool) -> None:
        rng = np.random.default_rng(dimension)
        self.group = rng.choice(GROUP_IDS, N_SITES)
        self.x = rng.integers(0, 9, (N_SITES, dimension)) * rng.choice(
            [0.01, 0.01, 1, 3], (N_SITES, 1)
        )
        radii = (
            1.0 + self.group % 3 if reach_per_group else rng.integers(0, 12, N_SITES)
        )
        self.reach = np.where(rng.random(N_SITES) < 0.7, radii, np.nan)
        self.weight = rng.integers(0, 4, N_SITES)
        self.between = brute.distance_matrix(self.x, self.x)
        self.may_meet = (self.group[:, None] == self.group) & (self.weight > 0)

    def sites(self, spark):
        radii = [None if np.isnan(value) else value for value in self.reach]
        weights = [value or None for value in self.weight.tolist()]
        return create_df(
            spark,
            SITE_SCHEMA,
            zip(self.group, range(N_SITES), self.x.tolist(), radii, weights),
        )


@pytest.mark.parametrize("dimension", [1, 2, 5])
@pytest.mark.parametrize("match", [MatchMode.WITHIN, MatchMode.BEYOND])
def test_each_matching_pair_is_joined_exactly_once(spark, match, dimension):
    def emit_all_pairs(queries, targets, radius):
        a, b = np.meshgrid(queries.ids, targets.ids)
        yield {"a": a.ravel(), "b": b.ravel()}

    scenario = SpatialJoinScenario(dimension, reach_per_group=False)
    joined_df = spatial_join(
        scenario.sites(spark), match, emit_all_pairs, "a bigint, b bigint"
    )
    pairs = collect_tuples(joined_df.select("a", "b"))
    compare = np.less_equal if match is MatchMode.WITHIN else np.greater_equal
    is_match = scenario.may_meet & compare(scenario.between, scenario.reach[:, None])
    assert len(pairs) == len(set(pairs))
    assert (
        set(zip(*np.nonzero(is_match)))
        <= set(pairs)
        <= set(zip(*np.nonzero(scenario.may_meet)))
    )


@pytest.mark.parametrize("dimension", [1, 2, 5])
def test_enclosed_regions_are_counted_once(spark, dimension):
    scenario = SpatialJoinScenario(dimension, reach_per_group=True)
    ball_weights = (
        scenario.may_meet & (scenario.between <= scenario.reach[:, None])
    ) @ scenario.weight
    expected = [
        (point_id, total)
        for point_id, total in enumerate(ball_weights.tolist())
        if total
    ]
    assert_rows_equal(
        compute_ball_weights(scenario.sites(spark)).select("point_id", "ball_weight"),
        expected,
    )


@pytest.mark.parametrize("role", ["reach", "weight"])
def test_ball_weights_are_empty_when_one_join_side_is_empty(spark, role):
    sites = (
        SpatialJoinScenario(2, reach_per_group=True).sites(spark).filter(F.isnull(role))
    )
    assert compute_ball_weights(sites).isEmpty()


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark):
    def emit_block_sizes(queries, targets, radius):
        yield {
            "n_askers": [queries.ids.size],
            "n_pairs": [queries.ids.size * targets.ids.size],
        }

    cluster = deduplicate_points(
        create_points_df(spark, np.random.default_rng(7).random((400, 2)) / 100)
    )
    sites = materialize(as_single_group(cluster)).withColumn("reach", F.lit(1.0))
    sizes_df = spatial_join(
        sites,
        MatchMode.WEIGHT_WITHIN,
        emit_block_sizes,
        "n_askers bigint, n_pairs bigint",
    )
    max_queries, n_pairs = sizes_df.agg(F.max("n_askers"), F.sum("n_pairs")).first()
    assert max_queries < 40 and n_pairs == 0
