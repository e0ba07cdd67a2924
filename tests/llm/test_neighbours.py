import math

import numpy as np
import pytest

from ambit.llm import queries
from ambit.llm.search import neighbours, partitions
from ambit.llm.search.cosine import normalize_rows
from ambit.llm.search.index import build_index
from ambit.queries.tables import table
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_tuples

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    x = np.array(list(vectors.values()), float)
    norms, results = np.sqrt(sum(x.T**2)), []
    for query_id in query_ids:
        is_query = ids == query_id
        scores = sum(x.T * x[is_query].T) / (norms[is_query] * norms)
        top_k = [idx for idx in np.lexsort((ids, -scores)) if not is_query[idx]][:k]
        results += [
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    retrieved, ground_truth = (
        {(row[0], *row[2:]) for row in rows} for rows in (actual, expected)
    )
    return len(retrieved & ground_truth) / len(ground_truth)


def make_clustered_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(16, 24))[np.arange(n) % 16] + rng.normal(0, 0.35, (n, 24))


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = partitions.build_knn_graph(normalize_rows(make_clustered_vectors(1_003)))
    partition_ids = partitions.partition_graph(graph, 3)
    assert np.ptp(np.bincount(partition_ids, minlength=8)) <= 1
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.1


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(4_000).tolist()))
    vectors_df = create_df(spark, EMBEDDING_SCHEMA, vectors.items())
    index = build_index(vectors_df, max_sample=2_000)
    queries_df = vectors_df.filter("vec_id % 21 = 0")
    assert index.sizes.sum() == 4_000 and len(index.router.branches) == 64
    assert neighbours.measure_recall(index, queries_df, 5, 200)[7] >= 0.97
    actual = collect_tuples(
        neighbours.find_nearest_neighbours(index, queries_df, 5, max_trials=50)
    )
    assert recall(actual, brute_force_knn(vectors, range(0, 4_000, 21), 5)) >= 0.9


def test_partition_count_scales_beyond_single_sample_limit(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CHANCES_AT_ONCE", 1_000)
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(20_000, 4)).tolist())
    )
    vectors_df = create_df(spark, EMBEDDING_SCHEMA, vectors.items())
    index = build_index(vectors_df, max_sample=400)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert len(index.router.branches) == 16 and len(index.sizes) >= 128
    assert index.sizes.sum() == 20_000 and index.sizes.max() < 500
    assert neighbours.measure_recall(index, queries_df, 5, 200)[5] >= 0.97
    actual = collect_tuples(
        neighbours.find_nearest_neighbours(index, queries_df, 5, max_trials=50)
    )
    assert recall(actual, brute_force_knn(vectors, range(0, 20_000, 100), 5)) >= 0.9


def test_branch_weight_count_stays_within_limit(spark, monkeypatch):
    monkeypatch.setattr("ambit.llm.search.index.BRANCH_WEIGHTS", 400)
    index = build_index(
        create_df(
            spark, EMBEDDING_SCHEMA, enumerate(make_clustered_vectors(2_000).tolist())
        ),
        200,
    )
    assert 200 < sum(branch.weights.size for branch in index.router.branches) <= 400
    assert index.sizes.sum() == 2_000


def test_tiled_search_handles_skew_from_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 30)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 10)
    x = make_clustered_vectors(600)
    x[::3] = x[0]
    vectors = dict(enumerate(x.tolist()))
    vectors_df = create_df(spark, EMBEDDING_SCHEMA, vectors.items())
    index = build_index(vectors_df)
    actual_df = neighbours.find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 5 = 0"), 5, recall=1.0
    )
    assert_rows_equal(actual_df, brute_force_knn(vectors, range(0, 600, 5), 5))


def test_handles_invalid_duplicate_and_extreme_vectors(spark):
    valid_vectors = {
        -1: [1.0, 0.0],
        2: [2.0, 0.0],
        3: [0.0, -1.0],
        4: [-1.0, 0.0],
        5: [4.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    extreme_vectors = valid_vectors | {3: [0.0, -(2.0**-1000)], 4: [-(2.0**1000), 0.0]}
    rows = [
        *extreme_vectors.items(),
        (2, [2.0, 0.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_conflicting_columns(create_df(spark, EMBEDDING_SCHEMA, rows))
    actual_df = neighbours.find_nearest_neighbours(
        build_index(vectors_df), vectors_df, 5
    )
    assert_rows_equal(actual_df, brute_force_knn(valid_vectors, valid_vectors, 5))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no_vectors", "one_vector"])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors_df = create_df(spark, EMBEDDING_SCHEMA, rows)
    assert neighbours.find_nearest_neighbours(
        build_index(vectors_df), vectors_df, 5
    ).isEmpty()


def test_embedding_neighbours_query(spark, sample_tables):
    vectors = dict(
        collect_tuples(
            table(spark, sample_tables, "embeddings").select("vec_id", "embedding")
        )
    )
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    actual = collect_tuples(queries.embedding_neighbours(spark, sample_tables))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.9
