"""Tests for approximate queries: exact metrics must match and errors must stay within bounds."""

import math

import numpy as np
import pytest

from ambit.queries import clustering, coverage, geometry, popularity, streams, words
from ambit.queries.sql_views import PURCHASES_SQL, WORD_LENGTH_SQL, assigned_sql
from tests import brute_force as brute
from tests.odd_tables import write_edge_case_tables
from tests.support import connect_duckdb, parametrize_queries, collect_dicts
from tests.table_points import (
    EMBEDDINGS_SQL,
    PICKUPS_SQL,
    SENSOR_READINGS_SQL,
    SENSOR_POINTS_SQL,
    WEIGHTED_POINTS_SQL,
    point_sets,
    extract_vectors,
)


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def load_all_points(data_dir: str, source_sql: str) -> list[tuple]:
    return point_sets(data_dir, source_sql).get(0, [])


def assert_valid_centers(points, centers, objective, k, z, approx_factor):
    """Assert that centers are distinct input points with an exact objective within ``approx_factor`` of optimal."""
    x = extract_vectors(points)
    weights = np.array([point[2] for point in points])
    assert 1 <= len(centers) == len(set(map(tuple, centers))) <= k
    assert set(map(tuple, centers)) <= set(map(tuple, x))
    assert objective == brute.compute_objective(x, centers, z, weights)
    lower_bound_fn = (
        brute.optimum if math.comb(len(x), k) < 20_000 else brute.optimum_at_least
    )
    assert objective <= approx_factor * lower_bound_fn(x, k, z, weights)


def lookup_points_by_id(points, ids) -> list:
    vectors_by_id = {point[0]: point[1] for point in points}
    return [vectors_by_id[point_id] for point_id in ids]


def assert_estimates_close(pairs):
    within_tolerance = [
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ]
    assert sum(within_tolerance) >= 0.99 * len(within_tolerance)
    assert all(
        1 <= est and abs(est - exact) <= max(0.15 * exact, 3) for est, exact in pairs
    )


@parametrize_queries(clustering.coreset_kcenter_job)
def test_coreset_kcenter_job(answer, data_dir):
    points = load_all_points(data_dir, SENSOR_READINGS_SQL)
    rows = collect_dicts(answer)
    assert len(rows) == bool(points)
    for row in rows:
        assert row["n_points"] == len(points)
        assert_valid_centers(points, row["centers"], row["objective"], 9, 200, 24)
        assert row["initial_guess"] <= brute.optimum_at_least(
            extract_vectors(points), 9, 200
        )
        if row["initial_guess"]:
            assert row["final_guess"] == row["initial_guess"] * 2 ** (
                row["n_guesses"] - 1
            )


@parametrize_queries(clustering.kcenter_parameter_sweep)
def test_parameter_sweep(answer, data_dir):
    points = load_all_points(data_dir, SENSOR_POINTS_SQL)
    rows = collect_dicts(answer)
    param_grid = [(k, z) for k in (6, 9, 12) for z in (0, 200, 300) if points]
    assert sorted((row["k"], row["z"]) for row in rows) == param_grid
    for row in rows:
        assert row["n_points"] == len(points)
        centers = lookup_points_by_id(points, row["center_ids"])
        assert_valid_centers(points, centers, row["objective"], row["k"], row["z"], 24)
        less_constrained = [
            other for other in rows if other["k"] >= row["k"] and other["z"] >= row["z"]
        ]
        assert all(other["objective"] <= row["objective"] for other in less_constrained)


@parametrize_queries(clustering.weighted_kcenter_tight)
def test_tight_weighted_kcenter(answer, data_dir):
    points_by_set = point_sets(data_dir, WEIGHTED_POINTS_SQL, "set_id", "weight")
    rows = collect_dicts(answer)
    assert sorted(row["set_id"] for row in rows) == sorted(points_by_set)
    for row in rows:
        points = points_by_set[row["set_id"]]
        assert row["total_weight"] == sum(point[2] for point in points)
        assert_valid_centers(
            points,
            lookup_points_by_id(points, row["center_ids"]),
            row["objective"],
            3,
            3,
            3.3,
        )


def test_tight_weighted_kcenter_above_size_limits(spark, odd_tables, tiny_limits):
    test_tight_weighted_kcenter(
        clustering.weighted_kcenter_tight(spark, odd_tables), odd_tables
    )


@parametrize_queries(streams.stream_kcenter)
def test_stream_kcenter(answer, data_dir):
    points = load_all_points(data_dir, SENSOR_POINTS_SQL)
    rows = collect_dicts(answer)
    assert len(rows) == bool(points)
    for row in rows:
        assert row["n_points"] == len(points)
        assert_valid_centers(
            points,
            lookup_points_by_id(points, row["center_ids"]),
            row["objective"],
            9,
            200,
            24,
        )


@parametrize_queries(streams.stream_weekly_kcenter)
def test_stream_weekly_kcenter(answer, data_dir):
    points_by_week = point_sets(data_dir, PICKUPS_SQL, "date_trunc('week', ts)::DATE")
    points_by_week.pop(None, None)
    rows = collect_dicts(answer)
    assert sorted(row["week_start"] for row in rows) == sorted(points_by_week)
    for row in rows:
        points = points_by_week[row["week_start"]]
        assert row["n_points"] == len(points)
        assert_valid_centers(
            points,
            lookup_points_by_id(points, row["center_ids"]),
            row["objective"],
            10,
            100,
            8,
        )


@parametrize_queries(clustering.outlier_model_scoring)
def test_outlier_model_scoring(answer, data_dir):
    training_points = load_all_points(data_dir, SENSOR_POINTS_SQL)
    points_by_file = point_sets(data_dir, SENSOR_READINGS_SQL, "file_id")
    rows = collect_dicts(answer)
    assert sorted(row["file_id"] for row in rows) == sorted(
        points_by_file if training_points else []
    )
    models = {(tuple(row["center_ids"]), row["radius"]) for row in rows}
    assert len(models) == bool(rows)
    for center_ids, radius in models:
        centers = lookup_points_by_id(training_points, center_ids)
        assert_valid_centers(training_points, centers, radius, 9, 200, 24)
        for row in rows:
            lines = points_by_file[row["file_id"]]
            distances = brute.distance_matrix(extract_vectors(lines), centers).min(
                axis=1
            )
            flagged_ids = [
                line[0]
                for line, distance in zip(lines, distances, strict=True)
                if distance > radius
            ]
            assert (row["n_scored"], row["n_flagged"]) == (len(lines), len(flagged_ids))
            assert row["flagged_line_ids"] == flagged_ids


def test_outlier_scoring_is_empty_without_training_points(spark, tmp_path):
    tables_dir = write_edge_case_tables(tmp_path, n_rows=0, keep=["sensor_lines"])
    assert clustering.outlier_model_scoring(spark, tables_dir).isEmpty()


@parametrize_queries(clustering.customer_segments)
def test_customer_segments(answer, data_dir):
    features = f"SELECT customer_id, count(DISTINCT product), sum(quantity) FROM {PURCHASES_SQL}"
    features = fetch_rows(data_dir, f"{features} GROUP BY 1 ORDER BY 1")
    rows = collect_dicts(answer.orderBy("customer_id"))
    assert [tuple(row.values())[:3] for row in rows] == features
    if not rows:
        return
    x = np.log([record[1:] for record in features])
    index_by_id = {record[0]: i for i, record in enumerate(features)}
    center_indices = sorted({index_by_id[row["center_customer_id"]] for row in rows})
    assert len(center_indices) == len(set(map(tuple, x[center_indices]))) <= 10
    assert all(
        rows[i]["center_customer_id"] == rows[i]["customer_id"] for i in center_indices
    )
    distances = np.array([row["distance"] for row in rows])
    expected_distances = [
        math.dist(x[i], x[index_by_id[row["center_customer_id"]]])
        for i, row in enumerate(rows)
    ]
    assert distances == pytest.approx(expected_distances)
    assert distances == pytest.approx(
        brute.distance_matrix(x, x[center_indices]).min(axis=1)
    )
    outlier_indices = np.argsort(-distances, kind="stable")[:100]
    assert [i for i, row in enumerate(rows) if row["is_outlier"]] == sorted(
        outlier_indices
    )
    assert np.delete(distances, outlier_indices).max(
        initial=0
    ) <= 4 * brute.optimum_at_least(x, 10, 100)


@parametrize_queries(geometry.radius_cover)
def test_radius_cover(answer, data_dir):
    points = load_all_points(data_dir, PICKUPS_SQL)
    rows = collect_dicts(answer.orderBy("point_id"))
    assert [row["point_id"] for row in rows] == [point[0] for point in points]
    if not rows:
        return
    center_ids = sorted({row["center_point_id"] for row in rows})
    centers = lookup_points_by_id(points, center_ids)
    distances = brute.distance_matrix(extract_vectors(points), centers)
    assert [row["center_point_id"] for row in rows] == [
        center_ids[i] for i in distances.argmin(axis=1)
    ]
    assert [row["distance"] for row in rows] == distances.min(axis=1).tolist()
    assert distances.min(axis=1).max() <= 0.01005
    assert (
        brute.distance_matrix(centers, centers)[np.triu_indices(len(center_ids), 1)]
        > 0.01005
    ).all()


@parametrize_queries(geometry.approx_diameter)
def test_approx_diameter(answer, data_dir):
    points = load_all_points(data_dir, EMBEDDINGS_SQL)
    rows = collect_dicts(answer)
    assert len(rows) == (len(points) > 1)
    for row in rows:
        x = extract_vectors(points)
        endpoints = lookup_points_by_id(points, [row["vec_a"], row["vec_b"]])
        assert row["n_points"] == len(points) and row["vec_a"] < row["vec_b"]
        assert row["lower_bound"] == brute.distance_matrix(endpoints, endpoints).max()
        assert (
            brute.distance_matrix(x, x).max()
            <= row["upper_bound"]
            <= 2 * row["lower_bound"]
        )


@parametrize_queries(geometry.approx_ball_weights)
def test_approx_ball_weights(answer, data_dir):
    points = load_all_points(data_dir, SENSOR_POINTS_SQL)
    rows = collect_dicts(answer.orderBy("point_id"))
    assert [row["point_id"] for row in rows] == [point[0] for point in points]
    x = extract_vectors(points).reshape(-1, 7)
    for row, exact in zip(
        rows, (brute.distance_matrix(x, x) <= 6).sum(axis=1), strict=True
    ):
        assert abs(row["weight_estimate"] - exact) <= max(
            0.1 * exact, 0.005 * len(x), 1
        )


@parametrize_queries(coverage.cluster_silhouette)
def test_cluster_silhouette(answer, data_dir):
    assignments_sql = f"SELECT center_id, v FROM {assigned_sql('current')} ORDER BY distance DESC, point_id"
    inliers = fetch_rows(data_dir, assignments_sql)[100:]
    rows = answer.collect()
    labels = np.array([center_id for center_id, _ in inliers])
    exact = brute.mean_silhouettes([v for _, v in inliers], labels) if inliers else {}
    assert {row.center_id: row.silhouette_estimate for row in rows} == pytest.approx(
        exact, abs=0.01
    )
    assert all(row.n_points == (labels == row.center_id).sum() for row in rows)


@parametrize_queries(coverage.approx_objective)
def test_approx_objective(answer, data_dir):
    distances_sql = (
        f"SELECT plan_name, list(distance ORDER BY distance DESC) FROM {assigned_sql()}"
    )
    distances_by_plan = dict(fetch_rows(data_dir, f"{distances_sql} GROUP BY 1"))
    rows = collect_dicts(answer)
    keys = sorted((row["plan_name"], row["outlier_percent"]) for row in rows)
    assert keys == [
        (name, percent) for name in sorted(distances_by_plan) for percent in (1, 5, 10)
    ]
    for row in rows:
        distances = distances_by_plan[row["plan_name"]]
        z = row["z"]
        n = len(distances)
        assert (row["n_points"], z) == (n, n * row["outlier_percent"] // 100)
        rank_tolerance = 1 + math.ceil(n / 1000)
        allowed_distances = distances[
            max(z - rank_tolerance, 0) : z + rank_tolerance + 1
        ]
        assert (
            allowed_distances[-1] <= row["objective_estimate"] <= allowed_distances[0]
        )


@parametrize_queries(popularity.approx_popularity)
def test_approx_popularity(answer, data_dir):
    exact = f"SELECT product, count(*), count(DISTINCT customer_id) FROM {PURCHASES_SQL} GROUP BY 1"
    exact = sorted(fetch_rows(data_dir, exact))
    rows = sorted(answer.collect())
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    assert_estimates_close(
        [(row[2], exact_row[2]) for row, exact_row in zip(rows, exact, strict=True)]
    )


@parametrize_queries(popularity.approx_popularity_rollup)
def test_approx_popularity_rollup(answer, data_dir):
    exact = f"""
        SELECT product, date_trunc('quarter', ts)::DATE, count(DISTINCT month(ts)),
               count(DISTINCT customer_id)
        FROM {PURCHASES_SQL} WHERE ts IS NOT NULL GROUP BY ALL"""
    exact = sorted(fetch_rows(data_dir, exact))
    rows = sorted(answer.collect())
    assert [row[:3] for row in rows] == [row[:3] for row in exact]
    assert_estimates_close(
        [(row[3], exact_row[3]) for row, exact_row in zip(rows, exact, strict=True)]
    )


@parametrize_queries(words.approx_vocabulary)
def test_approx_vocabulary(answer, data_dir):
    agg_exprs = f"coalesce(sum(occurrences), 0), count(*), avg({WORD_LENGTH_SQL})"
    ((n_words, n_distinct, mean_length),) = fetch_rows(
        data_dir, f"SELECT {agg_exprs} FROM ({words.WORD_COUNTS_SQL})"
    )
    (row,) = collect_dicts(answer)
    assert row["n_words"] == n_words
    assert row["distinct_estimate"] == pytest.approx(n_distinct, rel=0.05, abs=2)
    assert row["mean_length_estimate"] == (
        pytest.approx(mean_length, rel=0.1) if n_distinct else None
    )


@parametrize_queries(words.approx_frequent_words)
def test_approx_frequent_words(answer, data_dir):
    counts = dict(fetch_rows(data_dir, words.WORD_COUNTS_SQL))
    total = sum(counts.values())
    rows = collect_dicts(answer)
    assert {word for word in counts if counts[word] >= total / 1000} <= {
        r["word"] for r in rows
    }
    for row in rows:
        assert row["n_words"] == total and counts[row["word"]] >= 0.0008 * total
        assert abs(row["count_estimate"] - counts[row["word"]]) <= math.ceil(
            total / 10_000
        )
