"""Test that the iterative queries match their brute-force reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from ambit.queries import clustering, coverage, geometry, popularity
from ambit.queries.ingestion import POINT_LINES_SQL
from ambit.queries.sql_views import PURCHASES_SQL
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    parametrize_queries,
    collect_dicts,
)
from tests.table_points import (
    EMBEDDINGS_SQL,
    PICKUPS_SQL,
    SENSOR_POINTS_SQL,
    WEIGHTED_POINTS_SQL,
    point_sets,
    extract_vectors,
)


def compute_expected_report(points, k, z):
    """Return (point count and search statistics, center indices, objective and diameters)."""
    vectors = extract_vectors(points)
    guesses = brute.guesses(vectors, [1] * len(points), k, z)
    centers = vectors[guesses[-1].chosen]
    diameters = (float(brute.distance_matrix(x, x).max()) for x in (vectors, centers))
    metrics = (brute.compute_objective(vectors, centers, z), *diameters)
    return (len(points), *brute.summarize_search(guesses)), guesses[-1].chosen, metrics


def solve_with_coresets(partitions: dict, k, z):
    coreset = [
        entry
        for key in sorted(partitions)
        for entry in brute.build_coreset(partitions[key], k + z + 1)
    ]
    guesses = brute.guesses(
        extract_vectors(coreset), [weight for *_, weight in coreset], k, z, alpha=2
    )
    centers = [coreset[idx] for idx in guesses[-1].chosen]
    points = extract_vectors(
        [point for partition in partitions.values() for point in partition]
    )
    objective = brute.compute_objective(points, extract_vectors(centers), z)
    return (
        len(points),
        len(coreset),
        *brute.summarize_search(guesses),
        [c[0] for c in centers],
        objective,
    )


def expect_per_file(data_dir):
    valid_points_sql = (
        f"(SELECT line_id AS point_id, * FROM {POINT_LINES_SQL} WHERE usable)"
    )
    for file_id, points in point_sets(data_dir, valid_points_sql, "file_id").items():
        search_stats, center_indices, metrics = compute_expected_report(points, 3, 3)
        yield file_id, *search_stats, [idx + 1 for idx in center_indices], *metrics


def expect_whole_table(data_dir):
    for points in point_sets(data_dir, PICKUPS_SQL).values():
        search_stats, center_indices, metrics = compute_expected_report(points, 10, 100)
        yield *search_stats, [points[idx][0] for idx in center_indices], *metrics


def expect_resumable(data_dir):
    if points_by_file := point_sets(data_dir, PICKUPS_SQL, "file_id"):
        yield solve_with_coresets(points_by_file, 10, 100)


def expect_partition_sweep(data_dir):
    for n in (16, 32):
        if partitions := point_sets(
            data_dir, SENSOR_POINTS_SQL, f"(point_id % {n} + {n}) % {n}"
        ):
            yield n, *solve_with_coresets(partitions, 9, 200)[3:]


def expect_file_coresets(data_dir):
    for file_id, points in sorted(point_sets(data_dir, PICKUPS_SQL, "file_id").items()):
        for rank, entry in enumerate(brute.build_coreset(points, 111), start=1):
            yield file_id, rank, *entry


def expect_merged_coreset(data_dir):
    if coreset_points := [row[2:] for row in expect_file_coresets(data_dir)]:
        for rank, entry in enumerate(brute.build_coreset(coreset_points, 111), start=1):
            yield rank, *entry


def expect_coreset_errors(data_dir):
    file_vectors = [
        extract_vectors(points)
        for points in point_sets(data_dir, PICKUPS_SQL, "file_id").values()
    ]
    for size in (11, 31, 111) if file_vectors else ():
        coreset_indices = [
            list(set(brute.farthest_first(x, size))) for x in file_vectors
        ]
        errors = np.hstack(
            [
                brute.distance_matrix(x, x[idx]).min(axis=1)
                for x, idx in zip(file_vectors, coreset_indices)
            ]
        )
        yield size, sum(map(len, coreset_indices)), float(errors.max()), float(
            errors.mean()
        )


def expect_farthest_first(data_dir):
    for points in point_sets(data_dir, SENSOR_POINTS_SQL).values():
        x = extract_vectors(points)
        center_indices = brute.farthest_first(x, 100)
        radii = np.minimum.accumulate(brute.distance_matrix(x[center_indices], x)).max(
            axis=1
        )
        for step, idx in enumerate(center_indices):
            yield step + 1, *points[idx][:2], float(radii[step])


def expect_embedding_clusters(data_dir):
    for points in point_sets(data_dir, EMBEDDINGS_SQL).values():
        x = extract_vectors(points)
        center_indices = brute.farthest_first(x, 10)
        distances = brute.distance_matrix(x[center_indices], x)
        for step, idx in enumerate(center_indices):
            member_distances = distances[step, distances.argmin(axis=0) == step]
            yield step + 1, points[idx][0], member_distances.size, float(
                member_distances.max(initial=0)
            )


def expect_disk_cover(data_dir):
    for points in point_sets(data_dir, PICKUPS_SQL).values():
        x = extract_vectors(points)
        steps = brute.greedy_steps(
            brute.distance_matrix(x, x), [1] * len(x), 10, 0.00505, 0.01515
        )
        for rank, (idx, *metrics) in enumerate(steps, start=1):
            yield rank, points[idx][0], *metrics


def expect_weighted(data_dir):
    for set_id, points in point_sets(
        data_dir, WEIGHTED_POINTS_SQL, "set_id", "weight"
    ).items():
        for alpha in (0, 2):
            guesses = brute.guesses(
                extract_vectors(points), [p[2] for p in points], 3, 3, alpha
            )
            center_ids = [points[idx][0] for idx in guesses[-1].chosen]
            yield set_id, alpha, *brute.summarize_search(guesses), center_ids, guesses[
                -1
            ].uncovered


def expect_trace(data_dir):
    for set_id, points in point_sets(
        data_dir, WEIGHTED_POINTS_SQL, "set_id", "weight"
    ).items():
        guesses = brute.guesses(extract_vectors(points), [p[2] for p in points], 3, 0)
        for guess_number, (radius, center_indices, uncovered) in enumerate(
            guesses, start=1
        ):
            yield set_id, guess_number, radius, len(
                center_indices
            ), uncovered, uncovered == 0


def expect_product_cover(data_dir):
    buyers, covered = defaultdict(set), set()
    with connect_duckdb(data_dir) as connection:
        for product, customer in connection.sql(
            popularity.PRODUCT_CUSTOMER_PAIRS_SQL
        ).fetchall():
            buyers[product].add(customer)
    for rank in range(1, 11):
        best_product = max(
            sorted(buyers),
            key=lambda product: len(buyers[product] - covered),
            default=None,
        )
        if best_product is None or not (
            newly_covered := buyers[best_product] - covered
        ):
            return
        covered |= newly_covered
        yield rank, best_product, len(newly_covered), len(covered)


def expect_adoption_clusters(data_dir):
    sales_sql = f"SELECT product, customer_id, ts::DATE FROM {PURCHASES_SQL} WHERE ts IS NOT NULL"
    with connect_duckdb(data_dir) as connection:
        sales = connection.sql(f"{sales_sql} ORDER BY 3 DESC").fetchall()
    first_purchase_dates = defaultdict(dict)
    days = sorted({day for *_, day in sales})
    for product, customer, day in sales:
        first_purchase_dates[product][customer] = day
    if product_names := sorted(first_purchase_dates):
        adoption_masks = (
            np.less_equal.outer([*first_purchase_dates[name].values()], days)
            for name in product_names
        )
        x = np.array([mask.mean(axis=0) for mask in adoption_masks])
        (_, _, *search_stats), center_indices, metrics = compute_expected_report(
            [(0, v) for v in x], 10, 100
        )
        yield *x.shape, *search_stats, [
            product_names[idx] for idx in center_indices
        ], *metrics[:2]


def expect_zones(data_dir):
    for points in point_sets(data_dir, PICKUPS_SQL).values():
        for idx, is_dense, zone in brute.assign_dense_zones(
            extract_vectors(points), 0.00205, 5, 0.001
        ):
            yield points[idx][0], is_dense, None if zone is None else points[zone][0]


EXPECTED = {
    clustering.kcenter_high_dimension_job: expect_adoption_clusters,
    geometry.dense_zones: expect_zones,
    clustering.kcenter_per_file_job: expect_per_file,
    clustering.kcenter_whole_table_job: expect_whole_table,
    clustering.coreset_kcenter_resumable_job: expect_resumable,
    clustering.coreset_partition_sweep: expect_partition_sweep,
    clustering.coreset_by_file: expect_file_coresets,
    clustering.coreset_merge: expect_merged_coreset,
    clustering.coreset_error_by_size: expect_coreset_errors,
    clustering.farthest_first_centers: expect_farthest_first,
    clustering.embedding_kcenter: expect_embedding_clusters,
    clustering.greedy_disk_cover: expect_disk_cover,
    clustering.weighted_kcenter: expect_weighted,
    clustering.kcenter_guess_trace: expect_trace,
    popularity.greedy_product_cover: expect_product_cover,
}

LARGE_PATH_QUERIES = [
    geometry.dense_zones,
    clustering.kcenter_per_file_job,
    clustering.kcenter_whole_table_job,
    clustering.coreset_kcenter_resumable_job,
    clustering.coreset_merge,
    clustering.coreset_error_by_size,
    clustering.greedy_disk_cover,
    clustering.weighted_kcenter,
    clustering.kcenter_guess_trace,
]


@parametrize_queries(*EXPECTED)
def test_query_matches_brute_force(answer, data_dir, query):
    assert_rows_equal(answer, EXPECTED[query](data_dir))


@parametrize_queries(*LARGE_PATH_QUERIES)
def test_large_input_path_matches_brute_force(spark, odd_tables, tiny_limits, query):
    assert_rows_equal(query(spark, odd_tables), EXPECTED[query](odd_tables))


def test_large_sets_in_multiple_batches(spark, odd_tables, monkeypatch):
    limits = {"TASK_SET_POINTS": 5, "SETS_TOGETHER": 5}
    for name, value in limits.items():
        monkeypatch.setattr(f"ambit.operators.clustering.point_sets.{name}", value)
    assert_rows_equal(
        clustering.weighted_kcenter(spark, odd_tables), expect_weighted(odd_tables)
    )


@parametrize_queries(coverage.trimmed_means_refit)
def test_trimmed_means_refit_matches_brute_force(answer, data_dir):
    plan_sql = "(SELECT center_id AS point_id, v FROM depot_plans WHERE plan_name = 'proposed')"
    (centers,) = point_sets(
        data_dir, f"(SELECT * FROM {plan_sql} WHERE len(v) = 2)"
    ).values()
    x = extract_vectors(point_sets(data_dir, PICKUPS_SQL).get(0, [])).reshape(-1, 2)
    centroids = extract_vectors(centers)
    for _ in range(5):
        distances = brute.distance_matrix(x, centroids)
        labels = distances.argmin(axis=1)
        labels[np.argsort(-distances.min(axis=1), kind="stable")[:100]] = -1
        clusters = [x[labels == label] for label in range(len(centroids))]
        centroids = np.array(
            [
                members.mean(axis=0) if len(members) else prev
                for members, prev in zip(clusters, centroids)
            ]
        )

    rows = collect_dicts(answer.orderBy("center_id"))
    assert [row["center_id"] for row in rows] == [center[0] for center in centers]
    for row, centroid, cluster in zip(rows, centroids, clusters, strict=True):
        assert [row["lat"], row["lon"]] == pytest.approx(centroid, rel=1e-12)
        assert row["n_points"] == len(cluster)
        expected_mean = (
            pytest.approx(brute.distance_matrix(cluster, [centroid]).mean(), abs=1e-11)
            if len(cluster)
            else None
        )
        assert row["mean_distance"] == expected_mean
