"""Test the coreset queries and their saved outputs on synthetic data much larger than the coreset."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from ambit.operators.clustering.coreset import DEFAULT_PARTITIONS, hash_partition_id
from ambit.queries import clustering, streams
from ambit.queries.tables import sensor_points
from ambit.runtime import OUTPUT_DIR_CONFIG_KEY
from ambit.streaming import counts, sinks
from tests import brute_force as brute
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_rows_equal,
    parametrize_queries,
    collect_dicts,
    session_settings,
    collect_tuples,
)
from tests.test_queries_against_brute_force import (
    expect_partition_sweep,
    solve_with_coresets,
)

RNG = np.random.default_rng(21)
MODES = RNG.normal(0, 300, (14, 7))[RNG.choice(14, 7_500, p=[0.109] * 9 + [0.0038] * 5)]
READINGS = (MODES + RNG.normal(0, 1, MODES.shape)).round(3)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("readings"))
    ids = np.arange(len(READINGS))
    lines = [",".join(map(repr, v)) for v in READINGS.tolist()]
    points_table = pa.table({"point_id": ids, "v": READINGS.tolist()})
    pq.write_table(points_table, f"{data_dir}/sensor_points.parquet")
    lines_table = pa.table(
        {"line_id": ids, "file_id": ids // 1_000, "line_text": lines}
    )
    pq.write_table(lines_table, f"{data_dir}/sensor_lines.parquet")
    return data_dir


@pytest.fixture(scope="module")
def parts(spark, tables) -> dict:
    points = sensor_points(spark, tables).select(
        "point_id", "v", hash_partition_id(DEFAULT_PARTITIONS)
    )
    rows = sorted(collect_tuples(points))
    return {
        n: [(i, v, 1) for i, v, partition_id in rows if partition_id == n]
        for n in range(DEFAULT_PARTITIONS)
    }


@pytest.fixture
def saved(spark, tmp_path):
    """Yield a function that returns a job's output directory for the current test."""
    with session_settings(spark, {OUTPUT_DIR_CONFIG_KEY: str(tmp_path)}):
        yield lambda job_name: next((tmp_path / job_name).iterdir())


def test_coreset_job(spark, tables, parts, saved):
    n_points, _, *search_stats, center_ids, objective = solve_with_coresets(
        parts, 9, 200
    )
    expected = (
        n_points,
        DEFAULT_PARTITIONS,
        *search_stats,
        READINGS[center_ids].tolist(),
        objective,
    )
    assert_rows_equal(clustering.coreset_kcenter_job(spark, tables), [expected])
    coreset = spark.read.parquet(str(saved("coreset-kcenter") / "coreset"))
    expected_coreset = [
        point
        for partition in parts.values()
        for point in brute.build_coreset(partition, 210)
    ]
    assert_rows_equal(coreset.select("point_id", "v", "weight"), expected_coreset)


def test_partition_sweep(spark, tables, saved):
    assert_rows_equal(
        clustering.coreset_partition_sweep(spark, tables),
        expect_partition_sweep(tables),
    )
    for n_partitions in (16, 32):
        summary = (saved("partition-sweep") / f"{n_partitions}/summary.txt").read_text()
        assert all(
            f"Time of {step} (ms)" in summary
            for step in ("coreset", "solver", "scoring")
        )


def test_parameter_sweep(spark, tables):
    rows = collect_dicts(clustering.kcenter_parameter_sweep(spark, tables))
    for row in rows:
        assert row["objective"] == brute.compute_objective(
            READINGS, READINGS[row["center_ids"]], row["z"]
        )
    # Only the weights distinguish the nine dense clusters from the five that must be treated as outliers.
    low_objective_params = {
        (row["k"], row["z"]) for row in rows if row["objective"] < 20
    }
    assert low_objective_params == {(k, z) for k in (9, 12) for z in (200, 300)}


def test_outlier_model(spark, tables, parts, saved):
    *_, center_ids, radius = solve_with_coresets(parts, 9, 200)
    summary = clustering.outlier_model_scoring(spark, tables)
    assert collect_tuples(summary.select("center_ids", "radius").distinct()) == [
        (center_ids, radius)
    ]
    distances = (
        brute.distance_matrix(READINGS, READINGS[center_ids]).min(axis=1).tolist()
    )
    flagged = spark.read.parquet(str(saved("outlier-model") / "flagged"))
    outliers = [
        (point_id, distance)
        for point_id, distance in enumerate(distances)
        if distance > radius
    ]
    assert_rows_equal(flagged.select("point_id", "distance"), outliers)


def test_segment_centers_are_saved(spark, tables, saved):
    center_ids = (
        clustering.customer_segments(spark, tables)
        .select("center_customer_id")
        .distinct()
    )
    assert_rows_equal(
        spark.read.parquet(str(saved("segments"))).select("center_id"),
        collect_tuples(center_ids),
    )


def test_late_lines_are_saved(spark, tables, saved):
    daily_df = streams.stream_daily_popularity(spark, tables).filter("n_late_lines > 0")
    late_df = sinks.open_result_store(
        spark, str(saved("stream-daily-popularity"))
    ).read(counts.LATE_LINES)
    assert (
        not daily_df.isEmpty()
        and late_df.filter("split(line_text, ',')[1] != product").isEmpty()
    )
    assert_rows_equal(
        late_df.groupBy("sale_date", "product").count(),
        collect_tuples(daily_df.drop("popularity")),
    )


@parametrize_queries(
    clustering.coreset_kcenter_job,
    clustering.kcenter_parameter_sweep,
    clustering.outlier_model_scoring,
    clustering.customer_segments,
)
def test_results_are_independent_of_parallelism(spark, tables, monkeypatch, query):
    def run_query(parallelism: int) -> list[tuple]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(parallelism)}
        ):
            return sorted(collect_tuples(query(spark, tables)))

    assert run_query(2) == run_query(5)
