"""Streaming jobs interrupted before or after a commit produce the same result on restart."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from ambit.operators.clustering.radius_search import Problem
from ambit.operators.counting.popularity import distinct_pairs, purchases
from ambit.operators.groups import as_single_group
from ambit.queries import streams
from ambit.queries.tables import read_depots, table, table_path
from ambit.sources.points import filter_valid_points
from ambit.sources.replay import replay_as_stream
from ambit.sources.store import TableStore
from ambit.streaming import counts, coverage
from ambit.streaming.kcenter import StreamingKCenter
from ambit.streaming.sinks import run_available_now, read_events, open_result_store
from tests import brute_force as brute
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    create_points_df,
    stop_at_commit,
    collect_tuples,
)

# Job name -> (source table, job factory, output table, reference SQL for the expected output).
JOBS = {
    "popularity": (
        "invoice_feed",
        lambda df, read_plan, job_dir: counts.stream_country_popularity(df, job_dir),
        counts.COUNTRY_POPULARITY,
        streams.COUNTRY_POPULARITY_SQL,
    ),
    "daily_popularity": (
        "invoice_feed",
        lambda df, read_plan, job_dir: counts.daily_popularity(
            df, timedelta(hours=72), job_dir
        ),
        counts.DAILY_POPULARITY,
        streams.DAILY_POPULARITY_SQL,
    ),
    "word_counts": (
        "text_lines",
        lambda df, read_plan, job_dir: counts.word_counts(df, job_dir),
        counts.WORD_COUNTS,
        streams.WORD_AND_LINE_COUNTS_SQL,
    ),
    "hourly_load": (
        "pickups",
        lambda df, read_plan, job_dir: coverage.hourly_load(
            df, read_plan("current"), 0.05, job_dir
        ),
        coverage.HOURLY_LOAD,
        streams.HOURLY_LOAD_SQL,
    ),
    "alerts": (
        "pickups",
        lambda df, read_plan, job_dir: coverage.outlier_alerts(
            df, read_plan("stands"), 0.05, job_dir
        ),
        coverage.ALERTS,
        streams.OUTLIER_ALERTS_SQL,
    ),
    "objectives": (
        "pickups",
        lambda df, read_plan, job_dir: coverage.stream_running_objectives(
            df, read_plan(None), 100, job_dir
        ),
        coverage.OBJECTIVES,
        streams.PLAN_OBJECTIVES_SQL,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_recovers_from_failures_before_and_after_commit(
    spark, odd_tables, tmp_path, name
):
    source, build_job, output_table, expected_sql = JOBS[name]
    stream = replay_as_stream(spark, table_path(odd_tables, source), 3)
    stream = filter_valid_points(stream, 2) if source == "pickups" else stream
    job = build_job(
        stream, lambda plan: read_depots(spark, odd_tables, plan), str(tmp_path)
    )
    store = open_result_store(spark, str(tmp_path))
    with stop_at_commit(1):
        run_available_now(job)
    assert store.versions() == 1 and not store.read(output_table).isEmpty()
    with stop_at_commit(1, published=True):
        run_available_now(job)
    run_available_now(job)
    assert store.versions() == 3
    assert_matches_sql(store.read(output_table), expected_sql, odd_tables)


def make_invoice_line(product: str, customer_id: int | str, day: int) -> str:
    # Build a synthetic CSV invoice line.
    return f"1,{product},thing,1,2024-01-{day:02} 12:00:00,1.0,{customer_id},Here"


def run_daily_popularity(spark, job_dir, batches: list[list[tuple]]) -> TableStore:
    """Run the daily popularity job with one micro-batch per list of (arrival day, line text) rows."""
    schema = "arrived_at timestamp_ntz, line_text string"
    input_dir = f"{job_dir}/inbox"
    for batch in batches:
        rows = [(day and datetime(2024, 1, day, 12), text) for day, text in batch]
        create_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
    lines = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    run_available_now(counts.daily_popularity(lines, timedelta(hours=72), str(job_dir)))
    return open_result_store(spark, str(job_dir))


def test_daily_popularity_avoids_staging_reads_and_count_actions(
    spark, tmp_path, monkeypatch
):
    staging_reads = []
    count_calls = []
    df_class = type(spark.range(0))
    original_plus = TableStore.plus
    original_count = df_class.count

    def plus_spy(store, spec, increments):
        staging_reads.append(
            [path for path in increments.inputFiles() if "/staging-" in path]
        )
        return original_plus(store, spec, increments)

    monkeypatch.setattr(TableStore, "plus", plus_spy)
    monkeypatch.setattr(
        df_class, "count", lambda df: count_calls.append(df) or original_count(df)
    )
    batches = [
        [(10, make_invoice_line("A", customer_id, 10)) for customer_id in range(n)]
        for n in (40, 60)
    ]
    store = run_daily_popularity(spark, tmp_path, batches)
    assert_rows_equal(
        store.read(counts.DAILY_POPULARITY), [(date(2024, 1, 10), "A", 60, 0)]
    )
    assert staging_reads == [[], []]
    assert not count_calls
    assert len(store.read(counts.DAILY_PAIRS).inputFiles()) == len(batches)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_daily_popularity_handles_edge_case_batches(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("ambit.operators.skew.BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("ambit.sources.store.SNAPSHOT_INTERVAL", 4)
    on_time = make_invoice_line("A", 1, 10)
    late = make_invoice_line("A", 1, 2)
    batches = [
        [
            (10, on_time),
            (10, on_time),
            (10, make_invoice_line("", 1, 10)),
            (None, make_invoice_line("A", 9, 10)),
        ],
        [(11, late), (11, late)],
        [
            (11, None),
            (11, ""),
            (11, make_invoice_line("A", "", 10)),
            (11, make_invoice_line("A", 3, 32)),
        ],
        [(12, make_invoice_line("A", "+01", 10))],
        [],
        [
            (13, on_time),
            (13, make_invoice_line("A", 2, 10)),
            (14, make_invoice_line("A", 4, 10)),
            (14, make_invoice_line("A", 1, 14)),
        ],
    ]
    store = run_daily_popularity(spark, tmp_path, batches)
    expected = [(2, "A", 0, 2), (10, "", 1, 0), (10, "A", 2, 1), (14, "A", 1, 0)]
    expected = [(date(2024, 1, day), *values) for day, *values in expected]
    assert store.versions() == len(batches)
    assert_rows_equal(store.read(counts.DAILY_POPULARITY), expected)
    late_df = store.read(counts.LATE_LINES).select("line_text")
    assert_rows_equal(late_df, [(late,), (late,), (make_invoice_line("A", 4, 10),)])


def test_deduplication_state_persists_across_restarts(spark, odd_tables, tmp_path):
    invoices = table(spark, odd_tables, "invoice_rows")
    input_dir = f"{tmp_path}/inbox"
    for batch_df in (invoices.filter("quantity = 2"), invoices):
        batch_df.write.mode("append").parquet(input_dir)
        stream = spark.readStream.schema(invoices.schema).parquet(input_dir)
        run_available_now(counts.stream_first_purchases(stream, str(tmp_path)))
        emitted = read_events(spark, str(tmp_path), counts.FIRST_PURCHASE_SCHEMA)
        assert_rows_equal(emitted, collect_tuples(distinct_pairs(purchases(batch_df))))
    state_suffixes = {path.suffix for path in tmp_path.glob("checkpoint/state/0/*/*")}
    assert (
        ".changelog" in state_suffixes and ".delta" not in state_suffixes
    ), "state is not in RocksDB"


def test_replay_preserves_arrival_order(spark, sample_tables, tmp_path):
    lines = table(spark, sample_tables, "invoice_feed")
    batches = []
    stream = replay_as_stream(
        spark, table_path(sample_tables, "invoice_feed"), 3, "arrived_at"
    )
    job = stream.writeStream.option("checkpointLocation", str(tmp_path))
    run_available_now(
        job.foreachBatch(
            lambda df, _: batches.append(collect_tuples(df.select("arrived_at")))
        )
    )
    assert len(batches) == 3 and sum(map(len, batches)) == lines.count()
    assert max(batches[0]) <= min(batches[1]) <= max(batches[1]) <= min(batches[2])


def test_replay_handles_multi_file_table(spark, tmp_path):
    spark.range(60, numPartitions=6).write.parquet(f"{tmp_path}/table")
    job = replay_as_stream(spark, f"{tmp_path}/table", 3).writeStream
    batches = []
    job = job.option("checkpointLocation", f"{tmp_path}/checkpoint")
    run_available_now(
        job.foreachBatch(lambda df, _: batches.append([row.id for row in df.collect()]))
    )
    assert len(batches) == 3 and sorted(sum(batches, [])) == list(range(60))


def test_kcenter_summary_stays_small_and_accurate_under_drift(spark, tmp_path):
    rng = np.random.default_rng(11)
    input_dir = f"{tmp_path}/inbox"
    x = np.c_[np.geomspace(1, 1_000, 1_200), rng.normal(0, 5, 1_200)]
    x[-2:] = [[-9e4, 0], [0, 9e4]]
    job = StreamingKCenter(Problem(k=1, z=2, alpha=0.8), 2, "group_id", "bigint")
    points = as_single_group(create_points_df(spark, x))
    for batch_id in range(6):
        points.filter(f"point_id DIV 200 = {batch_id}").coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
    stream = (
        spark.readStream.schema(points.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    with stop_at_commit(2, published=True):
        run_available_now(job.writer(stream, str(tmp_path)))
    run_available_now(job.writer(stream, str(tmp_path)))

    store = open_result_store(spark, str(tmp_path))
    optimal_radius = brute.optimum(x, 1, 2)
    entries, (solution,) = (
        store.read(job.summaries).collect(),
        store.read(job.solutions).collect(),
    )
    assert solution.n_points == sum(entry.weight for entry in entries) == len(x)
    assert len(entries) < 100
    spreads = [entry.spread for entry in entries]
    distances = brute.distance_matrix(x, [entry.v for entry in entries])
    assert (distances <= np.add(spreads, 1e-9)).any(axis=1).all()
    assert max(spreads) <= 0.8 * optimal_radius
    assert brute.compute_objective(x, solution.centers, 2) <= 8 * optimal_radius
    assert solution.centers != store.read(job.solutions, versions=1).first().centers
