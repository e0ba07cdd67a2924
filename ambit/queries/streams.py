"""Queries that replay a table through a streaming job in micro-batches and return its output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions.calendar import period_start
from ambit.operators.clustering.objective import score_groups
from ambit.operators.clustering.radius_search import Problem
from ambit.operators.groups import as_single_group
from ambit.queries.coverage import N_OUTLIERS, SERVICE_RADIUS
from ambit.queries.sql_views import FEED_PURCHASES_SQL, WORDS_SQL, assigned_sql
from ambit.queries.tables import (
    PICKUP_DIMENSION,
    SENSOR_DIMENSION,
    read_depots,
    read_pickups,
    sensor_points,
    table_path,
)
from ambit.runtime import new_output_dir
from ambit.sources.points import filter_valid_points
from ambit.sources.replay import replay_as_stream
from ambit.streaming import counts, coverage
from ambit.streaming.kcenter import StreamingKCenter
from ambit.streaming.sinks import run_available_now, read_events, open_result_store

N_BATCHES = 3


def _stream(
    spark: SparkSession, data_dir: str, table_name: str, order_by: str | None = None
) -> DataFrame:
    return replay_as_stream(
        spark, table_path(data_dir, table_name), N_BATCHES, order_by
    )


def _read_pickup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_points(_stream(spark, data_dir, "pickups"), PICKUP_DIMENSION)


def stream_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute popularity per country and product from streamed invoice lines."""
    output_dir = new_output_dir(spark, "stream-popularity")
    run_available_now(
        counts.stream_country_popularity(
            _stream(spark, data_dir, "invoice_feed"), output_dir
        )
    )
    return open_result_store(spark, output_dir).read(counts.COUNTRY_POPULARITY)


COUNTRY_POPULARITY_SQL = f"""
SELECT country, product, count(DISTINCT customer_id) AS popularity
FROM {FEED_PURCHASES_SQL} GROUP BY ALL"""


def stream_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events emitted for each customer's first purchase of a product."""
    output_dir = new_output_dir(spark, "stream-new-pairs")
    run_available_now(
        counts.stream_first_purchases(
            _stream(spark, data_dir, "invoice_rows"), output_dir
        )
    )
    return read_events(spark, output_dir, counts.FIRST_PURCHASE_SCHEMA)


def stream_daily_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity per sale date, counting lines over three days late separately."""
    output_dir = new_output_dir(spark, "stream-daily-popularity")
    lines = _stream(spark, data_dir, "invoice_feed", order_by="arrived_at")
    run_available_now(counts.daily_popularity(lines, timedelta(hours=72), output_dir))
    return open_result_store(spark, output_dir).read(counts.DAILY_POPULARITY)


DAILY_POPULARITY_SQL = f"""
SELECT ts::DATE AS sale_date, product, count(DISTINCT customer_id) FILTER (NOT late) AS popularity,
       count(*) FILTER (late) AS n_late_lines
FROM (SELECT *, arrived_at > ts + INTERVAL 72 HOURS AS late FROM {FEED_PURCHASES_SQL})
WHERE ts IS NOT NULL GROUP BY ALL"""


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count each word's occurrences and the lines containing it."""
    output_dir = new_output_dir(spark, "stream-word-counts")
    run_available_now(
        counts.word_counts(_stream(spark, data_dir, "text_lines"), output_dir)
    )
    return open_result_store(spark, output_dir).read(counts.WORD_COUNTS)


WORD_AND_LINE_COUNTS_SQL = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT line_id) AS n_lines
FROM {WORDS_SQL} GROUP BY ALL"""


def stream_center_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly load of each current depot, updating it as late pickups arrive."""
    output_dir = new_output_dir(spark, "stream-center-load")
    plan = read_depots(spark, data_dir, "current")
    run_available_now(
        coverage.hourly_load(
            _read_pickup_stream(spark, data_dir), plan, SERVICE_RADIUS, output_dir
        )
    )
    return open_result_store(spark, output_dir).read(coverage.HOURLY_LOAD)


HOURLY_LOAD_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, center_id, count(*) AS n_points,
       count(*) FILTER (distance > {SERVICE_RADIUS}) AS n_uncovered, max(distance) AS max_distance
FROM {assigned_sql("current")} WHERE ts IS NOT NULL GROUP BY ALL"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for pickups outside the service radius of every taxi stand."""
    output_dir = new_output_dir(spark, "stream-alerts")
    plan = read_depots(spark, data_dir, "stands")
    run_available_now(
        coverage.outlier_alerts(
            _read_pickup_stream(spark, data_dir), plan, SERVICE_RADIUS, output_dir
        )
    )
    return open_result_store(spark, output_dir).read(coverage.ALERTS)


OUTLIER_ALERTS_SQL = f"""
SELECT point_id, ts, center_id, distance
FROM {assigned_sql("stands")} WHERE distance > {SERVICE_RADIUS}"""


def stream_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each plan's exact objective in a single pass over the pickups."""
    output_dir = new_output_dir(spark, "stream-objective")
    plans = read_depots(spark, data_dir)
    run_available_now(
        coverage.stream_running_objectives(
            _read_pickup_stream(spark, data_dir), plans, N_OUTLIERS, output_dir
        )
    )
    return open_result_store(spark, output_dir).read(coverage.OBJECTIVES)


PLAN_OBJECTIVES_SQL = f"""
SELECT plan_name, count(*) AS n_points, list_min(max(distance, {N_OUTLIERS + 1})) AS objective,
       max(distance) AS max_distance
FROM {assigned_sql()} GROUP BY ALL"""


def _cluster_and_score(
    job: StreamingKCenter, stream: DataFrame, points: DataFrame
) -> DataFrame:
    """Run the job over the stream, then score its centers against the static ``points``."""
    spark = points.sparkSession
    output_dir = new_output_dir(spark, "stream-kcenter")
    run_available_now(job.writer(stream, output_dir))
    solutions = open_result_store(spark, output_dir).read(job.solutions)
    scored_df = score_groups(points, solutions, job.by, job.problem.z)
    return scored_df.select(job.by, "n_points", "center_ids", "objective")


def stream_kcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nine centers from a compact summary of the sensor stream (a 20-approximation)."""
    job = StreamingKCenter(
        Problem(k=9, z=200, alpha=3), SENSOR_DIMENSION, "group_id", "bigint"
    )
    stream = filter_valid_points(
        _stream(spark, data_dir, "sensor_points"), SENSOR_DIMENSION
    )
    points = sensor_points(spark, data_dir)
    return _cluster_and_score(
        job, as_single_group(stream), as_single_group(points)
    ).drop("group_id")


def stream_weekly_kcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten centers for each week of the pickup stream (an 8-approximation)."""

    def with_week_start(points: DataFrame) -> DataFrame:
        return points.filter(F.isnotnull("ts")).withColumn(
            "week_start", period_start("ts", "week")
        )

    job = StreamingKCenter(
        Problem(k=10, z=100, alpha=0.8), PICKUP_DIMENSION, "week_start", "date"
    )
    stream = _read_pickup_stream(spark, data_dir)
    points = read_pickups(spark, data_dir)
    return _cluster_and_score(job, with_week_start(stream), with_week_start(points))
