"""Test helpers for building small DataFrames and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from ambit.runtime import ddl_to_arrow_schema
from ambit.sources import store


def parametrize_queries(*queries):
    """Run a test once for each ``query``."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


@contextmanager
def counted_jobs(spark: SparkSession):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(version: int, published: bool = False):
    """Simulate a crash just before a store commits ``version``, or just after if ``published``."""
    original_publish = store.publish_folder

    def failing_publish(
        spark: SparkSession, staging_path: str, final_path: str
    ) -> None:
        should_fail = final_path.endswith(f"version={version}")
        if published or not should_fail:
            original_publish(spark, staging_path, final_path)
        if should_fail:
            raise Stopped("stopped at a commit")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "publish_folder", failing_publish)
        with pytest.raises(
            (Stopped, StreamingQueryException), match="stopped at a commit"
        ):
            yield


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    arrow_schema = ddl_to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_points_df(spark: SparkSession, vectors) -> DataFrame:
    """Create a points DataFrame from the vectors, with sequential IDs starting at 0."""
    vectors = np.asarray(vectors, dtype=float).tolist()
    return create_df(spark, "point_id bigint, v array<double>", enumerate(vectors))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in collect_dicts(df)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.9g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _same(a, b) -> bool:
    # Floating-point sums and means can differ in the last digits depending on summation order.
    return (
        a == b
        or isinstance(a, float)
        and b is not None
        and math.isclose(a, b, rel_tol=1e-11)
    )


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = sorted(collect_tuples(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())
