import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ambit.runtime import materialize
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with daylight saving time to expose unintended time zone dependencies.
        .config("spark.sql.session.timeZone", "Europe/Rome")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Write a dataset in which every table except ``depot_plans`` is empty."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), n_rows=0, keep=["depot_plans"]
    )


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def answers(request, spark) -> dict:
    """Run the module's selected queries concurrently, as a single query leaves most cores idle."""
    cases = {
        (
            item.callspec.params["query"],
            request.getfixturevalue(item.callspec.params["data_dir"]),
        )
        for item in request.session.items
        if item.module is request.module and "answer" in item.fixturenames
    }

    def run_query(query, data_dir: str) -> DataFrame:
        return materialize(query(spark, data_dir))

    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.fixture
def answer(answers, query, data_dir) -> DataFrame:
    """Return the result of running the test's ``query`` on its ``data_dir``."""
    return answers[query, data_dir].result()


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    limits = {
        "skew.BROADCAST_ROWS": 3,
        "skew.HOT_KEYS": 2,
        "skew.HOT_KEY_SAMPLE": 0.5,
        "ordering.SLICE_ROWS": 10,
        "counting.baskets.BASKET_PART": 4,
        "counting.baskets.TILE_WORDS": 30,
        "counting.baskets.COMPARED_AT_ONCE": 7,
        "spatial.join.MIN_REGION_ROWS": 10,
        "spatial.routing.TILE_ROWS": 15,
        "spatial.balls.BROADCAST_NUMBERS": 140,
        "spatial.balls.MANY_SUSPECTS": 2,
        "spatial.boxes.TILE_ROWS": 60,
        "spatial.pairs.TABLE_BLOCK": 7,
        "clustering.traversal.TASK_POINTS": 100,
        "clustering.point_sets.TASK_SET_POINTS": 100,
        "clustering.point_sets.MATRIX_POINTS": 10,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"ambit.operators.{name}", value)
