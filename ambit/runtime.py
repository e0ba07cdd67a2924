"""Spark session utilities for shared scratch storage, task counts and size checks."""

import logging
import math
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = 1_000_000
MAX_TASKS = 100_000
OUTPUT_DIR_CONFIG_KEY = "spark.ambit.output.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ambit-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/ambit/{prefix}-{uuid.uuid4().hex}"


def new_output_dir(spark: SparkSession, job_name: str) -> str:
    """Log and return a unique, timestamped directory path for a job's persistent output.

    The path is under ``spark.ambit.output.dir`` if set. Otherwise it is next to the scratch
    directory, never inside it.
    """
    root = (
        spark.conf.get(OUTPUT_DIR_CONFIG_KEY, None)
        or f"{get_checkpoint_dir(spark)}/ambit-results"
    )
    run_id = f"{time.strftime('%Y%m%d-%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    output_dir = f"{root.rstrip('/')}/{job_name}/{run_id}"
    logging.getLogger("ambit").info("%s writes its results to %s", job_name, output_dir)
    return output_dir


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. The result survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its row count, computed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, F.count("*").alias("n_rows")))
    return checkpointed_df, observation.get["n_rows"]


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet to allow column pruning and predicate pushdown."""
    return write_table(df, new_scratch_path(df.sparkSession, "step"))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= max_rows else None


def compute_num_tasks(
    spark: SparkSession, n_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count that uses every core and targets ``rows_per_task`` rows per task.

    Adaptive query execution sizes partitions by bytes, leaving CPU-bound stages with too few tasks.
    """
    target_tasks = min(math.ceil(n_rows / rows_per_task), MAX_TASKS)
    return max(spark.sparkContext.defaultParallelism, target_tasks)


def with_min_partitions(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition ``df`` if it has fewer than ``min_partitions`` (default: one per core)."""
    if min_partitions is None:
        min_partitions = df.sparkSession.sparkContext.defaultParallelism
    if min_partitions < 1:
        raise ValueError("the number of partitions must be at least 1")
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string such as ``"word string, n bigint"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_local_df(spark: SparkSession, records: list[dict], ddl: str) -> DataFrame:
    """Create a DataFrame from a small list of records, such as a job report."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, ddl_to_arrow_schema(ddl)), ddl
    )


class Stopwatch:
    """Timer that records the elapsed milliseconds of each named phase for the job summary."""

    def __init__(self) -> None:
        self.figures: dict[str, int] = {}

    @contextmanager
    def phase(self, name: str) -> Iterator[None]:
        start = time.perf_counter()
        yield
        self.figures[f"Time of {name} (ms)"] = int(1000 * (time.perf_counter() - start))
