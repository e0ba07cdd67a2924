"""A versioned Parquet store with atomic multi-table commits.

Each batch is written to a staging directory and then renamed to ``version=N``, so readers never see
a partial batch and an interrupted job needs no rollback. Files are never overwritten or deleted.
The store supports one writer at a time and requires a file system with atomic directory renames.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ambit.operators.skew import broadcast_if_small, lookup_join
from ambit.runtime import materialize_with_count
from ambit.sources.files import count_sequential_paths, publish_folder

# Commits between full snapshots of a keyed table, so a read opens at most this many versions.
# Also the fan-in for tiered compaction of append-only tables.
SNAPSHOT_INTERVAL = 16


class TableSpec(NamedTuple):
    """The schema and write mode of a table in a store.

    New rows are upserted by ``key``, or replace the whole table if ``replaced`` is set.
    Otherwise they are appended. A keyed row that fails the SQL predicate ``alive`` is a tombstone.
    Filters on the ``partitioned_by`` columns benefit from partition pruning.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    replaced: bool = False
    alive: str = "true"
    partitioned_by: tuple[str, ...] = ()


# Writes a table's rows to staging and returns a DataFrame over the staged files.
TableWriter = Callable[[TableSpec, DataFrame], DataFrame]


class TableStore:
    """A set of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> int:
        """Return the number of committed batches."""
        return count_sequential_paths(self.spark, f"{self.path}/version=")

    def read(self, table: TableSpec, versions: int | None = None) -> DataFrame:
        """Read the table's latest state, or its state after the first ``versions`` commits."""
        dirs = _get_snapshot_dirs(
            table, self.versions() if versions is None else versions
        )
        history = self._history(table, dirs)
        if table.key and len(dirs) > 1:
            return _get_latest_records(history, table)
        return history.drop("version").filter(table.alive)

    def lookup(
        self, table: TableSpec, keys: DataFrame, n_keys: int | None = None
    ) -> DataFrame:
        """Return the current rows of a keyed table that match ``keys``.

        Pass ``n_keys``, the row count of ``keys``, to avoid an extra scan.
        """
        history = self._history(table, _get_snapshot_dirs(table, self.versions()))
        n_keys = keys.count() if n_keys is None else n_keys
        keys = broadcast_if_small(keys.select(*table.key), n_keys)
        return _get_latest_records(
            history.join(keys, list(table.key), "left_semi"), table
        )

    def plus(
        self, table: TableSpec, deltas: DataFrame, **agg_funcs: Callable[[str], Column]
    ) -> DataFrame:
        """Return the affected rows of a keyed table with ``deltas`` added to their current values.

        Value columns are summed unless ``agg_funcs`` maps them to another aggregate function.
        """
        value_cols = [name for name in deltas.columns if name not in table.key]
        agg_exprs = [
            agg_funcs.get(name, F.sum)(name).alias(name) for name in value_cols
        ]
        deltas = deltas.groupBy(*table.key).agg(*agg_exprs)
        if not self.versions():
            return deltas
        deltas, n_keys = materialize_with_count(deltas)
        existing_df = self.lookup(table, deltas, n_keys)
        return existing_df.unionByName(deltas).groupBy(*table.key).agg(*agg_exprs)

    @contextmanager
    def batch(self) -> Iterator[TableWriter]:
        """Yield a writer and commit on success. The block must write every table exactly once."""
        version = self.versions()
        staging_dir = f"{self.path}/staging-{uuid.uuid4().hex}"

        def stage(table: TableSpec, df: DataFrame, name: str) -> DataFrame:
            table_dir = f"{staging_dir}/table={name}"
            df.write.partitionBy(*table.partitioned_by).parquet(table_dir)
            return (
                self.spark.read.schema(df.schema).parquet(table_dir).select(*df.columns)
            )

        def write(table: TableSpec, df: DataFrame) -> DataFrame:
            schema = StructType.fromDDL(table.schema)
            df = df.select(
                *(F.col(field.name).cast(field.dataType) for field in schema)
            )
            active_dirs = _get_snapshot_dirs(table, version + 1)
            superseded_dirs = [
                subdir
                for subdir in _get_snapshot_dirs(table, version)
                if subdir not in active_dirs
            ]
            if table.replaced or not superseded_dirs:
                return stage(table, df, table.name)
            history = self._history(table, superseded_dirs)
            if table.key:
                combined_df = history.union(df.withColumn("version", F.lit(version)))
                return stage(table, _get_latest_records(combined_df, table), table.name)
            df = stage(table, df, table.name)
            compacted_df = (
                history.drop("version")
                .union(df)
                .hint("rebalance", *table.partitioned_by)
            )
            stage(table, compacted_df, f"{table.name}-merged")
            return df

        yield write
        publish_folder(self.spark, staging_dir, f"{self.path}/version={version}")

    def _history(self, table: TableSpec, dirs: list[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{table.schema}, version int")
        if not dirs:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{subdir}" for subdir in dirs)).select(
            schema.names
        )


def _get_snapshot_dirs(table: TableSpec, n_commits: int) -> list[str]:
    """Return the directories that make up the table's state after ``n_commits`` commits."""
    last_version = max(n_commits - 1, 0)
    if table.replaced or table.key:
        base_version = (
            last_version
            if table.replaced
            else last_version - last_version % SNAPSHOT_INTERVAL
        )
        return [
            f"version={version}/table={table.name}"
            for version in range(base_version, n_commits)
        ]
    dirs = []
    while n_commits:
        n_batches = 1
        while n_commits % (n_batches * SNAPSHOT_INTERVAL) == 0:
            n_batches *= SNAPSHOT_INTERVAL
        dirs.append(
            f"version={n_commits - 1}/table={table.name}{'-merged' * (n_batches > 1)}"
        )
        n_commits -= n_batches
    return dirs


def _get_latest_records(history: DataFrame, table: TableSpec) -> DataFrame:
    version_rank = F.rank().over(
        Window.partitionBy(*table.key).orderBy(F.desc("version"))
    )
    latest_df = (
        history.withColumn("_age", version_rank)
        .filter("_age = 1")
        .drop("_age", "version")
    )
    return latest_df.filter(table.alive)


# Tracks the input files already ingested into a store.
PROCESSED_FILES = TableSpec("seen_files", "file_id string")


def filter_unprocessed_files(store: TableStore, df: DataFrame) -> DataFrame:
    """Return the rows whose ``file_id`` is not in the store's ``PROCESSED_FILES`` table."""
    if not store.versions():
        return df
    processed_files = store.read(PROCESSED_FILES).selectExpr(
        "file_id AS _file", "true AS _seen"
    )
    joined_df = lookup_join(
        df.withColumn("_file", F.col("file_id").cast("string")),
        processed_files,
        ["_file"],
    )
    return joined_df.filter(F.isnull("_seen")).select(*df.columns)
