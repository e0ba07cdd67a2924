"""Apply kernels to groups of rows and detect groups that are too large for a single task."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.kernels.blocks import (
    Batches,
    Block,
    column_to_numpy,
    group_indices_by_value,
    to_block,
)
from ambit.operators.skew import lookup_join
from ambit.runtime import ddl_to_arrow_schema, compute_num_tasks

# Takes the rows of one group and yields output batches, each as a dict of columns.
GroupKernel = Callable[[pa.Table], Iterable[dict]]


def build_keyed_schema(df: DataFrame, by: Sequence[str], schema: str) -> str:
    """Prepend the ``by`` columns of ``df`` to the DDL string ``schema``."""
    dtypes = dict(df.dtypes)
    return ", ".join([*(f"{name} {dtypes[name]}" for name in by), schema])


def build_keyed_batch(
    group: pa.Table, by: Sequence[str], columns: dict, arrow_schema: pa.Schema
):
    """Build a record batch from ``columns``, adding the key of ``group`` to every row."""
    key_indices = np.zeros(len(next(iter(columns.values()))), dtype=np.intp)
    keys = {name: group.column(name).take(key_indices).combine_chunks() for name in by}
    return pa.RecordBatch.from_pydict(keys | columns, arrow_schema)


def map_groups(
    df: DataFrame, by: Sequence[str], kernel: GroupKernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to each group, keeping the keys. The caller must bound the group size."""
    schema = build_keyed_schema(df, by, schema)
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        for columns in kernel(group):
            yield build_keyed_batch(group, by, columns, arrow_schema)

    return df.groupBy(*by).applyInArrow(apply_kernel, schema)


def map_blocks(
    points: DataFrame, kernel: Callable[[int, Block], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each ``group_id`` and its points within each batch, without a shuffle."""
    schema = build_keyed_schema(points, ["group_id"], schema)
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply_kernel(batches: Batches) -> Batches:
        for batch in batches:
            for group_id, indices in group_indices_by_value(
                column_to_numpy(batch, "group_id")
            ).items():
                group = pa.Table.from_batches([batch.take(indices)])
                for columns in kernel(group_id, to_block(group)):
                    yield build_keyed_batch(group, ["group_id"], columns, arrow_schema)

    return select_point_columns(points, ["group_id"]).mapInArrow(apply_kernel, schema)


def split_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    limit: int,
    rows_per_task: int,
    row_cost: int | Column = 1,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into small groups (size up to ``limit``) and oversized groups.

    Each row adds ``row_cost`` to its group's size. Small groups are partitioned for ``map_groups``.
    Oversized groups carry their size in ``group_rows``; that result is None if there are none.
    """
    sizes = df.groupBy(*by).agg(F.sum(F.lit(row_cost)).alias("group_rows"))
    n_rows, max_size = sizes.agg(F.sum("group_rows"), F.max("group_rows")).first()
    n_tasks = compute_num_tasks(df.sparkSession, n_rows or 0, rows_per_task)
    if not max_size or max_size <= limit:
        return df.repartition(n_tasks, *by), None
    joined_df = lookup_join(df, sizes.filter(F.col("group_rows") > limit), by)
    small_df = joined_df.filter(F.isnull("group_rows")).drop("group_rows")
    return small_df.repartition(n_tasks, *by), joined_df.filter(
        F.isnotnull("group_rows")
    )


def select_point_columns(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the group key, ``point_id``, ``v`` and, if present, ``weight``."""
    return points.select(*by, "point_id", "v", *({"weight"} & set(points.columns)))


def get_size_and_dimension(points: DataFrame) -> tuple[int, int]:
    """Return the point count and vector dimension, or zeros for empty input."""
    n_points, dimension = points.agg(F.count("*"), F.max(F.size("v"))).first()
    return n_points, dimension or 0


def deduplicate_points(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate each group on ``v``, keeping the lowest ``point_id`` and summing ``weight``."""
    weight = F.sum("weight") if "weight" in points.columns else F.count("*")
    return points.groupBy(*by, "v").agg(
        F.min("point_id").alias("point_id"), weight.alias("weight")
    )


def as_single_group(df: DataFrame) -> DataFrame:
    """Add a constant ``group_id`` so that grouped operators treat all rows as one group."""
    return df.withColumn("group_id", F.lit(0).cast("bigint"))
