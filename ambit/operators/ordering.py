"""Ranks and running totals that avoid sorting a large table or group in a single task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambit.functions.hashing import in_sample
from ambit.runtime import materialize

SLICE_ROWS = 100_000
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16


def get_top_n(
    df: DataFrame, order_by: Sequence[str | Column], n: int, rank_col: str = "top_rank"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task keeps only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, row_number)


def get_top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str = "top_rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Each task keeps at most ``n`` rows per group before the final shuffle. Spark does this
    automatically up to ``windowGroupLimitThreshold``; a larger ``n`` needs an explicit step.
    """

    def rank_and_limit(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_task", F.spark_partition_id()), [*by, "_task"]
        ).drop("_task")
    return rank_and_limit(df, by)


def with_running_totals(
    df: DataFrame,
    order_col: str,
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add a running sum for each of ``totals``, ordered by ``order_col``.

    ``order_col`` must be unique within a group. Rows are range-partitioned into slices of similar
    size. Each slice computes a local running sum, offset by the totals of the preceding slices, so
    even a single large group is distributed across many tasks.
    """
    df = materialize(df.withColumns(dict(totals)))
    direction = F.desc if descending else F.asc
    bounds = _compute_slice_bounds(df, order_col, by)
    keys = [*by, "_slice"] if bounds else list(by)
    local_window = Window.partitionBy(*keys).orderBy(direction(order_col))
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if not bounds:
        return df.withColumns({name: F.sum(name).over(local_window) for name in totals})

    sliced_df = df.withColumn("_slice", _slice_index(order_col, bounds))
    offset_window = Window.partitionBy(*by).orderBy(direction("_slice"))
    slice_offsets = (
        sliced_df.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(
            *keys,
            *(
                (F.sum(name).over(offset_window) - F.col(name)).alias(f"_{name}")
                for name in totals
            ),
        )
    )
    return (
        sliced_df.join(slice_offsets, keys)
        .withColumns(
            {
                name: F.sum(name).over(local_window) + F.col(f"_{name}")
                for name in totals
            }
        )
        .select(*df.columns)
    )


def with_row_number(
    df: DataFrame, order_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1 by ``order_col``, which must be unique within a group."""
    return with_running_totals(df, order_col, {output_col: F.lit(1)}, by)


def _compute_slice_bounds(df: DataFrame, order_col: str, by: Sequence[str]) -> list:
    """Return sorted range boundaries for balanced slices; empty if every group is small."""
    n_rows, max_size = (
        df.groupBy(*by).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not max_size or max_size <= SLICE_ROWS:
        return []
    n_slices = min(math.ceil(n_rows / SLICE_ROWS), MAX_SLICES)
    sample = df.select(order_col).filter(
        in_sample(n_slices * SAMPLES_PER_SLICE / n_rows, order_col)
    )
    values = sample.distinct().toArrow().column(order_col).to_pylist()
    return sorted(values)[SAMPLES_PER_SLICE // 2 :: SAMPLES_PER_SLICE]


def _slice_index(order_col: str, bounds: list) -> Column:
    """Count the boundaries at or below the row's ``order_col`` value using binary search."""
    bounds_array = F.lit(bounds)
    strides = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        should_advance = F.get(bounds_array, index + stride - 1) <= F.col(order_col)
        return F.when(should_advance, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
