"""Distributed prefix sums over a whole table, avoiding a single-partition window over its rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def exclusive_prefix_sum(value: str | Column, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of the window; 0 for the first row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value).over(running_window) - value


def compute_partition_offsets(
    df: DataFrame, values: dict[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """For each ``part``, sum each value over the preceding partitions with the same ``by`` key."""
    totals = df.groupBy(*by, "part").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    window = Window.partitionBy(*by).orderBy("part")
    return totals.select(
        *by,
        "part",
        *(exclusive_prefix_sum(name, window).alias(name) for name in values)
    )


def with_prefix_sums(
    df: DataFrame,
    values: dict[str, Column],
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of each value within each ``by`` group.

    Rows are ordered by ``part`` and then by ``order_by``; neither ``part`` nor ``by`` may be null.
    The join to the partition ``offsets`` and the sum within each partition share one shuffle.
    """
    offsets = compute_partition_offsets(df, values, by) if offsets is None else offsets
    window = Window.partitionBy(*by, "part").orderBy(*order_by)
    return df.join(offsets.hint("shuffle_hash"), [*by, "part"]).withColumns(
        {
            name: F.col(name) + exclusive_prefix_sum(value, window)
            for name, value in values.items()
        }
    )
