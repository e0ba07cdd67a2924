"""Joins and aggregations that keep partitions balanced when keys are skewed."""

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.runtime import materialize, materialize_with_count

BROADCAST_ROWS = 200_000
HOT_KEYS = 10_000
# Fraction of rows sampled to detect hot keys. An undetected hot key still joins correctly.
HOT_KEY_SAMPLE = 0.02


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` is small enough, otherwise a sort-merge join."""
    return df.hint("broadcast" if n_rows <= BROADCAST_ROWS else "merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Iterable[str],
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key.

    A small lookup table is broadcast in full. For a large one, only the ``HOT_KEYS`` most
    frequent keys are broadcast, so their rows avoid the shuffle and only rare keys are shuffled.
    """
    on, lookup_df = list(on), materialize(lookup_df)
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), on, how)
    key_counts = df.select(*on).sample(HOT_KEY_SAMPLE, seed=0).groupBy(*on).count()
    hot_keys = key_counts.orderBy(F.desc("count")).limit(HOT_KEYS)
    hot_lookup_df = F.broadcast(
        materialize(lookup_df.join(F.broadcast(hot_keys), on, "left_semi"))
    )
    cold_joined_df = df.join(hot_lookup_df, on, "left_anti").join(
        lookup_df.hint("merge"), on, how
    )
    return df.join(hot_lookup_df, on).unionByName(cold_joined_df)


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one task."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return lookup_join(df, df.groupBy(*by).agg(*agg_exprs), by)


def exclude_existing(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Anti-join against ``existing_df``, which must be distinct. A small ``df`` avoids a shuffle."""
    # Unlike isEmpty, take stops at the first non-empty partition.
    if not existing_df.take(1):
        return df
    df, n_rows = materialize_with_count(df)
    if n_rows <= BROADCAST_ROWS:
        existing_df = existing_df.join(F.broadcast(df), df.columns, "left_semi")
    return df.join(broadcast_if_small(existing_df, n_rows), df.columns, "left_anti")


def count_in_two_stages(
    df: DataFrame, key: str, bucket: Column, output_col: str
) -> DataFrame:
    """Count rows per ``key`` and ``bucket``, then sum the partial counts per ``key``."""
    partial_counts = df.withColumn("_bucket", bucket).groupBy(key, "_bucket").count()
    return partial_counts.groupBy(key).agg(F.sum("count").alias(output_col))
