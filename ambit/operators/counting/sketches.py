"""Approximate popularity and word counts from mergeable sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.functions.calendar import period_start
from ambit.functions.text import utf16_length
from ambit.operators.counting.words import words

# HyperLogLog sketches have 2 ** 13 buckets: at most 4 kB and a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13
# A frequent-items sketch with this many counters has an error below 0.006% of all occurrences.
MAX_TRACKED_WORDS = 49_152
# Number of tasks that merge frequent-items sketches in parallel.
MERGE_BUCKETS = 64


def _hll_sketch(column: str | Column) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def estimate_popularity(purchases_df: DataFrame) -> DataFrame:
    """Return the exact ``n_purchases`` and a ``popularity_estimate`` for each product."""
    estimate = F.least(F.hll_sketch_estimate(_hll_sketch("customer_id")), F.count("*"))
    return purchases_df.groupBy("product").agg(
        F.count("*").alias("n_purchases"), estimate.alias("popularity_estimate")
    )


def build_monthly_customer_sketches(purchases_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of ``customers`` per product and ``month_start``."""
    return (
        purchases_df.filter(F.isnotnull("ts"))
        .groupBy("product", period_start("ts", "month").alias("month_start"))
        .agg(_hll_sketch("customer_id").alias("customers"))
    )


def estimate_quarterly_popularity(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate the distinct customers per product and quarter."""
    quarter = period_start("month_start", "quarter").alias("quarter_start")
    return sketches.groupBy("product", quarter).agg(
        F.count_distinct("month_start").cast("int").alias("n_months"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
            "popularity_estimate"
        ),
    )


def estimate_vocabulary(lines: DataFrame) -> DataFrame:
    """Estimate the count and mean length of distinct words, in one row with the exact ``n_words``.

    Each word length has its own sketch, so rare but very long words are weighted correctly in the
    mean. Words are hashed first because the sketch ignores empty strings.
    """
    counts_by_length = (
        words(lines)
        .groupBy(utf16_length("word").alias("length"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_estimate(_hll_sketch(F.xxhash64("word"))).alias("d"),
        )
    )
    return counts_by_length.selectExpr(
        "coalesce(sum(n), 0) AS n_words",
        "coalesce(sum(d), 0) AS distinct_estimate",
        "sum(length * d) / sum(d) AS mean_length_estimate",
    )


def find_heavy_hitters(lines: DataFrame, min_share: float) -> DataFrame:
    """Return words whose ``count_estimate`` is at least ``min_share`` of the exact ``n_words``."""
    partial_sketch = F.expr(
        f"approx_top_k_accumulate(word, {MAX_TRACKED_WORDS}) AS sketch"
    )
    merged_sketch = F.expr(
        f"approx_top_k_combine(sketch, {MAX_TRACKED_WORDS}) AS sketch"
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    return (
        words(lines, (F.spark_partition_id() % MERGE_BUCKETS).alias("lane"))
        .groupBy("lane")
        .agg(partial_sketch, F.count("*").alias("n"))
        # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
        .groupBy(F.lit(True))
        .agg(merged_sketch, F.sum("n").alias("n_words"))
        .selectExpr(f"inline({top_k_expr}) AS (word, count_estimate)", "n_words")
        .filter(F.col("count_estimate") >= F.col("n_words") * min_share)
    )
