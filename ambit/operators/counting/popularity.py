"""Product popularity: the number of distinct customers who bought a product.

Every count first deduplicates the rows to product-customer pairs. That shuffle is keyed by the
pair, so even a skewed product or customer with a third of all rows is spread across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambit.functions.calendar import period_start
from ambit.functions.hashing import salt
from ambit.functions.text import split_words
from ambit.operators.ordering import with_running_totals, get_top_n_per_group, get_top_n
from ambit.operators.skew import broadcast_if_small, count_in_two_stages, lookup_join
from ambit.runtime import materialize, compute_num_tasks

ALL_COUNTRIES = "all"
DISTINCT_ROWS_PER_TASK = 1_000_000


def is_purchase() -> Column:
    """Return a predicate for rows with a positive quantity and a non-null product and customer."""
    return F.expr("quantity > 0 AND product IS NOT NULL AND customer_id IS NOT NULL")


def purchases(invoices: DataFrame) -> DataFrame:
    """Filter to the rows that count towards popularity. Returns do not offset purchases."""
    return invoices.filter(is_purchase())


def filter_by_country(df: DataFrame, country: str) -> DataFrame:
    """Return the rows that match ``country`` exactly, or every row for ``"all"``."""
    return df if country == ALL_COUNTRIES else df.filter(F.col("country") == country)


def distinct_pairs(purchases_df: DataFrame) -> DataFrame:
    return purchases_df.select("product", "customer_id").distinct()


def popularity(purchases_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``popularity`` per product, grouped by the ``by`` columns."""
    return purchases_df.groupBy(*by, "product").agg(
        F.count_distinct("customer_id").alias("popularity")
    )


def popularity_by_partition(purchases_df: DataFrame) -> DataFrame:
    """Compute the same result as ``popularity`` from one partial count per product and partition."""
    partition_id = F.spark_partition_id()
    return count_in_two_stages(
        distinct_pairs(purchases_df), "product", partition_id, "popularity"
    )


def popularity_salted(purchases_df: DataFrame, buckets: int) -> DataFrame:
    """Compute the same result as ``popularity`` from up to ``buckets`` partial counts per product."""
    bucket = salt(buckets, "customer_id")
    return count_in_two_stages(
        distinct_pairs(purchases_df), "product", bucket, "popularity"
    )


def get_top_products(counts: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``n`` most popular products, overall or per group (ties: lowest product)."""
    order = [F.desc("popularity"), "product"]
    top_products = (
        get_top_n_per_group(counts, by, order, n) if by else get_top_n(counts, order, n)
    )
    return top_products.select(*by, "top_rank", "product", "popularity")


def compute_summary_counts(invoices: DataFrame) -> DataFrame:
    """Count rows, purchases, pairs, products and customers per non-null country and overall.

    Metrics are aggregated separately, so only one row per country and metric is combined. There
    are nearly as many pairs as rows, so they are repartitioned before deduplication. Each task
    then handles about ``DISTINCT_ROWS_PER_TASK`` rows, regardless of table size.
    """
    spark = invoices.sparkSession
    n_tasks = compute_num_tasks(spark, invoices.count(), DISTINCT_ROWS_PER_TASK)
    purchases_df = purchases(invoices).select("country", "product", "customer_id")
    group_cols = ["is_total", "country"]
    metric_inputs = {
        "n_pairs": purchases_df.repartition(n_tasks, "product", "customer_id"),
        "n_products": purchases_df.drop("customer_id").distinct(),
        "n_customers": purchases_df.drop("product").distinct(),
    }
    row_counts = F.count("*").alias("n_rows"), F.count_if(is_purchase()).alias(
        "n_purchases"
    )
    metric_dfs = [
        _expand_country_scopes(invoices).groupBy(*group_cols).agg(*row_counts)
    ]
    for name, input_df in metric_inputs.items():
        metric_dfs.append(
            _expand_country_scopes(input_df)
            .distinct()
            .groupBy(*group_cols)
            .agg(F.count("*").alias(name))
        )
    # Start with a placeholder row so that an empty table still produces a grand total.
    combined_df = (
        spark.range(1).select(F.lit(True), F.lit(ALL_COUNTRIES)).toDF(*group_cols)
    )
    for metric_df in metric_dfs:
        combined_df = combined_df.unionByName(metric_df, allowMissingColumns=True)
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("n_rows", "n_purchases", *metric_inputs)
    )
    return combined_df.groupBy(*group_cols).agg(*totals)


def _expand_country_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once for the grand total, and again for its country if that is not null."""
    return (
        df.withColumn("is_total", F.explode(F.lit([True, False])))
        .filter("is_total OR country IS NOT NULL")
        .withColumn(
            "country",
            F.when(F.col("is_total"), ALL_COUNTRIES).otherwise(F.col("country")),
        )
    )


def _with_period(purchases_df: DataFrame, period: str) -> DataFrame:
    start = period_start("ts", period).alias(f"{period}_start")
    return purchases_df.filter(F.isnotnull("ts")).select(
        "product", "customer_id", start
    )


def get_monthly_top_products(purchases_df: DataFrame, n: int) -> DataFrame:
    """Return each month's top ``n`` products with their previous month's rank and popularity.

    To avoid ranking whole months, a top product's previous rank is computed by counting the
    products that sorted at or ahead of it.
    """
    monthly_counts = materialize(
        popularity(_with_period(purchases_df, "month"), ["month_start"])
    )
    top_products = materialize(get_top_products(monthly_counts, n, ["month_start"]))
    n_top_products = top_products.count()
    join_keys = ["month_start", "product"]
    previous_counts = monthly_counts.withColumn(
        "month_start", F.add_months("month_start", 1)
    )
    previous_top_counts = previous_counts.join(
        broadcast_if_small(top_products, n_top_products), join_keys, "left_semi"
    )
    comparison_df = previous_counts.selectExpr(
        "month_start", "product AS rival", "popularity AS rival_popularity"
    )
    previous_ranks = (
        comparison_df.join(
            broadcast_if_small(previous_top_counts, n_top_products), "month_start"
        )
        .filter(
            "if(rival_popularity = popularity, rival <= product, rival_popularity > popularity)"
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").cast("int").alias("previous_rank"),
            F.max("popularity").alias("previous_popularity"),
        )
    )
    return top_products.join(previous_ranks, join_keys, "left").select(
        *top_products.columns, "previous_rank", "previous_popularity"
    )


def compute_rolling_popularity(purchases_df: DataFrame, weeks: int) -> DataFrame:
    """Compute popularity over sliding windows of ``weeks`` weeks, starting every Monday.

    A customer is counted once per window, in the first week in which they bought the product.
    """
    pair_window = Window.partitionBy("product", "customer_id").orderBy("week_start")
    window_starts = F.array(
        *(F.date_sub("week_start", 7 * offset) for offset in range(weeks))
    )
    return (
        _with_period(purchases_df, "week")
        .distinct()
        .withColumn("week_before", F.lag("week_start").over(pair_window))
        .withColumn("window_start", F.explode(window_starts))
        .filter("week_before IS NULL OR week_before < window_start")
        .groupBy("window_start", "product")
        .agg(F.count("*").alias("popularity"))
    )


def compute_reach_growth(purchases_df: DataFrame) -> DataFrame:
    """Compute new customers, returning customers and cumulative popularity per product and month."""
    cumulative_window = Window.partitionBy("product").orderBy("month_start")
    return (
        _with_period(purchases_df, "month")
        .groupBy("product", "customer_id")
        .agg(F.sort_array(F.collect_set("month_start")).alias("months"))
        .select(
            "product", F.posexplode("months").alias("earlier_months", "month_start")
        )
        .groupBy("product", "month_start")
        .agg(
            F.count_if(F.col("earlier_months") == 0).alias("new_customers"),
            F.count_if(F.col("earlier_months") > 0).alias("returning_customers"),
        )
        .withColumn(
            "popularity_to_date", F.sum("new_customers").over(cumulative_window)
        )
    )


def compute_net_popularity(invoices: DataFrame) -> DataFrame:
    """Compute popularity and ``net_popularity`` (customers who bought more than they returned)."""
    return (
        invoices.dropna(subset=["product", "customer_id", "quantity"])
        .groupBy("product", "customer_id")
        .agg(F.max("quantity").alias("largest"), F.sum("quantity").alias("kept"))
        .filter("largest > 0")
        .groupBy("product")
        .agg(
            F.count("*").alias("popularity"),
            F.expr("count_if(kept > 0) AS net_popularity"),
        )
    )


def compute_popularity_distribution(counts: DataFrame) -> DataFrame:
    """Build a histogram of products by popularity.

    Each row also has the number of products at least that popular and their share of all pairs.
    """
    histogram = counts.groupBy("popularity").agg(F.count("*").alias("n_products"))
    cumulative_cols = {
        "n_products_at_least": F.col("n_products"),
        "pairs_at_least": F.expr("n_products * popularity"),
    }
    totals = with_running_totals(
        histogram, "popularity", cumulative_cols, descending=True
    )
    share = F.col("pairs_at_least") / totals.agg(F.max("pairs_at_least")).scalar()
    return totals.withColumn("pair_share_at_least", share).drop("pairs_at_least")


def build_customer_profiles(purchases_df: DataFrame) -> DataFrame:
    """Compute each customer's distinct products, their mean popularity and the sole-buyer count."""
    pairs = materialize(distinct_pairs(purchases_df))
    counts = pairs.groupBy("product").agg(F.count("*").alias("popularity"))
    return (
        lookup_join(pairs, counts, ["product"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_products"),
            F.avg("popularity").alias("mean_popularity"),
            F.count_if(F.col("popularity") == 1).alias("n_sole_buyer"),
        )
    )


def compute_word_popularity(purchases_df: DataFrame) -> DataFrame:
    """Count the distinct customers and products for each word in the product descriptions."""
    described_df = purchases_df.filter(F.isnotnull("description"))

    def count_distinct_per_word(
        df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        words = df.select(
            F.explode(split_words("description")).alias("word"), input_col
        )
        return words.groupBy("word").agg(F.count_distinct(input_col).alias(output_col))

    catalogue = described_df.select("description", "product").distinct()
    customer_counts = count_distinct_per_word(described_df, "customer_id", "popularity")
    return customer_counts.join(
        count_distinct_per_word(catalogue, "product", "n_products"), "word"
    )
