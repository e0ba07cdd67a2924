"""Queries for product popularity, defined as the number of distinct customers per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.operators.counting import baskets, popularity, sketches
from ambit.plans import popularity_report
from ambit.queries.sql_views import PURCHASES_SQL, FEED_PURCHASES_SQL, words_sql
from ambit.queries.tables import bought, table, table_path
from ambit.runtime import new_output_dir, write_table
from ambit.sources.warehouse import get_purchases_by_nation

HOME_COUNTRY = "Upper_Veldmark"
EXPORT_COUNTRY = "Orsenia"
TOP_N = 5


def _read_feed(
    spark: SparkSession, data_dir: str, country: str, output_dir: str
) -> popularity_report.InvoiceFeed:
    n_partitions = spark.sparkContext.defaultParallelism
    input_path = table_path(data_dir, "invoice_feed")
    return popularity_report.read_feed(
        spark, n_partitions, input_path, output_dir, country
    )


def popularity_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full product popularity report for the export country from raw invoice lines."""
    output_dir = new_output_dir(spark, "popularity-listing")
    feed = _read_feed(spark, data_dir, EXPORT_COUNTRY, output_dir)
    return popularity_report.write_report(
        feed, 0, EXPORT_COUNTRY, output_dir
    ).table.drop("strategy")


POPULARITY_LISTING_SQL = f"""
WITH counts AS (
    SELECT product, count(DISTINCT customer_id) AS popularity
    FROM {FEED_PURCHASES_SQL} WHERE country = '{EXPORT_COUNTRY}' GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY product) AS list_rank,
       'Product: ' || product || ' Popularity: ' || popularity || ';' AS report_text,
       (SELECT count(*) FROM invoice_feed) AS n_rows, (sum(popularity) OVER ())::BIGINT AS n_pairs
FROM counts"""


def popularity_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write top-five product reports, overall and for the home country, from raw invoice lines."""
    output_dir = new_output_dir(spark, "popularity-top")
    feed = _read_feed(spark, data_dir, popularity.ALL_COUNTRIES, output_dir)

    def write_country_report(country: str) -> DataFrame:
        report_df = popularity_report.write_report(
            feed, TOP_N, country, f"{output_dir}/{country}"
        ).table
        return report_df.select(F.lit(country).alias("country_filter"), "*").drop(
            "strategy"
        )

    return write_country_report(popularity.ALL_COUNTRIES).union(
        write_country_report(HOME_COUNTRY)
    )


POPULARITY_TOP_SQL = f"""
WITH counts AS (
    SELECT country_filter, product, count(DISTINCT customer_id) AS popularity
    FROM (SELECT *, unnest(['all', '{HOME_COUNTRY}']) AS country_filter FROM {FEED_PURCHASES_SQL})
    WHERE country_filter IN ('all', country) GROUP BY ALL)
SELECT country_filter,
       (row_number() OVER (run ORDER BY popularity DESC, product))::INTEGER AS top_rank,
       product, popularity,
       'Product ' || product || ' Popularity ' || popularity || ';' AS report_text,
       (SELECT count(*) FROM invoice_feed) AS n_rows, (sum(popularity) OVER run)::BIGINT AS n_pairs
FROM counts WINDOW run AS (PARTITION BY country_filter) QUALIFY top_rank <= {TOP_N}"""


def popularity_strategies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report for all countries, cross-checking per-partition and salted aggregation."""
    input_path = table_path(data_dir, "invoice_feed")
    output_dir = new_output_dir(spark, "popularity-strategies")
    strategies = popularity_report.CROSS_CHECK_STRATEGIES
    return popularity_report.run(
        spark, 4, 0, popularity.ALL_COUNTRIES, input_path, output_dir, strategies
    ).table


POPULARITY_BY_STRATEGY_SQL = f"""
WITH counts AS (
    SELECT product, count(DISTINCT customer_id) AS popularity FROM {FEED_PURCHASES_SQL} GROUP BY ALL)
SELECT unnest(['by_partition', 'salted']) AS strategy, *,
       row_number() OVER (ORDER BY product) AS list_rank,
       'Product: ' || product || ' Popularity: ' || popularity || ';' AS report_text,
       (SELECT count(*) FROM invoice_feed) AS n_rows, (sum(popularity) OVER ())::BIGINT AS n_pairs
FROM counts"""


def purchases_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an extract of the export country's invoice rows with a positive quantity."""
    invoices_df = table(spark, data_dir, "invoice_rows")
    output_dir = new_output_dir(spark, "purchases")
    return popularity_report.extract_purchases(invoices_df, EXPORT_COUNTRY, output_dir)


PURCHASES_IN_COUNTRY_SQL = f"""
SELECT * FROM invoice_rows WHERE quantity > 0 AND country = '{EXPORT_COUNTRY}'"""


def product_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (product, customer) pairs in the purchase history."""
    return popularity.distinct_pairs(bought(spark, data_dir))


PRODUCT_CUSTOMER_PAIRS_SQL = (
    f"SELECT DISTINCT product, customer_id FROM {PURCHASES_SQL}"
)


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per product over the full purchase history."""
    return popularity.popularity(bought(spark, data_dir))


def popularity_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product popularity by summing per-partition counts."""
    return popularity.popularity_by_partition(bought(spark, data_dir))


def popularity_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product popularity using salted aggregation over 16 customer hash buckets."""
    return popularity.popularity_salted(bought(spark, data_dir), buckets=16)


PRODUCT_POPULARITY_SQL = f"""
SELECT product, count(DISTINCT customer_id) AS popularity FROM {PURCHASES_SQL} GROUP BY ALL"""


def warehouse_top_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nation's five most popular parts from the normalised order tables."""
    table_names = ("lineitem", "orders", "customer", "nation")
    purchases_df = get_purchases_by_nation(
        *(table(spark, data_dir, name) for name in table_names)
    )
    popularity_df = popularity.popularity(purchases_df, ["nation_name"])
    top_parts_df = popularity.get_top_products(popularity_df, TOP_N, ["nation_name"])
    return top_parts_df.withColumnRenamed("product", "part_key")


WAREHOUSE_TOP_PARTS_SQL = f"""
SELECT nation_name,
       (row_number() OVER (PARTITION BY nation_name ORDER BY popularity DESC, part_key))::INTEGER
           AS top_rank, part_key, popularity
FROM (
    SELECT n_name AS nation_name, l_partkey AS part_key, count(DISTINCT c_custkey) AS popularity
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    WHERE l_quantity > 0 AND NOT isnan(l_quantity) AND l_partkey IS NOT NULL GROUP BY ALL)
QUALIFY top_rank <= {TOP_N}"""


def country_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular products in each country."""
    purchases_df = bought(spark, data_dir).filter(F.isnotnull("country"))
    return popularity.get_top_products(
        popularity.popularity(purchases_df, ["country"]), TOP_N, ["country"]
    )


COUNTRY_TOP_PRODUCTS_SQL = f"""
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product))::INTEGER
           AS top_rank, product, popularity
FROM (
    SELECT country, product, count(DISTINCT customer_id) AS popularity
    FROM {PURCHASES_SQL} WHERE country IS NOT NULL GROUP BY ALL)
QUALIFY top_rank <= {TOP_N}"""


def popularity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, purchases, and distinct pairs, products and customers, per country and overall."""
    return popularity.compute_summary_counts(table(spark, data_dir, "invoice_rows"))


POPULARITY_TOTALS_SQL = """
WITH marked AS (
    SELECT *, quantity > 0 AND product IS NOT NULL AND customer_id IS NOT NULL AS counts
    FROM invoice_rows)
SELECT grouping(country) = 1 AS is_total, coalesce(country, 'all') AS country, count(*) AS n_rows,
       count(*) FILTER (counts) AS n_purchases,
       count(DISTINCT (product, customer_id)) FILTER (counts) AS n_pairs,
       count(DISTINCT product) FILTER (counts) AS n_products,
       count(DISTINCT customer_id) FILTER (counts) AS n_customers
FROM marked GROUP BY ROLLUP (marked.country) HAVING is_total OR marked.country IS NOT NULL"""


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five products, with their rank and popularity in the previous month."""
    return popularity.get_monthly_top_products(bought(spark, data_dir), TOP_N)


MONTHLY_TOP_PRODUCTS_SQL = f"""
WITH ranked AS (
    SELECT month_start,
           (row_number() OVER (PARTITION BY month_start ORDER BY popularity DESC, product))::INTEGER
               AS top_rank, product, popularity
    FROM (
        SELECT date_trunc('month', ts)::DATE AS month_start, product,
               count(DISTINCT customer_id) AS popularity
        FROM {PURCHASES_SQL} WHERE ts IS NOT NULL GROUP BY ALL))
SELECT a.*, b.top_rank AS previous_rank, b.popularity AS previous_popularity
FROM ranked a
LEFT JOIN ranked b ON a.product = b.product AND a.month_start = b.month_start + INTERVAL 1 MONTH
WHERE a.top_rank <= {TOP_N}"""


def rolling_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity over four-week sliding windows starting each Monday."""
    return popularity.compute_rolling_popularity(bought(spark, data_dir), weeks=4)


ROLLING_POPULARITY_SQL = f"""
SELECT date_trunc('week', ts)::DATE - back AS window_start, product,
       count(DISTINCT customer_id) AS popularity
FROM (SELECT *, unnest([0, 7, 14, 21]) AS back FROM {PURCHASES_SQL} WHERE ts IS NOT NULL)
GROUP BY ALL"""


def product_reach_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and cumulative distinct customers per product and month."""
    return popularity.compute_reach_growth(bought(spark, data_dir))


PRODUCT_REACH_GROWTH_SQL = f"""
WITH visits AS (
    SELECT *, min(month_start) OVER (PARTITION BY product, customer_id) AS first_month
    FROM (SELECT DISTINCT product, customer_id, date_trunc('month', ts)::DATE AS month_start
          FROM {PURCHASES_SQL} WHERE ts IS NOT NULL))
SELECT *, (sum(new_customers) OVER (PARTITION BY product ORDER BY month_start))::BIGINT
              AS popularity_to_date
FROM (SELECT product, month_start, count(*) FILTER (month_start = first_month) AS new_customers,
             count(*) FILTER (month_start > first_month) AS returning_customers
      FROM visits GROUP BY ALL)"""


def popularity_net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's buyers and those with a positive net quantity after returns."""
    return popularity.compute_net_popularity(table(spark, data_dir, "invoice_rows"))


POPULARITY_NET_OF_RETURNS_SQL = """
SELECT product, count(*) AS popularity, count(*) FILTER (kept > 0) AS net_popularity
FROM (SELECT product, customer_id, sum(quantity) AS kept FROM invoice_rows
      WHERE product IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL HAVING max(quantity) > 0)
GROUP BY ALL"""


def popularity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per popularity value, with the share of product-customer pairs at or above it."""
    return popularity.compute_popularity_distribution(
        product_popularity(spark, data_dir)
    )


POPULARITY_DISTRIBUTION_SQL = f"""
SELECT *, (sum(n_products) OVER leaders)::BIGINT AS n_products_at_least,
       sum(n_products * popularity) OVER leaders / sum(n_products * popularity) OVER ()
           AS pair_share_at_least
FROM (SELECT popularity, count(*) AS n_products FROM ({PRODUCT_POPULARITY_SQL}) GROUP BY ALL)
WINDOW leaders AS (ORDER BY popularity DESC)"""


def customer_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number and popularity of the distinct products each customer bought."""
    return popularity.build_customer_profiles(bought(spark, data_dir))


CUSTOMER_BREADTH_SQL = f"""
SELECT customer_id, count(*) AS n_products, avg(popularity) AS mean_popularity,
       count(*) FILTER (popularity = 1) AS n_sole_buyer
FROM ({PRODUCT_CUSTOMER_PAIRS_SQL}) JOIN ({PRODUCT_POPULARITY_SQL}) USING (product) GROUP BY ALL"""


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products, ranked by shared customer count."""
    return baskets.find_top_copurchases(bought(spark, data_dir), TOP_N)


ALSO_BOUGHT_SQL = f"""
WITH pairs AS ({PRODUCT_CUSTOMER_PAIRS_SQL})
SELECT product,
       (row_number() OVER (PARTITION BY product ORDER BY shared_customers DESC, other_product))::INT
           AS top_rank, other_product, shared_customers
FROM (SELECT a.product, b.product AS other_product, count(*) AS shared_customers
      FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product <> b.product
      GROUP BY ALL)
QUALIFY top_rank <= {TOP_N}"""


def greedy_product_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 10 products to maximize customer coverage."""
    return baskets.select_max_coverage_products(bought(spark, data_dir), 10)


def description_word_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers and products for each word in the product descriptions."""
    return popularity.compute_word_popularity(bought(spark, data_dir))


DESCRIPTION_WORD_POPULARITY_SQL = f"""
SELECT word, count(DISTINCT customer_id) AS popularity, count(DISTINCT product) AS n_products
FROM {words_sql(f"(SELECT *, description AS line_text FROM {PURCHASES_SQL})")} GROUP BY ALL"""


def approx_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate popularity using one compact cardinality sketch per product."""
    return sketches.estimate_popularity(bought(spark, data_dir))


def approx_popularity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quarterly popularity using only stored monthly sketches."""
    monthly_sketches_df = sketches.build_monthly_customer_sketches(
        bought(spark, data_dir)
    )
    stored_sketches_df = write_table(
        monthly_sketches_df, new_output_dir(spark, "monthly-sketches")
    )
    return sketches.estimate_quarterly_popularity(stored_sketches_df)
