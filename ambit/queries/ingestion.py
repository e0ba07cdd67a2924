"""Queries that validate, load and merge incoming files."""

from pyspark.sql import DataFrame, SparkSession

from ambit.functions.hashing import salt
from ambit.operators.counting.popularity import purchases
from ambit.plans import loads, merges, withdrawals
from ambit.queries.sql_views import (
    PURCHASES_SQL,
    FEED_PURCHASES_SQL,
    FEED_SQL,
    WORDS_SQL,
)
from ambit.queries.tables import bought, table
from ambit.runtime import materialize, new_output_dir
from ambit.sources.invoices import validate_invoice_files, filter_valid_invoice_lines
from ambit.sources.points import validate_point_files
from ambit.sources.store import TableStore

MERGE_BATCHES = 2


def _split_into_file_batches(lines_df: DataFrame) -> list[DataFrame]:
    """Split lines into batches by hashing file_id, keeping each file in a single batch."""
    return [
        lines_df.filter(salt(MERGE_BATCHES, "file_id") == batch_id)
        for batch_id in range(MERGE_BATCHES)
    ]


def invoice_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which invoice files would fail a strict load, with the first invalid line of each."""
    return validate_invoice_files(table(spark, data_dir, "invoice_feed"))


INVOICE_FEED_CHECK_SQL = f"""
SELECT file_id, count(*) AS n_lines, count(*) FILTER (n_fields <> 8) AS n_bad_shape,
       count(*) FILTER (n_fields = 8 AND quantity IS NULL) AS n_bad_quantity,
       count(quantity) FILTER (n_fields = 8 AND customer_id IS NULL) AS n_bad_customer,
       count(*) FILTER (good) AS n_good, min(line_id) FILTER (NOT good) AS first_bad_line_id,
       bool_and(good) AS passed
FROM {FEED_SQL} GROUP BY ALL"""


def invoice_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoice lines into a typed table and quarantine invalid lines."""
    store = TableStore(spark, new_output_dir(spark, "invoices"))
    return loads.load_invoices(table(spark, data_dir, "invoice_feed"), store).drop(
        "file_id"
    )


LOADED_INVOICES_SQL = f"""
SELECT line_id, invoice, product, description, quantity, ts, price, customer_id, country
FROM {FEED_SQL} WHERE good"""


def point_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which point files are malformed or have an initial radius guess of 0 for k=3 and z=3."""
    return validate_point_files(table(spark, data_dir, "point_files"), k=3, z=3)


POINT_LINES_SQL = r"""(
    SELECT *, len(v) = dimension AS usable
    FROM (
        SELECT *, arg_min(len(v), line_id) OVER (PARTITION BY file_id) AS dimension
        FROM (
            SELECT line_id, file_id,
                   if(list_bool_and([f SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
                                     AND coalesce(isfinite(try_cast(f AS DOUBLE)), false)
                                     FOR f IN fields]),
                      [try_cast(f AS DOUBLE) + 0 FOR f IN fields], NULL) AS v
            FROM (SELECT *, string_split(rtrim(line_text, ','), ',') AS fields
                  FROM point_files))))"""

POINT_FILES_CHECK_SQL = f"""
SELECT file_id, count(*) AS n_lines, max(dimension)::INTEGER AS dimension,
       count(*) FILTER (v IS NULL) AS n_not_numeric,
       count(*) FILTER (NOT usable) AS n_wrong_dimension, count(*) FILTER (usable) AS n_points,
       count(DISTINCT v) FILTER (usable) AS n_distinct_points, n_points < 7 AS too_short,
       count(DISTINCT v) FILTER (usable AND place <= 7) < least(n_points, 7) AS zero_start
FROM (SELECT *, row_number() OVER (PARTITION BY file_id, usable ORDER BY line_id) AS place
      FROM {POINT_LINES_SQL})
GROUP BY file_id"""


def point_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load point files as ordered vectors and quarantine invalid lines."""
    store = TableStore(spark, new_output_dir(spark, "points"))
    return loads.load_points(table(spark, data_dir, "point_files"), store)


LOADED_POINTS_SQL = f"""
SELECT line_id, file_id,
       row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS point_position, v
FROM {POINT_LINES_SQL} WHERE usable"""


def popularity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the invoice feed into the purchase history and return the changes in stored popularity."""
    store = TableStore(spark, new_output_dir(spark, "popularity-store"))
    merges.merge_purchases(bought(spark, data_dir), store)
    for batch_df in _split_into_file_batches(table(spark, data_dir, "invoice_feed")):
        merges.merge_purchases(purchases(filter_valid_invoice_lines(batch_df)), store)
    return merges.get_popularity_changes(store, since=1)


POPULARITY_CHANGES_SQL = f"""
SELECT product, count(DISTINCT customer_id) FILTER (old) AS popularity_before,
       count(DISTINCT customer_id) AS popularity_after,
       CASE WHEN popularity_before = 0 THEN 'inserted'
            WHEN popularity_after > popularity_before THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (SELECT product, customer_id, true AS old FROM {PURCHASES_SQL}
      UNION ALL SELECT product, customer_id, false FROM {FEED_PURCHASES_SQL})
GROUP BY product"""


def popularity_withdrawal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invoice feed, retract files with invalid lines and return the changes in stored popularity."""
    lines_df = table(spark, data_dir, "invoice_feed")
    store = TableStore(spark, new_output_dir(spark, "withdrawable-popularity"))
    invalid_files_df = materialize(
        validate_invoice_files(lines_df).filter("NOT passed").select("file_id")
    )
    withdrawals.add_files(lines_df, store)
    withdrawals.withdraw_files(invalid_files_df, store)
    return withdrawals.get_popularity_losses(store, since=1)


POPULARITY_LOSSES_SQL = f"""
WITH files AS (SELECT file_id, bool_and(good) AS passed FROM {FEED_SQL} GROUP BY ALL)
SELECT product, count(DISTINCT customer_id) AS popularity_before,
       count(DISTINCT customer_id) FILTER (passed) AS popularity_after,
       CASE WHEN popularity_after = 0 THEN 'deleted'
            WHEN popularity_after < popularity_before THEN 'updated' ELSE 'unchanged' END AS outcome
FROM {FEED_PURCHASES_SQL} JOIN files USING (file_id)
GROUP BY product"""


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all text files in batches and return the stored word counts."""
    store = TableStore(spark, new_output_dir(spark, "word-store"))
    for batch_df in _split_into_file_batches(table(spark, data_dir, "text_lines")):
        merges.merge_text_files(batch_df, store)
    return store.read(merges.WORD_COUNTS)


WORD_AND_FILE_COUNTS_SQL = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT file_id) AS n_files
FROM {WORDS_SQL} GROUP BY ALL"""
