"""Streaming popularity and word count aggregations.

A customer counts once per product regardless of the time between purchases, so deduplication state
never expires. It is kept off-heap in RocksDB unless the session configures another state store.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ambit.functions.calendar import day_of
from ambit.operators.counting.popularity import distinct_pairs, purchases
from ambit.operators.counting.words import count_words_per_line
from ambit.operators.skew import exclude_existing
from ambit.runtime import cached
from ambit.sources.invoices import filter_valid_invoice_lines
from ambit.sources.store import TableStore, TableSpec, TableWriter
from ambit.streaming.sinks import append_events, update_store, upsert_aggregate

COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

FIRST_PURCHASE_SCHEMA = "product string, customer_id bigint"
COUNTRY_POPULARITY = TableSpec(
    "popularity",
    "country string, product string, popularity bigint",
    key=("country", "product"),
)
DAILY_POPULARITY = TableSpec(
    "daily_popularity",
    "sale_date date, product string, popularity bigint, n_late_lines bigint",
    key=("sale_date", "product"),
)
DAILY_PAIRS = TableSpec(
    "daily_pairs",
    "sale_date date, product string, customer_id bigint",
    partitioned_by=("sale_date",),
)
LATE_LINES = TableSpec(
    "late_lines",
    "sale_date date, product string, arrived_at timestamp_ntz, line_text string",
)
WORD_COUNTS = TableSpec(
    "word_counts", "word string, occurrences bigint, n_lines bigint", key=("word",)
)


def stream_country_popularity(lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Incrementally update ``COUNTRY_POPULARITY`` from raw invoice lines, skipping invalid ones."""
    counts = (
        purchases(filter_valid_invoice_lines(lines))
        .select("country", "product", "customer_id")
        .dropDuplicates()
        .groupBy("country", "product")
        .agg(F.count("*").alias("popularity"))
    )
    return upsert_aggregate(counts, COUNTRY_POPULARITY, output_dir)


def stream_first_purchases(invoices: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append a ``FIRST_PURCHASE_SCHEMA`` event for each new product-customer pair."""
    return append_events(distinct_pairs(purchases(invoices)), output_dir)


def daily_popularity(
    lines: DataFrame, allowed_lateness: timedelta, output_dir: str
) -> DataStreamWriter:
    """Update ``DAILY_POPULARITY``, routing lines beyond ``allowed_lateness`` to ``LATE_LINES``.

    Lateness is evaluated per line rather than by a watermark, so results do not depend on batch
    boundaries. Existing product-customer pairs are kept in the store, and each batch reads only
    those on or after its earliest on-time sale date.
    """
    sales = (
        purchases(filter_valid_invoice_lines(lines))
        .filter(F.isnotnull("ts"))
        .withColumn("sale_date", day_of("ts"))
        .withColumn("late", F.col("arrived_at") > F.col("ts") + F.lit(allowed_lateness))
        .select(
            "sale_date", "product", "customer_id", "late", "arrived_at", "line_text"
        )
    )

    def process_batch(
        batch_df: DataFrame, store: TableStore, write: TableWriter
    ) -> None:
        # Coalesce the cached pairs to avoid many small files. Only affects the stream's session.
        batch_df.sparkSession.conf.set(COALESCE_CACHED_PLANS, "true")
        # Raw text is only written for late lines, so avoid caching it for the rest.
        batch_df = batch_df.withColumn(
            "line_text", F.when(F.col("late"), F.col("line_text"))
        )
        on_time_df = batch_df.filter("NOT late").select(
            "sale_date", "product", "customer_id"
        )
        late_df = batch_df.filter("late")
        with cached(batch_df):
            observation = Observation()
            min_day_expr = F.expr(
                "min(if(NOT late, unix_date(sale_date), NULL)) AS day"
            )
            write(
                LATE_LINES, batch_df.observe(observation, min_day_expr).filter("late")
            )
            min_sale_date = F.date_from_unix_date(F.lit(observation.get["day"]))
            existing_pairs = store.read(DAILY_PAIRS).filter(
                F.col("sale_date") >= min_sale_date
            )
            with cached(
                exclude_existing(on_time_df.distinct(), existing_pairs)
            ) as new_pairs:
                write(DAILY_PAIRS, new_pairs)
                popularity_deltas = new_pairs.selectExpr(
                    "sale_date", "product", "1 popularity", "0 n_late_lines"
                )
                late_deltas = late_df.selectExpr(
                    "sale_date", "product", "0 popularity", "1 n_late_lines"
                )
                write(
                    DAILY_POPULARITY,
                    store.plus(DAILY_POPULARITY, popularity_deltas.union(late_deltas)),
                )

    return update_store(sales, output_dir, process_batch)


def word_counts(lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Incrementally update ``WORD_COUNTS`` with each word's occurrence count and line count."""
    counts = (
        count_words_per_line(lines)
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("n_lines"))
    )
    return upsert_aggregate(counts, WORD_COUNTS, output_dir)
