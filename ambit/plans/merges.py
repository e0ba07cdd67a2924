"""Incrementally merge new batches into stored counts without rereading earlier input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.operators.counting.popularity import distinct_pairs
from ambit.operators.counting.words import count_words
from ambit.operators.skew import exclude_existing
from ambit.sources.store import (
    PROCESSED_FILES,
    TableStore,
    TableSpec,
    filter_unprocessed_files,
)

PAIRS = TableSpec("pairs", "product string, customer_id bigint")
POPULARITY = TableSpec(
    "popularity", "product string, popularity bigint", key=("product",)
)
WORD_COUNTS = TableSpec(
    "word_counts", "word string, occurrences bigint, n_files bigint", key=("word",)
)


def merge_purchases(purchases_df: DataFrame, store: TableStore) -> None:
    """Merge purchases into stored popularity. Existing pairs are skipped, so this is idempotent."""
    with store.batch() as write:
        new_pairs = write(
            PAIRS, exclude_existing(distinct_pairs(purchases_df), store.read(PAIRS))
        )
        deltas = new_pairs.groupBy("product").agg(F.count("*").alias("popularity"))
        write(POPULARITY, store.plus(POPULARITY, deltas))


def get_popularity_changes(store: TableStore, since: int) -> DataFrame:
    """Return each product's popularity after ``since`` batches and now, with the change type."""
    before = store.read(POPULARITY, since).toDF("product", "popularity_before")
    after = store.read(POPULARITY).toDF("product", "popularity_after")
    outcome = (
        F.when(F.isnull("popularity_before"), "inserted")
        .when(F.col("popularity_after") > F.col("popularity_before"), "updated")
        .otherwise("unchanged")
    )
    changes = before.join(after, "product", "right").withColumn("outcome", outcome)
    return changes.fillna({"popularity_before": 0})


def merge_text_files(lines: DataFrame, store: TableStore) -> None:
    """Merge whole text files into the stored word counts, skipping already processed files."""
    lines = filter_unprocessed_files(store, lines)
    deltas = (
        count_words(lines, ["file_id"])
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("n_files"))
    )
    with store.batch() as write:
        write(WORD_COUNTS, store.plus(WORD_COUNTS, deltas))
        write(PROCESSED_FILES, lines.select("file_id").distinct())
