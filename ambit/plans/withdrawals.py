"""Maintain stored popularity counts while allowing whole invoice files to be withdrawn.

The store keeps each file's product-customer pairs and each pair's support: the number of files that
contain it. A withdrawal decrements the support, and a product loses a customer only when the pair's
support reaches zero. Each change is one atomic commit, so an interrupted job leaves no partial state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.operators.counting.popularity import purchases
from ambit.operators.skew import lookup_join
from ambit.runtime import materialize
from ambit.sources.invoices import filter_valid_invoice_lines
from ambit.sources.store import (
    PROCESSED_FILES,
    TableStore,
    TableSpec,
    TableWriter,
    filter_unprocessed_files,
)

FILE_PAIRS = TableSpec(
    "file_pairs", "file_id string, product string, customer_id bigint"
)
WITHDRAWN_FILES = TableSpec("withdrawn_files", "file_id string")
SUPPORT = TableSpec(
    "support",
    "product string, customer_id bigint, n_files bigint",
    key=("product", "customer_id"),
    alive="n_files > 0",
)
POPULARITY = TableSpec(
    "popularity",
    "product string, popularity bigint",
    key=("product",),
    alive="popularity > 0",
)


def add_files(lines: DataFrame, store: TableStore) -> None:
    """Ingest the valid lines of whole files, skipping files already added or withdrawn."""
    lines = filter_unprocessed_files(store, lines)
    pairs = purchases(filter_valid_invoice_lines(lines)).select(
        "file_id", "product", "customer_id"
    )
    with store.batch() as write:
        write(PROCESSED_FILES, lines.select("file_id").distinct())
        write(WITHDRAWN_FILES, lines.limit(0))
        _update_support(write(FILE_PAIRS, pairs.distinct()), 1, store, write)


def withdraw_files(files: DataFrame, store: TableStore) -> int:
    """Withdraw the files listed in ``file_id``, and return how many of them were still active."""
    requested = files.select(F.col("file_id").cast("string"))
    to_withdraw = requested.intersect(store.read(PROCESSED_FILES)).subtract(
        store.read(WITHDRAWN_FILES)
    )
    with store.batch() as write:
        to_withdraw = write(WITHDRAWN_FILES, to_withdraw)
        pairs = lookup_join(store.read(FILE_PAIRS), to_withdraw, ["file_id"], "inner")
        write(PROCESSED_FILES, to_withdraw.limit(0))
        write(FILE_PAIRS, pairs.limit(0))
        _update_support(pairs, -1, store, write)
        return to_withdraw.count()


def _update_support(
    file_pairs: DataFrame, sign: int, store: TableStore, write: TableWriter
) -> None:
    """Update support counts, adjusting popularity when a pair's support changes from or to zero."""
    support_deltas = file_pairs.groupBy(*SUPPORT.key).agg(
        (sign * F.count("*")).alias("n_files")
    )
    before = store.lookup(SUPPORT, support_deltas).withColumnRenamed(
        "n_files", "before"
    )
    support = materialize(
        support_deltas.join(before, list(SUPPORT.key), "left")
        .fillna({"before": 0})
        .withColumn("n_files", F.col("before") + F.col("n_files"))
    )
    write(SUPPORT, support)
    added_or_removed = support.filter("before = 0 OR n_files = 0")
    popularity_deltas = added_or_removed.select(
        "product", F.lit(sign).alias("popularity")
    )
    write(POPULARITY, store.plus(POPULARITY, popularity_deltas))


def get_popularity_losses(store: TableStore, since: int) -> DataFrame:
    """Return old and new popularity and change type per product present after ``since`` commits."""
    before = store.read(POPULARITY, since).toDF("product", "popularity_before")
    after = store.read(POPULARITY).toDF("product", "popularity_after")
    outcome = (
        F.when(F.isnull("popularity_after"), "deleted")
        .when(F.col("popularity_after") != F.col("popularity_before"), "updated")
        .otherwise("unchanged")
    )
    changes = before.join(after, "product", "left").withColumn("outcome", outcome)
    return changes.fillna({"popularity_after": 0})
