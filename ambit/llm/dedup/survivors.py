"""Select the row to keep from each duplicate group and filter the documents accordingly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.llm.batches import document_id, text_bytes
from ambit.llm.in_place import exclude_keys
from ambit.operators.skew import broadcast_if_small
from ambit.runtime import materialize, materialize_as_parquet


def with_text_key(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` as bytes and a ``text_key`` to distinguish rows sharing an id."""
    return docs.select(
        document_id(), F.xxhash64("text").alias("text_key"), text_bytes()
    )


def store_numbered(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a stable ``serial`` id that is unique even across identical rows."""
    return materialize_as_parquet(
        df.withColumn("serial", F.monotonically_increasing_id())
    )


def dedup_sort_key() -> Column:
    """Return a sort key that ranks the row to keep first: smallest ``doc_id``, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key", "serial")


def select_deduplicated_documents(
    docs: DataFrame, dedup_results: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``dedup_results``, with all their columns.

    Among rows with the same id and text, an arbitrary one is kept. If ``docs`` is a Parquet table,
    only those repeated rows are shuffled, regardless of how many others are dropped.
    """
    drop_keys = materialize(
        dedup_results.groupBy(F.concat_ws(":", "doc_id", "text_key").alias("key"))
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter("NOT all_stay")
    )
    n_drop_keys, n_repeated = drop_keys.agg(
        F.count("*"), F.count_if("one_stays")
    ).first()
    key = F.concat_ws(":", docs["doc_id"].cast("bigint"), F.xxhash64(docs["text"]))
    retained = exclude_keys(docs, key, drop_keys, n_drop_keys)
    if not n_repeated:
        return retained
    repeated_keys = broadcast_if_small(drop_keys.filter("one_stays"), n_repeated)
    deduped = docs.join(
        repeated_keys, key == drop_keys["key"], "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return retained.union(deduped)
