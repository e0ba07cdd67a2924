"""Synthetic documents for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally, plus one that needs escaping.
CONFLICTING_COLUMNS = (
    "part rank start size shard slot lot block blob serial text_key kept keep_id fingerprint score"
    " label epoch position weight n_tokens document origin findings ids length piece offset a.`b"
    " place file bit bitmap"
).split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo pe an ü ø".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


LONG_TEXT = prose(99, 150_000)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\v\f", "a"),
    (4, "one", "b"),
    (5, "One  two", "b"),
    (6, "One\ttwo", "b"),
    (7, "no break   wide\x1c \x85 😀 Ünï İ é \x00", ""),
    (8, LONG_TEXT, "a"),
    (9, LONG_TEXT + " end", "a"),
    (10, prose(1, 80), "c"),
    (10, prose(1, 80), "c"),
    (11, prose(2, 80), "c"),
    (11, prose(3, 80), "c"),
    (None, prose(1, 80), "c"),
    (None, prose(4, 80), None),
    (None, None, None),
    (-(2**63), prose(5, 9), "a"),
    (2**63 - 1, prose(5, 9), "a"),
]


def create_documents_df(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, rows).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def by_id(doc_id: int | None) -> tuple:
    """Return a sort key that orders ids ascending, nulls last."""
    return doc_id is None, doc_id or 0
