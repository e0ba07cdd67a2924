"""Count words in text files, and write the counts and a vocabulary summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.operators.counting.words import (
    count_words,
    count_words_by_partition,
    count_words_salted,
    mean_word_length,
)
from ambit.plans.results import JobResult, write_summary
from ambit.runtime import create_local_df, with_min_partitions, write_table
from ambit.sources.text import Source, read_lines

STRATEGIES = ("plain", "salted", "by-partition")
SUMMARY_SCHEMA = "n_documents bigint, n_distinct_words bigint, avg_word_length bigint"


def _count_with_strategy(
    lines: DataFrame, strategy: str, n_partitions: int
) -> DataFrame:
    match strategy:
        case "plain":
            return count_words(lines)
        case "salted":
            return count_words_salted(lines, n_partitions)
        case "by-partition":
            return count_words_by_partition(lines)
    raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")


def run(
    spark: SparkSession,
    n_partitions: int,
    source: Source,
    output: str,
    strategy: str = "plain",
) -> JobResult:
    """Write the ``counts`` table. Each line is one document; all strategies give the same result."""
    lines = read_lines(spark, source)
    counts = _count_with_strategy(
        with_min_partitions(lines, n_partitions), strategy, n_partitions
    )
    stored = write_table(counts, f"{output}/counts")
    n_documents = lines.count()
    n_words, mean_length = stored.agg(F.count("*"), mean_word_length()).first()
    record = {
        "n_documents": n_documents,
        "n_distinct_words": n_words,
        "avg_word_length": mean_length,
    }
    metrics = {
        "Number of documents": n_documents,
        "Number of distinct words": n_words,
        "Average word length": mean_length,
    }
    return write_summary(
        create_local_df(spark, [record], SUMMARY_SCHEMA), output, metrics
    )
