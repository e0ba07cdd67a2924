"""Word counts over lines of text, given as a ``line_text`` column.

Counts are aggregated map-side before the shuffle, so even a heavily skewed word shuffles only one
row per task. See ``ambit.functions.text.split_words`` for the tokenization rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.functions.hashing import salt
from ambit.functions.parsing import prevent_inlining
from ambit.functions.text import split_lines, split_words, utf16_length
from ambit.operators.ordering import with_running_totals, get_top_n
from ambit.operators.skew import count_in_two_stages


def words(lines: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Explode lines into one row per ``word`` occurrence."""
    return lines.select(*keep_cols, F.explode(split_words("line_text")).alias("word"))


def explode_lines(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each multi-line ``text`` into one row per line."""
    return documents.select(
        *keep_cols, F.explode(split_lines("text")).alias("line_text")
    )


def count_words(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``occurrences`` per word, grouped by ``group_cols``."""
    return (
        words(lines, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("occurrences"))
    )


def count_words_by_partition(lines: DataFrame) -> DataFrame:
    """Compute the same result as ``count_words`` from one partial count per word and partition."""
    return count_in_two_stages(
        words(lines), "word", F.spark_partition_id(), "occurrences"
    )


def count_words_salted(lines: DataFrame, buckets: int) -> DataFrame:
    """Compute the same result as ``count_words`` from up to ``buckets`` partial counts per word."""
    salted_df = lines.withColumn("salt", salt(buckets, *lines.columns))
    return count_in_two_stages(
        words(salted_df, "salt"), "word", F.col("salt"), "occurrences"
    )


def count_words_per_line(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Count ``occurrences`` per word within each line, without a shuffle.

    Each line's words are sorted and run-length encoded, producing one row per run.
    """
    boundaries_expr = "filter(sequence(0, size(sorted)), i -> NOT get(sorted, i) <=> get(sorted, i - 1))"
    run_expr = (
        "struct(sorted[start] AS word, bigint(edges[i + 1] - start) AS occurrences)"
    )
    runs_expr = f"transform(slice(edges, 1, greatest(size(edges) - 1, 0)), (start, i) -> {run_expr})"
    return (
        lines.withColumn(
            "sorted", prevent_inlining(F.sort_array(split_words("line_text")))
        )
        .withColumn("edges", F.expr(boundaries_expr))
        .select(*keep_cols, F.inline(F.expr(runs_expr)))
    )


def mean_word_length() -> Column:
    """Return an aggregate for the truncated mean ``word`` length (null if there are no words)."""
    return F.call_function(
        "div", F.sum(utf16_length("word")), F.nullifzero(F.count("word"))
    )


def get_top_words(counts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent words with their cumulative share of all occurrences."""
    total = counts.agg(F.sum("occurrences")).scalar()
    share = F.expr("sum(occurrences) OVER (ORDER BY top_rank)") / total
    return get_top_n(counts, [F.desc("occurrences"), "word"], n).select(
        "top_rank", "word", "occurrences", share.alias("cumulative_share")
    )


def compute_word_length_profile(counts: DataFrame) -> DataFrame:
    """Count distinct words, total occurrences and single-occurrence words per word length."""
    return counts.groupBy(utf16_length("word").alias("word_length")).agg(
        F.count("*").alias("n_distinct_words"),
        F.sum("occurrences").alias("occurrences"),
        F.count_if(F.col("occurrences") == 1).alias("n_single_use"),
    )


def _count_words_and_lines(lines: DataFrame, group_col: str) -> DataFrame:
    """Count words and lines, attributing each line to its first word (null if it has none)."""
    return (
        lines.select(
            group_col,
            F.posexplode_outer(split_words("line_text")).alias("place", "word"),
        )
        .groupBy(group_col, "word")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS n_lines"),
            F.count("word").alias("n_words"),
        )
    )


def _size_aggregates() -> list[Column]:
    return [
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_words").alias("n_words"),
        F.count("word").alias("n_distinct_words"),
    ]


def summarize_text(lines: DataFrame, group_col: str) -> DataFrame:
    """Count lines, words and distinct words per group in a single pass.

    The result also includes ``avg_word_length``, the mean length of the distinct words.
    """
    counts = _count_words_and_lines(lines, group_col)
    return counts.groupBy(group_col).agg(
        *_size_aggregates(), mean_word_length().alias("avg_word_length")
    )


def compute_vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Compute each file's size, new word count and cumulative vocabulary in ``file_id`` order."""
    counts = _count_words_and_lines(lines, "file_id")
    new_word_counts = (
        words(lines, "file_id")
        .groupBy("word")
        .agg(F.min("file_id").alias("file_id"))
        .groupBy("file_id")
        .agg(F.count("*").alias("n_new_words"))
    )
    file_stats = counts.groupBy("file_id").agg(*_size_aggregates())
    file_stats = file_stats.join(new_word_counts, "file_id", "left").fillna(
        {"n_new_words": 0}
    )
    return with_running_totals(
        file_stats, "file_id", {"vocabulary_so_far": F.col("n_new_words")}
    )
