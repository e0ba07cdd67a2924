"""Word count and vocabulary statistics queries."""

from pyspark.sql import DataFrame, SparkSession

from ambit.operators.counting import sketches, words
from ambit.plans import word_count
from ambit.queries.sql_views import WORD_LENGTH_SQL, WORDS_SQL, words_sql
from ambit.queries.tables import table, table_path
from ambit.runtime import new_output_dir, with_min_partitions


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "text_lines")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all word counts and return the document count, vocabulary size and mean word length."""
    n_partitions = spark.sparkContext.defaultParallelism
    path = table_path(data_dir, "text_lines")
    return word_count.run(
        spark, n_partitions, path, new_output_dir(spark, "word-count")
    ).table


VOCABULARY_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM text_lines) AS n_documents, count(*) AS n_distinct_words,
       (sum({WORD_LENGTH_SQL}) // count(*))::BIGINT AS avg_word_length
FROM (SELECT DISTINCT word FROM {WORDS_SQL})"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return words.count_words(_read_lines(spark, data_dir))


def word_count_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by summing per-partition partial counts."""
    return words.count_words_by_partition(_read_lines(spark, data_dir))


def word_count_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with a salted aggregation that hashes lines into 16 buckets."""
    return words.count_words_salted(_read_lines(spark, data_dir), buckets=16)


WORD_COUNTS_SQL = f"SELECT word, count(*) AS occurrences FROM {WORDS_SQL} GROUP BY ALL"


def line_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sparse table of word frequencies per line."""
    return words.count_words_per_line(_read_lines(spark, data_dir), "line_id")


LINE_WORD_COUNTS_SQL = f"""
SELECT line_id, word, count(*) AS occurrences FROM {WORDS_SQL} GROUP BY ALL"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words with their cumulative share of all occurrences."""
    return words.get_top_words(word_counts(spark, data_dir), 100)


TOP_WORDS_SQL = f"""
SELECT (row_number() OVER ranking)::INTEGER AS top_rank, word, occurrences,
       sum(occurrences) OVER ranking / sum(occurrences) OVER () AS cumulative_share
FROM ({WORD_COUNTS_SQL})
WINDOW ranking AS (ORDER BY occurrences DESC, word) QUALIFY top_rank <= 100"""


def document_word_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line counts, word counts and vocabulary of multi-line documents by language."""
    documents = table(spark, data_dir, "documents").dropna(subset=["text", "lang"])
    lines = words.explode_lines(with_min_partitions(documents), "lang")
    return words.summarize_text(lines, "lang")


DOCUMENT_WORD_SUMMARY_SQL = f"""
WITH lines AS (
    SELECT lang, unnest(string_split(text, chr(10))) AS line_text
    FROM documents WHERE text IS NOT NULL AND lang IS NOT NULL)
SELECT lang, n_lines, coalesce(sum(n), 0)::BIGINT AS n_words, count(word) AS n_distinct_words,
       (sum({WORD_LENGTH_SQL}) // count(word))::BIGINT AS avg_word_length
FROM (SELECT lang, count(*) AS n_lines FROM lines GROUP BY ALL)
LEFT JOIN (SELECT lang, word, count(*) AS n FROM {words_sql("lines")} GROUP BY ALL) USING (lang)
GROUP BY ALL"""


def file_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's vocabulary size and the cumulative vocabulary growth across files."""
    return words.compute_vocabulary_growth(_read_lines(spark, data_dir))


FILE_VOCABULARY_SQL = f"""
WITH counts AS (
    SELECT *, min(file_id) OVER (PARTITION BY word) AS first_file
    FROM (SELECT file_id, word, count(*) AS n FROM {WORDS_SQL} GROUP BY ALL))
SELECT *, (sum(n_new_words) OVER (ORDER BY file_id))::BIGINT AS vocabulary_so_far
FROM (
    SELECT file_id, n_lines, coalesce(sum(n), 0)::BIGINT AS n_words,
           count(word) AS n_distinct_words, count(*) FILTER (first_file = file_id) AS n_new_words
    FROM (SELECT file_id, count(*) AS n_lines FROM text_lines GROUP BY ALL)
    LEFT JOIN counts USING (file_id) GROUP BY ALL)"""


def word_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words and occurrences by word length."""
    return words.compute_word_length_profile(word_counts(spark, data_dir))


WORD_LENGTH_PROFILE_SQL = f"""
SELECT {WORD_LENGTH_SQL}::INTEGER AS word_length, count(*) AS n_distinct_words,
       sum(n)::BIGINT AS occurrences, count(*) FILTER (n = 1) AS n_single_use
FROM ({WORD_COUNTS_SQL}) counts(word, n) GROUP BY ALL"""


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size and mean word length without materializing the vocabulary."""
    return sketches.estimate_vocabulary(_read_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in bounded memory.

    Includes every word with at least 0.1% of all occurrences and none with less than 0.08%.
    """
    return sketches.find_heavy_hitters(_read_lines(spark, data_dir), min_share=0.0009)
