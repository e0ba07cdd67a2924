"""Convert raw documents into packed training sequences.

    python corpus_pipeline.py TABLES OUTPUT

Each stage reads the previous stage's full output, and its result is stored as Parquet. All stages
but the last only filter rows, preserving every input column. Null text is treated as empty,
repeated rows are handled like any other duplicates, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.llm import queries
from ambit.llm.dedup.exact import find_exact_duplicates
from ambit.llm.dedup.simhash import find_near_duplicates
from ambit.llm.dedup.survivors import select_deduplicated_documents
from ambit.llm.mixing import MixTarget, sample_documents
from ambit.llm.quality import filter_by_quality
from ambit.llm.tokens.encoder import Encoder
from ambit.llm.tokens.packing import tokenize_and_split, pack
from ambit.queries.tables import table
from ambit.runtime import new_output_dir, write_table

# Upsampling would undo the deduplication, so large sources are downsampled instead.
MIXTURE = MixTarget(max_epochs=1.0, budget=0.9)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop the documents it rejects."""
    return filter_by_quality(
        docs, queries.train_quality_classifier(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return select_deduplicated_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate group."""
    duplicate_groups = find_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS
    )
    return select_deduplicated_documents(docs, duplicate_groups)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 90% of the tokens without replacement, as evenly across sources as possible."""
    return sample_documents(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence and its token ``ids``."""
    chunks = tokenize_and_split(docs, Encoder(), queries.SEQUENCE_TOKENS)
    packed_df = pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")), queries.SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir`` and return the packed chunks."""
    return run_and_save_stages(spark, sf_dir, new_output_dir(spark, "corpus"))


def run_and_save_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like ``run_pipeline``, but write each stage to a new ``output_dir/<stage>`` directory."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run_and_save_stages(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
