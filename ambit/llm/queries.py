"""Predefined training-data jobs over ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.llm.batches import text_bytes
from ambit.llm.dedup.exact import find_exact_duplicates
from ambit.llm.dedup.simhash import find_near_duplicates
from ambit.llm.html.extraction import fit_extractor, main_text, build_training_examples
from ambit.llm.mixing import MixTarget, mix_sources, estimate_token_count
from ambit.llm.quality import QualityModel, fit_quality_model, quality_score
from ambit.llm.search.index import build_index
from ambit.llm.search.neighbours import find_nearest_neighbours
from ambit.llm.secret_scan import BASE_RULES, scan_secrets
from ambit.llm.sharding import assign_shards, record_size
from ambit.llm.tokens.encoder import Encoder
from ambit.llm.tokens.files import read_token_files, write_token_files
from ambit.llm.tokens.packing import tokenize_and_split, pack
from ambit.queries.tables import table
from ambit.runtime import new_output_dir, with_min_partitions
from ambit.sources.store import TableStore

MIXTURE = MixTarget(entropy=0.9999, max_epochs=1.5)
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3
SEQUENCE_TOKENS = 2048
SHARDS = 40
QUALITY_THRESHOLD = 0.7
N_NEIGHBOURS = 5
QUERY_ID_MODULUS = 50

EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW same AS (PARTITION BY text)
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to near-uniform source weights at the same token total, capped at 1.5 epochs."""
    docs = table(spark, data_dir, "documents")
    token_counts = docs.select(
        "doc_id", "source", estimate_token_count().alias("n_tokens")
    )
    samples = mix_sources(token_counts, MIXTURE, tokens=F.col("n_tokens"))
    return samples.select("document.doc_id", "document.source", *samples.columns[1:])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group.

    Groups are the connected components of documents within a Hamming distance of 3.
    """
    groups = find_near_duplicates(
        table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.withColumn("fingerprint", fingerprint_hex).drop("text_key")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base-rule findings, plus all finding spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_secrets(
        docs, TableStore(spark, new_output_dir(spark, "secret-ledger"))
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "origin.doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept when deduplicating on whitespace-normalized text."""
    return find_exact_duplicates(table(spark, data_dir, "documents")).drop("text_key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 2,048 tokens."""
    chunks = tokenize_and_split(
        table(spark, data_dir, "documents"), Encoder(), SEQUENCE_TOKENS
    )
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to seekable token files and read them back with token id checksums."""
    output_dir = new_output_dir(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), Encoder(), output_dir)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with contiguous id ranges and nearly equal byte sizes."""
    records = table(spark, data_dir, "documents").select(
        "doc_id", record_size().alias("size"), F.crc32(text_bytes()).alias("text_crc32")
    )
    return assign_shards(records, SHARDS, size=F.col("size")).selectExpr(
        "document.*",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "start",
    )


def is_held_out() -> Column:
    """Return true for the 25% of ids that are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the classifier on the ``quality`` labels, excluding the held-out set."""
    labels = table(spark, data_dir, "labels").filter(~is_held_out())
    docs = table(spark, data_dir, "documents")
    return fit_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality from its text alone."""
    score = quality_score(spark, train_quality_classifier(spark, data_dir))
    docs = with_min_partitions(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on the crawl itself."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    text = main_text(fit_extractor(build_training_examples(pages))).alias("text")
    articles = with_min_partitions(pages).select("page_id", "url", text)
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose id is divisible by 50."""
    vectors = table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return find_nearest_neighbours(build_index(vectors), queries, N_NEIGHBOURS)
