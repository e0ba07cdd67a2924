"""Contiguous shards of near-equal size, based on global prefix sums. No Python runs in tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.llm.batches import document_id
from ambit.llm.prefix_sums import compute_partition_offsets, with_prefix_sums
from ambit.runtime import materialize, materialize_as_parquet, compute_num_tasks

RECORD_OVERHEAD = 16
PARTITION_BYTES = 64 << 20
FILE_BYTES = 512 << 20
# Capped because one row per shard is broadcast.
MAX_SHARDS = 1_000_000


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-record overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame, n_shards: int, size: Column | None = None
) -> DataFrame:
    """Order documents by ``doc_id`` and assign them to ``n_shards`` equal, contiguous byte ranges.

    Returns each input row as the struct ``document`` to avoid name collisions, with its ``size``,
    its global byte offset ``start``, its ``shard`` and its ``slot`` within the shard (consecutive
    from 0). A document is assigned by its midpoint, so a shard deviates from the mean size by at
    most the largest document. A document larger than a shard can leave neighbouring shards empty.

    A null or negative ``size`` counts as 0. Null ids sort first, and rows with the same id are
    ordered by size. Duplicate rows and texts are assigned individually, so a large group of
    duplicates cannot skew the shards. Empty input returns no rows.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must lie between 1 and {MAX_SHARDS}")
    size = F.greatest(
        (record_size() if size is None else size).cast("bigint"), F.lit(0)
    )
    rows = docs.select(
        F.struct("*").alias("document"), document_id(), size.alias("size")
    )
    sizes = materialize_as_parquet(rows.drop("document"))
    total_size = sizes.agg(F.sum("size")).first()[0] or 1
    partition_id = _range_partition_id(
        sizes, 4 * compute_num_tasks(docs.sparkSession, total_size, 4 * PARTITION_BYTES)
    )
    increments = {"start": F.col("size"), "rank": F.lit(1)}
    offsets = materialize(
        compute_partition_offsets(sizes.withColumn("part", partition_id), increments)
    )
    midpoint_shard = F.expr(
        f"CAST(2 * start + size AS decimal(20)) * {n_shards} div {2 * total_size}"
    )

    def with_shard(df: DataFrame) -> DataFrame:
        df = df.withColumn("part", partition_id)
        summed = with_prefix_sums(df, increments, ["doc_id", "size"], offsets=offsets)
        return summed.withColumn(
            "shard", F.least(midpoint_shard, F.lit(n_shards - 1)).cast("int")
        )

    first_ranks = with_shard(sizes).groupBy("shard").agg(F.min("rank").alias("first"))
    sharded_df = with_shard(rows).join(F.broadcast(materialize(first_ranks)), "shard")
    return sharded_df.selectExpr(
        "document", "size", "start", "shard", "rank - first AS slot"
    )


def write_shards(df: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write one Parquet file per ``shard=S/segment=N`` under ``path``, which must not exist.

    A segment holds the documents that start within one range of ``file_bytes`` bytes, so a large
    shard is written in parallel. Reading a shard's segments in ascending order gives slot order.
    """
    if file_bytes < 1:
        raise ValueError("a file needs room for at least one byte")
    keys = ["shard", "segment"]
    segments = df.withColumn("segment", F.expr(f"start div {file_bytes}")).repartition(
        *keys
    )
    segments.sortWithinPartitions(*keys, "slot").write.partitionBy(*keys).parquet(path)


def _range_partition_id(df: DataFrame, n_partitions: int) -> Column:
    """Map ``doc_id`` by binary search to one of ``n_partitions`` ranges with similar row counts.

    The bounds are literals, so partition assignment is deterministic across task retries.
    """
    probabilities = [i / n_partitions for i in range(1, n_partitions)]
    bounds = sorted(
        set(df.approxQuantile("doc_id", probabilities, 0.1 / n_partitions))
    ) or [0.0]
    bounds_array = F.split(F.lit(",".join(map(repr, bounds))), ",").cast(
        "array<double>"
    )
    steps = F.array(
        *(F.lit(1 << power) for power in reversed(range(len(bounds).bit_length())))
    )

    def advance(position: Column, step: Column) -> Column:
        can_advance = F.try_element_at(bounds_array, position + step) <= F.col("doc_id")
        return F.when(can_advance, position + step).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance)
