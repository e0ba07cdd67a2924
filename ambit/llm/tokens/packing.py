"""Pack tokenized documents into as few fixed-capacity sequences as the packing patterns allow.

Only the histogram of piece lengths is collected to the driver. The resulting plan maps each
(length, rank) pair to a slot, and prefix sums rank each piece among those of the same length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.llm.batches import (
    build_binary_array,
    broadcast_model,
    document_id,
    split_batches,
    text_bytes,
)
from ambit.llm.in_place import lookup_row_values, row_index, row_chunk_id
from ambit.llm.prefix_sums import with_prefix_sums
from ambit.llm.tokens.encoder import Encoder
from ambit.llm.tokens.patterns import Pattern, plan_sequences
from ambit.operators.skew import broadcast_if_small
from ambit.runtime import create_local_df, materialize_as_parquet, with_min_partitions

# The number of patterns grows quadratically with the capacity.
MAX_CAPACITY = 8192

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = (
    "seat_length bigint, first_rank bigint, end_rank bigint, per_sequence bigint,"
    " first_sequence bigint, first_offset bigint"
)


def tokenize_and_split(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize each document in full and split those longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian unsigned 32-bit integers. The first piece holds the remainder and
    all later ones are full. Null or empty text yields one piece containing the end token. Duplicate
    rows and rows with a null id are processed normally. Other columns are ignored.
    """
    _validate_capacity(capacity)
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids, offsets = broadcast_encoder.value.encode(batch["text"])
            n_pieces = -(-np.diff(offsets) // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            remaining_pieces = (
                np.cumsum(n_pieces)[row_idx] - 1 - np.arange(len(row_idx))
            )
            bounds = np.append(0, offsets[row_idx + 1] - capacity * remaining_pieces)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": (n_pieces[row_idx] - 1 - remaining_pieces).astype(
                        np.int32
                    ),
                    "start": bounds[:-1] - offsets[row_idx],
                    "length": np.diff(bounds),
                    "ids": build_binary_array(token_ids, bounds),
                }
            )

    return with_min_partitions(docs.select(document_id(), text_bytes())).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both 0-based and without gaps.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. All input columns are preserved, except that ``sequence_id`` and
    ``offset`` are overwritten. Duplicate rows get separate slots. Empty input yields empty output.

    To avoid skew, the n pieces of each length are hashed into sqrt(n) buckets, so even the most
    common length is spread across tasks. Only lengths and positions are shuffled, never the other
    columns.
    """
    _validate_capacity(capacity)
    spark = pieces.sparkSession
    staged = materialize_as_parquet(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.col("length").cast("bigint").alias("length"),
            F.xxhash64("doc_id", "piece").alias("lot"),
        )
    )
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in staged.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    slots = _build_slots(plan_sequences(histogram), capacity)

    bucket_counts = ",".join(map(str, np.ceil(np.sqrt(histogram)).astype(int)))
    n_buckets = F.get(
        F.split(F.lit(bucket_counts), ",").cast("array<int>"),
        F.col("length").cast("int"),
    )
    row_key = row_index(staged).alias("key")
    bucket = F.pmod("lot", n_buckets).alias("part")
    bucketed = staged.select("length", "lot", bucket, row_chunk_id(staged), row_key)
    ranked = with_prefix_sums(
        bucketed, {"rank": F.lit(1)}, ["lot", "stretch", "key"], by=["length"]
    )
    slots_df = broadcast_if_small(
        create_local_df(spark, slots, _SLOT_SCHEMA), len(slots)
    )
    join_condition = F.expr(
        "length = seat_length AND rank >= first_rank AND rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    assigned = ranked.join(slots_df, join_condition).withColumn(
        "value", sequence_id * capacity + offset
    )
    position = lookup_row_values(staged, row_key, assigned, int(histogram.sum())).alias(
        "place"
    )
    return staged.select("row", position).selectExpr(
        "row.*", f"place div {capacity} AS sequence_id", f"place % {capacity} AS offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``offsets`` and ``doc_ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _validate_capacity(capacity: int) -> None:
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must lie between 1 and {MAX_CAPACITY}")


def _build_slots(plan: list[Pattern], capacity: int) -> list[dict]:
    """Return the rank range, first sequence and first offset for each run of each pattern."""
    slots = []
    next_rank = [0] * (capacity + 1)
    sequence_id = 0
    for runs, repeats in plan:
        offset = 0
        for length, per_sequence in runs:
            slots.append(
                {
                    "seat_length": length,
                    "first_rank": next_rank[length],
                    "end_rank": next_rank[length] + per_sequence * repeats,
                    "per_sequence": per_sequence,
                    "first_sequence": sequence_id,
                    "first_offset": offset,
                }
            )
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
    return slots
