"""Exact deduplication by exchanging Golomb-coded fingerprints.

1. Each partition sorts short fingerprints of its texts and sends the encoded deltas to the reducer
   that owns each fingerprint range. This takes two to four bytes per distinct text.
2. Reducers reply with one bit per fingerprint, set if it occurs more than once in the dataset.
3. Each partition is read again, loads its replies and emits the text of duplicate candidates only.
4. Candidates are verified by grouping on their bytes.

Unique texts therefore avoid the shuffle, regardless of the number of documents. See Sanders,
Schlag and Müller, "Communication efficient algorithms for fundamental big data problems" (2013).
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.llm.batches import resolve_file_system, split_batches
from ambit.llm.dedup.golomb import decode, encode
from ambit.llm.dedup.survivors import with_text_key, dedup_sort_key, store_numbered
from ambit.operators.skew import lookup_join
from ambit.runtime import new_scratch_path, compute_num_tasks
from ambit.sources.files import get_qualified_uri

FINGERPRINTS_PER_REDUCER = 8_000_000
# Partitions beyond this ratio are coalesced, or their messages would be too short to compress.
MAPPERS_PER_REDUCER = 12
# Fingerprint values per document. About one text in this many is a false-positive candidate.
SPARSITY = 512

_MESSAGE_SCHEMA = "sender bigint, owner bigint, code binary, repeats binary"
_REPLY_SCHEMA = "sender bigint, owner bigint, duplicates binary"
_SCREENED_SCHEMA = (
    "doc_id bigint, text_key bigint, text_sha256 string, suspect_text binary"
)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def normalize(text: bytes) -> bytes:
    """Collapse each run of ASCII whitespace into a single space."""
    text = text.translate(_WHITESPACE_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def find_exact_duplicates(docs: DataFrame, sparsity: float = SPARSITY) -> DataFrame:
    """Group documents whose full texts are identical after whitespace normalization.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the group's retained row),
    ``group_size``, ``kept``, the ``text_sha256`` of the normalized text and the ``text_key``
    required by ``select_deduplicated_documents``. ``sparsity`` affects network traffic but never
    the result.

    Each group keeps its smallest id, with nulls last, and exactly one copy of a repeated row. Null
    text is treated as empty. Other columns are ignored. Empty input produces empty output.
    """
    spark, n_docs = docs.sparkSession, docs.count()
    scratch_dir = new_scratch_path(spark, "fingerprints")
    num_reducers = compute_num_tasks(spark, n_docs, FINGERPRINTS_PER_REDUCER)
    range_size = max(math.ceil(n_docs * sparsity / num_reducers), 1)
    exchange = Exchange(get_qualified_uri(spark, scratch_dir), num_reducers, range_size)
    texts = with_text_key(docs).coalesce(MAPPERS_PER_REDUCER * num_reducers)

    sent = texts.mapInArrow(exchange.send, _MESSAGE_SCHEMA)
    sent.write.partitionBy("sender").parquet(f"{scratch_dir}/sent")
    messages = spark.read.schema(_MESSAGE_SCHEMA).parquet(f"{scratch_dir}/sent")
    replies = messages.groupBy("owner").applyInArrow(
        _build_duplicate_replies, _REPLY_SCHEMA
    )
    replies.repartition("sender").write.partitionBy("sender").parquet(
        f"{scratch_dir}/replies"
    )
    screened = store_numbered(texts.mapInArrow(exchange.screen, _SCREENED_SCHEMA))

    candidates = screened.filter(F.isnotnull("suspect_text"))
    grouped = lookup_join(
        candidates.drop("suspect_text"), _verify_candidates(candidates), ["text_sha256"]
    )
    unique = screened.filter(F.isnull("suspect_text")).drop("suspect_text")
    singletons = unique.withColumns(
        {"keeper": dedup_sort_key(), "group_size": F.lit(1).cast("bigint")}
    )
    return grouped.unionByName(singletons).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "serial = keeper.serial AS kept",
        "text_sha256",
        "text_key",
    )


@dataclass(frozen=True)
class Exchange:
    """Map side of the fingerprint exchange, in which each reducer owns ``span`` values."""

    folder: str
    owners: int
    span: int

    def fingerprints(self, texts: Iterable[bytes]) -> np.ndarray:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64)
        return (hashes % np.uint64(self.owners * self.span)).astype(np.int64)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one message per reducer. Locally repeated fingerprints are sent once and flagged."""
        batch_fingerprints = [
            self.fingerprints(map(normalize, batch["text"].to_pylist()))
            for batch in split_batches(batches)
        ]
        if not batch_fingerprints:
            return
        values, counts = np.unique(
            np.concatenate(batch_fingerprints), return_counts=True
        )
        reducer_ids, starts = np.unique(values // self.span, return_index=True)
        yield pa.record_batch(
            {
                "sender": np.full(len(reducer_ids), TaskContext.get().partitionId()),
                "owner": reducer_ids,
                "code": [
                    encode(chunk) for chunk in np.split(values % self.span, starts[1:])
                ],
                "repeats": _pack_bitmaps(counts > 1, starts[1:]),
            }
        )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash every text, and retain the text itself unless it is known to be unique.

        A row that changed partitions after the fingerprints were sent is unknown to its new
        partition. It becomes a candidate, so the result does not depend on stable partitioning.
        """
        unique = np.append(self._unique_fingerprints(), self.owners * self.span)
        for batch in split_batches(batches):
            texts = [normalize(text) for text in batch["text"].to_pylist()]
            values = self.fingerprints(texts)
            is_unique = unique[np.searchsorted(unique, values)] == values
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
                    "suspect_text": pa.array(texts, pa.binary(), mask=is_unique),
                }
            )

    def _unique_fingerprints(self) -> np.ndarray:
        """Return the globally unique fingerprints sent by this partition, in ascending order."""
        unique = [np.empty(0, np.int64)]
        for message, reply in zip(
            self._mail("sent"), self._mail("replies"), strict=True
        ):
            values = decode(message["code"]) + message["owner"] * self.span
            unique.append(values[~_unpack_bitmap(reply["duplicates"], len(values))])
        return np.concatenate(unique)

    def _mail(self, box: str) -> list[dict]:
        fs, path = resolve_file_system(
            f"{self.folder}/{box}/sender={TaskContext.get().partitionId()}"
        )
        if fs.get_file_info(path).type == FileType.NotFound:
            return []
        return (
            pq.read_table(path, filesystem=fs, use_threads=False)
            .sort_by("owner")
            .to_pylist()
        )


def _pack_bitmaps(flags: np.ndarray, split_indices: np.ndarray) -> list[bytes]:
    return [np.packbits(chunk).tobytes() for chunk in np.split(flags, split_indices)]


def _unpack_bitmap(bitmap: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count).view(bool)


def _build_duplicate_replies(messages: pa.Table) -> pa.Table:
    """Build a reducer's reply to each sender: a bitmap of the sender's duplicated fingerprints."""
    chunks = [decode(encoded) for encoded in messages["code"].to_pylist()]
    sizes = [len(chunk) for chunk in chunks]
    is_duplicate = np.concatenate(
        list(map(_unpack_bitmap, messages["repeats"].to_pylist(), sizes))
    )
    values = np.concatenate(chunks)
    order = np.argsort(values)
    matches = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate[order[matches]] = is_duplicate[order[matches + 1]] = True
    duplicates = pa.array(_pack_bitmaps(is_duplicate, np.cumsum(sizes)[:-1]))
    return messages.select(["sender", "owner"]).append_column("duplicates", duplicates)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by their bytes. Partial aggregation combines copies before the shuffle.

    Rows are then joined to their group on SHA-256. A hash collision fails the job instead of
    merging different texts.
    """
    groups = candidates.groupBy("text_sha256", "suspect_text").agg(
        F.min(dedup_sort_key()).alias("keeper"), F.count("*").alias("group_size")
    )
    collision_error = F.raise_error("two different texts have the same SHA-256")
    group_size = F.when(F.count("*") == 1, F.sum("group_size")).otherwise(
        collision_error
    )
    retained_key = F.min("keeper").alias("keeper")
    return groups.groupBy("text_sha256").agg(
        retained_key, group_size.alias("group_size")
    )
