"""Write a corpus as seekable token files, and read back all or some of its documents.

Tasks write directly to the output folder, using unique file names per attempt. Spark then commits a
Parquet ``manifest`` of the files. Readers rely only on the manifest, so orphaned files from failed
tasks are never read. The folder may be on any file system that pyarrow supports.
"""

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.llm.batches import (
    build_binary_array,
    broadcast_model,
    document_id,
    resolve_file_system,
    split_batches,
    text_bytes,
)
from ambit.llm.prefix_sums import with_prefix_sums
from ambit.llm.tokens.encoder import ID_TYPE, Encoder
from ambit.llm.tokens.frames import FrameReader, write_frames
from ambit.runtime import materialize, compute_num_tasks
from ambit.sources.files import exists, get_qualified_uri

FILE_TOKENS = 1 << 27
FILE_DOCUMENTS = 1 << 17
BATCH_TOKENS = 1 << 21

_WRITE_RESULT_SCHEMA = (
    "part bigint, number bigint, file string, n_tokens bigint, doc_ids array<bigint>"
)
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, doc_ids array<bigint>"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    file_tokens: int = FILE_TOKENS,
    compression_level: int = 3,
) -> None:
    """Tokenize whole texts and write them to files, sorted by ``doc_id`` in manifest order.

    ``folder`` must not exist. A file rolls over at the first document boundary at or beyond
    ``file_tokens``. A null or empty text is stored as just the end id. Rows with duplicate ids are
    all stored, ordered by text, and null ids sort last. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    uri = get_qualified_uri(spark, folder)
    encoder_bc = broadcast_model(spark, encoder)

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in split_batches(batches):
            ids, offsets = encoder_bc.value.encode(batch["text"])
            yield from zip(batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(uri)
        partition_id = TaskContext.get().partitionId()
        for file_idx, documents in enumerate(
            _chunk_by_tokens(tokenize(batches), file_tokens)
        ):
            fs.create_dir(path)
            file_name = f"tokens-{partition_id:06}-{file_idx:04}-{uuid.uuid4().hex}.zst"
            id_width = 2 if encoder_bc.value.largest_id < 1 << 16 else 4
            with fs.open_output_stream(
                f"{path}/{file_name}", None, buffer_size=1 << 20
            ) as stream:
                doc_ids, n_tokens = write_frames(
                    stream, documents, id_width, compression_level
                )
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "number": [file_idx],
                    "file": [file_name],
                    "n_tokens": [n_tokens],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                }
            )

    sort_key = F.col("doc_id").asc_nulls_last()
    texts = docs.select(document_id(), text_bytes())
    sorted_df = texts.repartitionByRange(sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    files_df = materialize(sorted_df.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA))
    manifest = with_prefix_sums(files_df, {"start": F.col("n_tokens")}, ["number"])
    manifest.select("file", "start", "n_tokens", "doc_ids").write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read the stored documents, optionally only those whose ``doc_id`` is in ``doc_ids_df``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers. Only the files and frames of the requested documents are
    read, and a frame checksum mismatch fails the job.
    """
    uri = get_qualified_uri(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    if doc_ids_df is None:
        requests = manifest.select(
            "file", "start", F.lit(None).cast("array<int>").alias("frames")
        )
    else:
        frames = manifest.select(
            "file", "start", F.posexplode("doc_ids").alias("frame", "doc_id")
        )
        requests = (
            frames.join(doc_ids_df.select(document_id()).distinct(), "doc_id")
            .groupBy("file", "start")
            .agg(F.collect_list("frame").alias("frames"))
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(uri)
        for request in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with fs.open_input_file(f"{path}/{request['file']}") as stream:
                yield from _read_document_batches(
                    FrameReader(stream), request["frames"], request["start"]
                )

    n_tasks = compute_num_tasks(spark, manifest.count(), rows_per_task=1)
    return requests.repartitionByRange(n_tasks, "start").mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _chunk_by_tokens(
    documents: Iterator[tuple], n_tokens: int
) -> Iterator[Iterator[tuple]]:
    """Lazily chunk a stream of (key, token ids). Each chunk must be consumed before the next."""

    def iter_chunk(first: tuple) -> Iterator[tuple]:
        remaining = n_tokens
        for document in itertools.islice(
            itertools.chain([first], documents), FILE_DOCUMENTS
        ):
            yield document
            if (remaining := remaining - len(document[1])) <= 0:
                return

    return map(iter_chunk, documents)


def _read_document_batches(
    reader: FrameReader, frames: list | None, start: int
) -> Iterator[pa.RecordBatch]:
    frames = np.arange(len(reader.doc_ids)) if frames is None else np.sort(frames)
    for chunk in _chunk_by_tokens(reader.read(frames), BATCH_TOKENS):
        frame_indices, ids = map(list, zip(*chunk))
        offsets = np.cumsum([0, *map(len, ids)])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    [reader.doc_ids[i] for i in frame_indices], pa.int64()
                ),
                "start": start + reader.token_starts[frame_indices],
                "n_tokens": np.diff(offsets),
                "ids": build_binary_array(np.concatenate(ids, dtype=ID_TYPE), offsets),
            }
        )
