import io
import json
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ambit.llm import queries
from ambit.llm.tokens import frames, patterns
from ambit.llm.tokens.encoder import Encoder
from ambit.llm.tokens.files import read_token_files, write_token_files
from ambit.llm.tokens.packing import assemble_sequences, tokenize_and_split, pack
from ambit.queries.tables import table
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_dicts, collect_tuples

TEXT_FRAGMENTS = [*" \n\t.,a'sZ9é中😀\xa0\x85 　", "  ", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder()


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", None, False, False).ids, 0], "<u4"
    )


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array([b"", *map(str.encode, texts)])[1:])
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()))
def test_per_word_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [plain_ids(text).tolist() for text in texts]


def test_full_cache_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr("ambit.llm.tokens.encoder.MEMORY_BYTES", 2_000)
    small_cache_encoder = Encoder()
    for text in (prose(seed, 700) for seed in range(4)):
        assert encode_texts(small_cache_encoder, [text]) == [plain_ids(text).tolist()]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = [prose(0, 50), " ", "A.b"]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encode_texts(Encoder(path, end_id=7), texts) == expected


def count_planned_chunks(plan: list[patterns.Pattern]) -> Counter:
    chunk_counts = Counter()
    for runs, repeats in plan:
        for length, count in runs:
            chunk_counts[length] += count * repeats
    return chunk_counts


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_plan_packs_all_chunks_within_capacity(counts):
    plan = patterns.plan_sequences(np.array([0, *counts]))
    assert count_planned_chunks(plan) == Counter(dict(enumerate(counts, start=1)))
    assert all(
        sum(length * count for length, count in runs) <= len(counts) for runs, _ in plan
    )


def test_least_squares_finds_optimal_packing_missed_by_best_fit():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 35, 25, 36, 32]] = 1_000, 1_000, 1_000, 500, 1_000
    assert (
        sum(pattern.repeats for pattern in patterns.plan_sequences(histogram)) == 1_500
    )


def assert_valid_sequences(chunks: list[dict], capacity: int) -> dict[int, list[dict]]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        preceding_chunks = sequences[chunk["sequence_id"]]
        assert (
            chunk["offset"]
            == sum(c["length"] for c in preceding_chunks)
            <= capacity - chunk["length"]
        )
        preceding_chunks.append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        len(sequences)
        <= 1 + 1.005 * sum(chunk["length"] for chunk in chunks) / capacity
    )
    return sequences


def reference_chunks(rows, tokenize, capacity: int):
    for doc_id, text, *_ in rows:
        token_ids = tokenize(text)
        end_offsets = range(
            (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
        )
        for chunk_idx, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, chunk_idx, start, end - start, token_ids[start:end].tobytes()


def test_packing_handles_edge_case_rows(spark, plain_ids):
    rows = EDGE_CASE_ROWS + [(100 + i, "a" + " a" * i, "s") for i in range(300)]
    packed_df = pack(
        tokenize_and_split(
            with_conflicting_columns(create_documents_df(spark, rows)), Encoder(), 128
        ),
        128,
    ).cache()
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), reference_chunks(rows, plain_ids, 128)
    )
    sequences = assert_valid_sequences(collect_dicts(packed_df), 128)
    expected = {
        sequence_id: b"".join(c["ids"] for c in chunks)
        for sequence_id, chunks in sequences.items()
    }
    assert (
        dict(collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids")))
        == expected
    )
    assert pack(packed_df, 128).dtypes == packed_df.dtypes


@pytest.mark.parametrize("length", [None, 0, 9])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack(
            create_df(
                spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)]
            ),
            8,
        )


def test_packed_pieces_query(spark, sample_tables, plain_ids):
    packed_df = queries.packed_pieces(spark, sample_tables)
    expected_chunks = reference_chunks(
        collect_tuples(table(spark, sample_tables, "documents")), plain_ids, 2048
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*c[:4], zlib.crc32(c[4])) for c in expected_chunks],
    )
    assert_valid_sequences(collect_dicts(packed_df), 2048)


def expected_stored_documents(rows, tokenize):
    offset = 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (by_id(row[0]), (row[1] or "").encode())
    ):
        token_ids = tokenize(text)
        yield doc_id, offset, len(token_ids), token_ids.tobytes()
        offset += len(token_ids)


def test_token_files_round_trip_edge_case_rows(spark, plain_ids, tmp_path):
    rows = EDGE_CASE_ROWS + [(i, prose(i, i), "s") for i in range(20, 90)]
    output_dir = f"{tmp_path}/a b"
    write_token_files(
        with_conflicting_columns(create_documents_df(spark, rows)),
        Encoder(),
        output_dir,
        file_tokens=2_000,
    )
    expected = list(expected_stored_documents(rows, plain_ids))
    assert len(list(Path(output_dir).glob("*.zst"))) > 4
    (Path(output_dir) / "tokens-left-by-a-lost-task.zst").write_bytes(b"cut off")
    assert_rows_equal(read_token_files(spark, output_dir), expected)
    requested_ids_df = create_df(
        spark, "doc_id bigint", zip([1, 11, 11, 55, 12_345, None])
    )
    expected_subset = [row for row in expected if row[0] in (1, 11, 55)]
    assert_rows_equal(
        read_token_files(spark, output_dir, requested_ids_df), expected_subset
    )
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, rows), Encoder(), output_dir)


def test_token_files_support_ids_above_uint16_and_detect_corruption(
    spark, encoder, tmp_path
):
    output_dir = tmp_path / "tokens"
    vocabulary = json.loads(encoder.definition)["model"]["vocab"]
    write_token_files(
        create_documents_df(spark, [(1, "a", "s")]),
        Encoder(end_id=70_000),
        str(output_dir),
    )
    (row,) = read_token_files(spark, str(output_dir)).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [vocabulary["a"], 70_000]
    (token_file,) = output_dir.glob("*.zst")
    token_file.write_bytes(token_file.read_bytes().replace(row.ids, bytes(8)))
    with pytest.raises(PythonException, match="does not match its checksum"):
        read_token_files(spark, str(output_dir)).collect()


def test_frames_are_independent_and_readable_by_plain_zstandard():
    stream = io.BytesIO()
    token_ids = [np.arange(n, 3 * n) for n in (400, 1, 90)]
    frames.write_frames(stream, zip([5, 6, None], token_ids), width=2, level=3)
    data = stream.getvalue()
    decompressed = (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )
    assert decompressed == np.concatenate(token_ids).astype("<u2").tobytes()

    # Deliberately corrupt the first frame; later frames should remain readable.
    reader = frames.FrameReader(io.BytesIO(bytes(30) + data[30:]))
    assert reader.doc_ids == [5, 6, None]
    ((doc_idx, actual_ids),) = reader.read(np.array([2]))
    assert (doc_idx, actual_ids.tolist()) == (2, token_ids[2].tolist())
    with pytest.raises(frames.CorruptTokenFile, match="frame 0"):
        list(reader.read(np.array([0])))
    for truncated in (b"", data[:-1], data[-20:]):
        with pytest.raises(frames.CorruptTokenFile):
            frames.FrameReader(io.BytesIO(truncated))


def test_token_file_contents_query(spark, sample_tables, plain_ids):
    stored_docs = expected_stored_documents(
        collect_tuples(table(spark, sample_tables, "documents")), plain_ids
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in stored_docs]
    assert_rows_equal(queries.token_file_contents(spark, sample_tables), expected)


def test_handles_empty_input(spark, tmp_path):
    assert pack(
        tokenize_and_split(create_documents_df(spark, []), Encoder(), 8), 8
    ).isEmpty()
    write_token_files(create_documents_df(spark, []), Encoder(), f"{tmp_path}/tokens")
    assert read_token_files(spark, f"{tmp_path}/tokens").isEmpty()
