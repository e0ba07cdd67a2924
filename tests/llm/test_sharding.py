import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ambit.llm import queries
from ambit.llm.sharding import assign_shards, write_shards
from ambit.queries.tables import table
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples


def brute_force_sharding(rows, num_shards: int) -> list[tuple]:
    doc_sizes = [(row[0], len((row[1] or "").encode()) + 16) for row in rows]
    total_bytes = sum(size for _, size in doc_sizes)
    offset = 0
    shard_row_counts = Counter()
    assignments = []
    for doc_id, size in sorted(
        doc_sizes, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    ):
        shard = (2 * offset + size) * num_shards // (2 * total_bytes)
        assignments.append((doc_id, size, offset, shard, shard_row_counts[shard]))
        offset += size
        shard_row_counts[shard] += 1
    return assignments


@pytest.mark.parametrize("shards", [1, 7, 1_000])
def test_assign_shards_matches_brute_force_on_edge_cases(spark, shards):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    sharded_df = assign_shards(docs_df, shards)
    assert sharded_df.select("document.*").dtypes == docs_df.dtypes
    assert_rows_equal(
        sharded_df.select("document.doc_id", *sharded_df.columns[1:]),
        brute_force_sharding(EDGE_CASE_ROWS, shards),
    )


def test_written_shards_are_balanced_despite_skew(spark, tmp_path):
    rows = [
        (i**3, prose(i % 3 and i, 20 + (i % 3 and i % 50)), "s") for i in range(3_000)
    ]
    write_shards(
        assign_shards(create_documents_df(spark, rows), 5), f"{tmp_path}/shards"
    )
    paths = sorted(tmp_path.glob("shards/shard=*/segment=0/*.parquet"))
    shards = [spark.read.parquet(str(path)).collect() for path in paths]
    assert [tuple(row.document) for shard in shards for row in shard] == rows
    shard_sizes = [sum(row.size for row in shard) for shard in shards]
    max_doc_size = max(row.size for shard in shards for row in shard)
    assert len(shard_sizes) == 5 and all(
        abs(size - sum(shard_sizes) / 5) <= max_doc_size for size in shard_sizes
    )


def test_large_shard_is_split_by_max_file_size(spark, tmp_path):
    rows = [(i, "x" * 84, "s") for i in range(1_000)]
    write_shards(
        assign_shards(create_documents_df(spark, rows), 2), f"{tmp_path}/shards", 20_000
    )
    segments = [
        pq.read_table(path) for path in sorted(tmp_path.glob("shards/*/*/*.parquet"))
    ]
    assert [len(segment) for segment in segments] == [200, 200, 100, 100, 200, 200]
    assert [
        tuple(row.values())
        for segment in segments
        for row in segment["document"].to_pylist()
    ] == rows


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(create_documents_df(spark, []), 0)


def test_balanced_shards_query(spark, sample_tables):
    text_by_id = dict(
        collect_tuples(
            table(spark, sample_tables, "documents").select("doc_id", "text")
        )
    )
    expected = [
        (
            doc_id,
            size,
            zlib.crc32(text_by_id[doc_id].encode()),
            "bytes",
            shard,
            slot,
            None,
            offset,
        )
        for doc_id, size, offset, shard, slot in brute_force_sharding(
            text_by_id.items(), 40
        )
    ]
    assert_rows_equal(queries.balanced_shards(spark, sample_tables), expected)
