import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ambit.llm import in_place
from ambit.llm.dedup.exact import find_exact_duplicates
from ambit.llm.dedup.survivors import select_deduplicated_documents
from ambit.llm.tokens.packing import pack
from ambit.runtime import write_table
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_tuples

ROWS = [(i, "common" if i % 3 == 0 else f"text {i}", "s") for i in range(300)]
EXCLUDED_KEYS = {"common", "absent", *(f"text {i}" for i in range(0, 300, 7))}
EXPECTED_ROWS = [row for row in ROWS if row[1] not in EXCLUDED_KEYS]


@pytest.fixture
def short_lists(tiny_limits, monkeypatch):
    for name, value in {
        "STRETCH_ROWS": 4,
        "VALUES_PER_FOLDER": 3,
        "MAX_READERS": 1,
    }.items():
        monkeypatch.setattr(in_place, name, value)


@pytest.fixture
def stored(spark, tmp_path):
    return write_table(create_documents_df(spark, ROWS), f"{tmp_path}/some documents")


def drop_excluded_keys(df):
    excluded_keys_df = create_df(df.sparkSession, "key string", zip(EXCLUDED_KEYS))
    return in_place.exclude_keys(df, df["text"], excluded_keys_df, len(EXCLUDED_KEYS))


def test_filters_parquet_rows_without_shuffle(stored, short_lists, capsys):
    filtered_df = drop_excluded_keys(stored)
    filtered_df.explain()
    assert (
        "Exchange" not in capsys.readouterr().out
        and filtered_df.dtypes == stored.dtypes
    )
    assert_rows_equal(filtered_df, EXPECTED_ROWS)
    assert_rows_equal(filtered_df.coalesce(1), EXPECTED_ROWS)


def test_exploded_rows_are_filtered_independently(stored, short_lists):
    exploded_df = stored.withColumn("text", F.explode(F.array("text", F.lit("other"))))
    assert_rows_equal(
        drop_excluded_keys(exploded_df),
        EXPECTED_ROWS + [(i, "other", "s") for i in range(300)],
    )


def test_falls_back_to_join_without_direct_parquet_scan(
    spark, stored, short_lists, tmp_path
):
    stored.write.json(f"{tmp_path}/json")
    json_df = spark.read.schema(stored.schema).json(f"{tmp_path}/json")
    union_df = stored.filter("doc_id < 99").union(stored.filter("doc_id >= 99"))
    for df in (
        create_documents_df(spark, ROWS),
        json_df,
        union_df,
        stored.repartition(5),
        stored.distinct(),
    ):
        assert_rows_equal(drop_excluded_keys(df), EXPECTED_ROWS)


def test_missing_lookup_list_fails_job(stored, short_lists, monkeypatch):
    original_write = in_place._write_lists
    monkeypatch.setattr(
        in_place,
        "_write_lists",
        lambda locations, *args: original_write(locations.filter("stretch > 0"), *args),
    )
    with pytest.raises(PythonException):
        drop_excluded_keys(stored).collect()


def test_edge_case_dedup_is_unchanged_with_lookup_lists(spark, tmp_path, request):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS)
    ).selectExpr("*", "1 AS key", "2 AS stretch")
    docs = write_table(docs.withColumn("_metadata", F.lit(3)), f"{tmp_path}/documents")
    duplicate_groups = find_exact_duplicates(docs)
    expected = collect_tuples(select_deduplicated_documents(docs, duplicate_groups))
    request.getfixturevalue("short_lists")
    assert_rows_equal(select_deduplicated_documents(docs, duplicate_groups), expected)


def test_row_lookup_is_independent_of_partitioning_and_order(stored, short_lists):
    key = in_place.row_index(stored).alias("key")
    value = F.when(F.col("doc_id") % 5 > 0, F.col("doc_id") + 2**62).alias("value")
    lookup_df = stored.select(in_place.row_chunk_id(stored), key, value)
    lookup_col = in_place.lookup_row_values(stored, key, lookup_df, len(ROWS))
    expected = [(i, i + 2**62 if i % 5 else None) for i in range(300)]
    for df in (stored, stored.coalesce(1).sortWithinPartitions("text")):
        assert_rows_equal(df.select("doc_id", lookup_col), expected)


def test_packing_does_not_shuffle_chunks(spark, short_lists, capsys):
    rows = [(i // 2, 0, 1 + i // 2 % 10, f"piece {i}") for i in range(200)]
    packed_df = pack(
        create_df(spark, "doc_id bigint, piece int, length bigint, place string", rows),
        10,
    )
    packed_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), rows)
    token_positions = packed_df.selectExpr(
        "sequence_id", "explode(sequence(offset, offset + length - 1))"
    )
    assert_rows_equal(
        token_positions,
        [
            (sequence_id, position)
            for sequence_id in range(110)
            for position in range(10)
        ],
    )
