import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ambit.llm import queries
from ambit.llm.dedup import exact, golomb
from ambit.llm.dedup.survivors import (
    with_text_key,
    store_numbered,
    select_deduplicated_documents,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_tuples,
)


def brute_force_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[ \x09-\x0d]+", " ", text or "").encode()].append(doc_id)
    return [
        (
            doc_id,
            min(ids, key=by_id),
            len(ids),
            rank == 0,
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids, key=by_id))
    ]


@given(st.sets(st.integers(0, 2**62), min_size=1))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_encoded_size_is_near_entropy():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 * 600, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < np.log2(600) + 1.6


@pytest.mark.parametrize(
    "sparsity", [exact.SPARSITY, 0.01], ids=["usual", "all_collide"]
)
def test_edge_cases_match_brute_force(spark, sparsity):
    result_df = exact.find_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), sparsity
    )
    assert_rows_equal(result_df.drop("text_key"), brute_force_dedup(EDGE_CASE_ROWS))


def test_skewed_group_above_broadcast_limit(spark, tiny_limits):
    rows = [(i, prose(i % 3 and i % 500, 12), "s") for i in range(900)]
    docs = create_documents_df(spark, rows, 7)
    result_df = exact.find_exact_duplicates(docs)
    expected = brute_force_dedup(rows)
    assert_rows_equal(result_df.drop("text_key"), expected)
    assert_rows_equal(
        select_deduplicated_documents(docs, result_df),
        [rows[row[0]] for row in expected if row[3]],
    )


def test_only_duplicate_candidates_retain_text(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        exact,
        "store_numbered",
        lambda df: captured_dfs.append(df) or store_numbered(df),
    )
    exact.find_exact_duplicates(
        create_documents_df(
            spark, [(i, prose(i % 1_990, 12), "s") for i in range(2_000)]
        )
    )
    candidate_ids = {
        row.doc_id
        for row in captured_dfs[0].filter("suspect_text IS NOT NULL").collect()
    }
    assert (
        candidate_ids >= {*range(10), *range(1_990, 2_000)} and len(candidate_ids) < 40
    )


def test_rows_without_exchange_response_become_candidates(spark, tmp_path):
    keyed_docs = with_text_key(
        create_documents_df(spark, [(i, prose(i, 5), "s") for i in range(9)])
    )
    exchange = exact.Exchange(tmp_path.as_uri(), owners=2, span=1_000)
    schema = "doc_id bigint, text_key bigint, text_sha256 string, suspect_text binary"
    assert (
        keyed_docs.mapInArrow(exchange.screen, schema)
        .filter("suspect_text IS NULL")
        .isEmpty()
    )


def test_dedup_preserves_schema_and_removes_duplicate_rows(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    deduplicated_df = select_deduplicated_documents(
        docs, exact.find_exact_duplicates(docs)
    )
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in brute_force_dedup(EDGE_CASE_ROWS) if row[3]],
    )


def test_distinct_invalid_utf8_texts_are_not_duplicates(spark):
    raw_df = create_df(
        spark, "doc_id bigint, text binary", [(1, b"\xff"), (2, b"\xfe"), (3, b"\xff")]
    )
    result_df = exact.find_exact_duplicates(
        raw_df.selectExpr("doc_id", "string(text) AS text")
    )
    assert dict(collect_tuples(result_df.select("doc_id", "keep_id"))) == {
        1: 1,
        2: 2,
        3: 1,
    }


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert select_deduplicated_documents(
        docs, exact.find_exact_duplicates(docs)
    ).isEmpty()


def test_query_matches_reference_sql(spark, sample_tables):
    result_df = queries.exact_duplicate_groups(spark, sample_tables)
    assert_matches_sql(result_df, queries.EXACT_DUPLICATES_SQL, sample_tables)
