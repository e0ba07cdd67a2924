import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from ambit.llm import queries
from ambit.llm.dedup import simhash
from ambit.llm.dedup.components import connected_components
from ambit.llm.dedup.survivors import select_deduplicated_documents
from ambit.queries.tables import table
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_tuples


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \x09-\x0d]+", lowercase_text)
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def find_hamming_pairs(fingerprints, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_near_dedup(rows) -> list[tuple]:
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    doc_fingerprints.sort(key=lambda pair: by_id(pair[0]))
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = find_connected_components(fingerprints, find_hamming_pairs(fingerprints, 3))
    components = [
        [pair for pair in doc_fingerprints if roots[pair[1]] == root]
        for root in set(roots.values())
    ]
    return [
        (doc_id, fingerprint, component[0][0], len(component), rank == 0)
        for component in components
        for rank, (doc_id, fingerprint) in enumerate(component)
    ]


@given(st.text("aAbÉé \t\n\x0b\x1c\xa0😀"), st.integers(1, 4))
def test_fingerprint_matches_reference(text, shingle_size):
    assert simhash.fingerprint(text.encode(), shingle_size) == signed(
        reference_simhash(text, shingle_size)
    )


def test_near_dedup_matches_brute_force_on_edge_cases(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + i, f"{prose(7, 600)} {prose(i, i)}", "s") for i in range(40)
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    actual_df = simhash.find_near_duplicates(docs_df)
    expected = brute_force_near_dedup(rows)
    assert_rows_equal(
        actual_df.drop("text_key"),
        [(i, signed(fingerprint), *rest) for i, fingerprint, *rest in expected],
    )
    deduped_df = select_deduplicated_documents(docs_df, actual_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[-1]]
    )


def make_fingerprints() -> set[int]:
    """Generate random walks with step sizes near each tested radius, plus one dense cluster."""
    rng = random.Random(0)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    dense_cluster = (
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for _ in range(300)
    )
    return set(map(signed, fingerprints.union(dense_cluster)))


@pytest.mark.parametrize(
    "radius, cell", [(0, 99), (1, 999), (2, 999), (3, 20_000), (4, 10**6)]
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, radius, cell
):
    monkeypatch.setattr(simhash, "CELL_VARIANTS", cell)
    fingerprints = make_fingerprints()
    edges = collect_tuples(
        simhash.build_similarity_edges(
            create_df(spark, "fingerprint bigint", zip(fingerprints)), radius
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, radius)
    )


def test_components_of_chain_and_star_exceeding_task_edge_limit(spark, monkeypatch):
    monkeypatch.setattr("ambit.llm.dedup.components.LINKS_PER_TASK", 40)
    chain = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (-5, -6),
    ]
    actual_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert dict(collect_tuples(actual_df)) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_simhash_groups_query(spark, sample_tables):
    expected = brute_force_near_dedup(
        collect_tuples(table(spark, sample_tables, "documents"))
    )
    actual_df = queries.simhash_groups(spark, sample_tables)
    assert_rows_equal(
        actual_df,
        [(i, f"{fingerprint:016x}", *rest) for i, fingerprint, *rest in expected],
    )
