import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ambit.llm import queries
from ambit.llm.mixing import (
    MixTarget,
    sample_documents,
    mix_sources,
    with_source_weights,
)
from ambit.runtime import write_table
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_dicts, collect_tuples

TOKENS = np.array([100, 400, 1_500, 8_000])
SOURCES = ["big"] * 16 + ["middle"] * 3 + [None]
ROWS = [(i, "word " * (i % 7 + 3), SOURCES[i % 20]) for i in range(2_000)]


def compute_mix_weights(spark, target: MixTarget) -> tuple[float, np.ndarray]:
    sources_df = create_df(spark, "tokens bigint", zip(TOKENS.tolist()))
    rows = with_source_weights(sources_df, target).orderBy("tokens").collect()
    exponent = rows[0].exponent
    weights = np.array([row.weight for row in rows])
    assert weights == pytest.approx(TOKENS**exponent / (TOKENS**exponent).sum())
    return exponent, weights


def test_weights_match_target_entropy(spark):
    _, weights = compute_mix_weights(spark, MixTarget(entropy=0.8))
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * math.log(4))


def test_max_epochs_takes_precedence_over_entropy(spark):
    _, weights = compute_mix_weights(
        spark, MixTarget(entropy=0.99, max_epochs=3, budget=0.5)
    )
    assert 3 - 1e-5 < (weights * 0.5 * TOKENS.sum() / TOKENS).max() <= 3


@pytest.mark.parametrize(
    "target, exponent",
    [(MixTarget(), 0), (MixTarget(entropy=0.1), 1), (MixTarget(max_epochs=1), 1)],
)
def test_exponent_boundary_values(spark, target, exponent):
    assert compute_mix_weights(spark, target)[0] == pytest.approx(exponent, abs=1e-6)


def test_sampling_fills_source_budgets_epoch_by_epoch(spark):
    target = MixTarget(entropy=0.9, budget=1.5)
    samples = collect_dicts(
        mix_sources(create_documents_df(spark, ROWS), target).orderBy("position")
    )
    total_budget = 1.5 * sum(len(text.split()) + 1 for _, text, _ in ROWS)
    sample_counts = Counter(sample["document"]["doc_id"] for sample in samples)
    assert len(
        {(sample["document"]["doc_id"], sample["epoch"]) for sample in samples}
    ) == len(samples)
    for source in set(SOURCES):
        source_samples = [
            sample for sample in samples if sample["document"]["source"] == source
        ]
        token_offsets = np.cumsum(
            [0, *(sample["n_tokens"] for sample in source_samples)]
        )
        source_budget = source_samples[0]["weight"] * total_budget
        assert abs(token_offsets[-1] - source_budget) <= 5
        assert [sample["position"] for sample in source_samples] == pytest.approx(
            token_offsets[:-1] / source_budget
        )
        assert np.ptp([sample_counts[row[0]] for row in ROWS if row[2] == source]) == 1
    null_source_samples = [
        sample for sample in samples if sample["document"]["source"] is None
    ]
    epoch0_blocks, epoch1_blocks = (
        [*{s["block"]: 0 for s in null_source_samples if s["epoch"] == epoch}]
        for epoch in (0, 1)
    )
    assert epoch0_blocks != epoch1_blocks and sorted(epoch0_blocks) == sorted(
        epoch1_blocks
    )


def test_sampling_depends_on_seed_not_partitioning(spark, request):
    def collect_samples(num_partitions: int, seed: int) -> list[tuple]:
        mixed_df = mix_sources(
            create_documents_df(spark, ROWS, num_partitions), MixTarget(0.8), seed=seed
        )
        return sorted(collect_tuples(mixed_df.select("document.doc_id", "epoch")))

    baseline = collect_samples(1, seed=0)
    assert baseline != collect_samples(1, seed=1)
    request.getfixturevalue("tiny_limits")
    assert baseline == collect_samples(5, seed=0)


def test_proportional_mix_returns_each_edge_case_row_once(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    assert_rows_equal(
        mix_sources(docs_df, MixTarget(entropy=0)).select("document.*"),
        collect_tuples(docs_df),
    )


@pytest.mark.parametrize(
    "rows, target",
    [
        (ROWS, MixTarget(max_epochs=1, budget=0.6)),
        (ROWS + EDGE_CASE_ROWS, MixTarget(max_epochs=3.5, budget=1.5)),
        (
            [(None, "the same", "s")] * 9 + [(1, "twice", "t")] * 2,
            MixTarget(0, budget=1.5),
        ),
        ([], MixTarget()),
    ],
    ids=["thinned", "repeated", "budget_ends_among_equal_rows", "no_rows"],
)
def test_sample_documents_matches_mix_sources(spark, rows, target):
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    sampled_df = sample_documents(docs_df, target, seed=3)
    assert sampled_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        sampled_df,
        collect_tuples(mix_sources(docs_df, target, seed=3).select("document.*")),
    )


def test_sample_documents_avoids_shuffle(spark, tmp_path, capsys):
    docs_df = write_table(create_documents_df(spark, ROWS), f"{tmp_path}/documents")
    sample_documents(docs_df, MixTarget(entropy=0.9)).explain("formatted")
    plan = capsys.readouterr().out
    assert ") Exchange" not in plan and plan.count("regexp_extract_all") == 1


def test_single_source_with_null_token_counts(spark):
    docs_df = create_documents_df(spark, [(i, None, "s") for i in range(10)])
    assert mix_sources(docs_df, MixTarget(budget=2.5), tokens=F.lit(None)).count() == 25


def test_handles_empty_input_and_rejects_invalid_targets(spark):
    assert mix_sources(create_documents_df(spark, []), MixTarget()).isEmpty()
    for invalid_kwargs in (
        {"entropy": 1.1},
        {"budget": 0},
        {"budget": 2, "max_epochs": 1},
    ):
        with pytest.raises(ValueError, match="must"):
            MixTarget(**invalid_kwargs)


def test_source_mixture_query(spark, sample_tables):
    sources = (
        queries.source_mixture(spark, sample_tables)
        .groupBy("source", "weight")
        .agg(F.max("epoch").alias("last_epoch"))
        .collect()
    )
    assert sum(source.weight for source in sources) == pytest.approx(1)
    assert {source.last_epoch for source in sources} == {0, 1}
