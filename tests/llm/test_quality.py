"""Quality classifier tests. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ambit.llm import quality, queries
from ambit.llm.ngrams import ngram_indicators
from ambit.queries.tables import table
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_dicts, collect_tuples

LABEL_SCHEMA = "doc_id bigint, label int"


def example(seed: int) -> tuple[str, int]:
    words = prose(seed, 20 + seed % 150).split()
    low_quality_texts = {
        0: "!! ".join(words).upper(),
        1: " | ".join(words),
        2: " ".join(word for word in words[:8] for _ in range(9)),
    }
    return low_quality_texts.get(seed % 10, " ".join(words)), int(
        seed % 10 not in low_quality_texts
    )


def fit(
    spark, n_docs: int = 400, partitions: int = 3, **sample_limits
) -> quality.QualityModel:
    doc_ids = range(100, 100 + n_docs)
    docs_df = create_documents_df(
        spark, EDGE_CASE_ROWS + [(i, example(i)[0], "s") for i in doc_ids], partitions
    )
    edge_case_labels = [
        (None, 0),
        (1, None),
        (4, 7),
        (5, 0),
        (5, 1),
        (10, 1),
        (10, 1),
        (11, 1),
        (50, 0),
    ]
    labels_df = create_df(
        spark, LABEL_SCHEMA, edge_case_labels + [(i, example(i)[1]) for i in doc_ids]
    )
    return quality.fit_quality_model(
        with_conflicting_columns(docs_df), labels_df, **sample_limits
    )


@pytest.fixture(scope="module")
def model(spark) -> quality.QualityModel:
    return fit(spark)


def accuracy(model: quality.QualityModel) -> float:
    texts, labels = zip(*map(example, range(5_000, 5_500)))
    return np.mean((model.scores(pa.array(texts)) >= 0.7) == labels)


def test_held_out_accuracy(model):
    assert accuracy(model) >= 0.99


def test_bounded_training_sample_is_independent_of_partitioning(spark, model):
    sample_limits = {"max_examples": 150, "max_indicators": 24_000}
    single_partition_model, multi_partition_model = (
        fit(spark, partitions=n, **sample_limits) for n in (1, 5)
    )
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)
    assert (
        np.count_nonzero(single_partition_model.ratios)
        < np.count_nonzero(model.ratios) / 2
    )
    assert accuracy(single_partition_model) >= 0.95


def test_indicators_do_not_depend_on_neighbouring_rows():
    texts = ["a a", "a b  c ", "", " ", "a b c a b c"]
    row_indices, features = ngram_indicators(pa.array(texts))
    for row_idx, text in enumerate(texts):
        single_row_features = ngram_indicators(pa.array([" ".join(text.split())]))[
            1
        ].tolist()
        assert (
            features[row_indices == row_idx].tolist()
            == single_row_features
            == sorted(set(single_row_features))
        )


def test_coordinate_descent_minimises_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-6)
    monkeypatch.setattr(quality, "MAX_SWEEPS", 3_000)
    rng = np.random.default_rng(0)
    labels = np.arange(60) % 2
    indicators = rng.random((60, 12)) < np.where(
        labels[:, None] == np.arange(12) % 2, 0.8, 0.2
    )
    ratios, weights, bias = quality.fit_nbsvm(
        [*map(np.flatnonzero, indicators)], labels
    )
    neg_counts, pos_counts = (
        1 + indicators[labels == label].sum(axis=0) for label in (0, 1)
    )
    assert ratios[:12] == pytest.approx(
        np.log(pos_counts / pos_counts.sum() * neg_counts.sum() / neg_counts), abs=1e-5
    )
    scaled_features = indicators * ratios[:12]
    scaled_features /= np.sqrt(
        (scaled_features**2).sum(axis=1, keepdims=True) + quality.DAMPING
    )

    def loss(params: np.ndarray) -> float:
        margins = (2 * labels - 1) * (scaled_features @ params[:-1] + params[-1])
        return params @ params / 2 + quality.PENALTY * np.maximum(1 - margins, 0).sum()

    fitted_params = np.append(weights[:12], bias)
    assert all(
        loss(fitted_params) <= loss(fitted_params + rng.normal(0, 0.05, 13))
        for _ in range(500)
    )


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    low_quality_rows = [
        (900, example(900)[0], "s"),
        (901, " | ".join(LONG_TEXT.split()), "s"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + low_quality_rows)
    )
    scores = dict(
        collect_tuples(docs_df.select("text", quality.quality_score(spark, model)))
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""] == model.prior
    assert all(scores[text] < 0.7 for _, text, _ in low_quality_rows)
    assert all(scores[text] >= 0.7 for text in (LONG_TEXT, prose(1, 80), prose(5, 9)))
    expected = [row for row in collect_tuples(docs_df) if scores[row[1]] >= 0.7]
    assert_rows_equal(quality.filter_by_quality(docs_df, model, 0.7), expected)


def test_low_quality_suffix_lowers_long_text_score(model):
    clean_score, noisy_score = model.scores(
        pa.array([LONG_TEXT, f"{LONG_TEXT} {example(0)[0]}"])
    )
    assert noisy_score < clean_score


@pytest.mark.parametrize(
    "labels, score", [([], 1), ([(4, 1)], 1), ([(4, 0), (77, 1)], 0)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    model = quality.fit_quality_model(
        create_documents_df(spark, EDGE_CASE_ROWS[:6]),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    assert model.scores(pa.array(["", "one"])).tolist() == [score, score]


def test_handles_minimal_training_set_and_empty_input(spark):
    labels_df = create_df(spark, LABEL_SCHEMA, [(2, 0), (5, 1)])
    model = quality.fit_quality_model(
        create_documents_df(spark, EDGE_CASE_ROWS[:6]), labels_df
    )
    assert np.isfinite(model.scores(pa.array(["", "One two"]))).all()
    empty_df = create_documents_df(spark, [])
    untrained_model = quality.fit_quality_model(empty_df, labels_df)
    assert quality.filter_by_quality(empty_df, untrained_model, 0.7).isEmpty()


def test_quality_scores_query_does_not_leak_held_out_labels(
    spark, sample_tables, tmp_path
):
    labels_df = table(spark, sample_tables, "labels")
    scores_df = queries.quality_scores(spark, sample_tables).cache()
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2)
        for r in collect_dicts(scores_df)
    )
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.95

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = table(spark, sample_tables, "documents").select("doc_id", "text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        queries.quality_scores(spark, str(tmp_path)), collect_tuples(scores_df)
    )
