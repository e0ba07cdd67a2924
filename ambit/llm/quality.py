"""Document quality classifier: a support vector machine with Naive Bayes features (NBSVM).

N-gram indicators are scaled by the log-count ratio of the two classes (Wang and Manning 2012) and
L2-normalized. A linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al. 2008),
and its margin is calibrated to a probability by a sigmoid fit on out-of-fold margins (Platt 1999).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambit.llm.batches import (
    broadcast_model,
    document_id,
    split_batches,
    text_bytes,
    slice_by_bytes,
)
from ambit.llm.ngrams import N_FEATURES, ngram_indicators
from ambit.runtime import materialize

SLICE_BYTES = 1 << 20
SMOOTHING = 1.0
# Added to the squared norm of the feature vector to avoid overconfident scores on short texts.
DAMPING = 25.0
PENALTY = 1.0
MAX_SWEEPS = 30
TOLERANCE = 0.05
N_FOLDS = 3
EXCERPT_WORDS = (2, 4, 8, 16, 32)


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights (16 MB in total), plus Platt scaling parameters.

    A text with no known features scores the ``prior``, the fraction of documents with label 1.
    """

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each UTF-8 text."""
        row_ids, features = ngram_indicators(texts)
        values = self.ratios[features].astype(np.float64)
        squared_norms = np.bincount(row_ids, values * values, len(texts))
        sums = np.bincount(row_ids, values * self.weights[features], len(texts))
        probs = _sigmoid(
            self.slope * sums / np.sqrt(squared_norms + DAMPING) + self.intercept
        )
        return np.where(squared_norms > 0, probs, self.prior)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_indicators: int = 16_000_000,
) -> QualityModel:
    """Train on the full ``text`` of documents whose ``doc_id`` has a ``label`` of 0 or 1.

    The training set is sampled deterministically by id hash, up to ``max_examples`` documents and
    ``max_indicators`` n-grams in total, with half of each limit allotted to each class. It is
    augmented with a short excerpt of each document so that length does not become a signal. Scores
    are adjusted to the class priors of all labelled documents.

    Null ids, other labels and ids with conflicting labels are dropped. Duplicate ids resolve to the
    lexicographically smallest text, and null text is treated as empty. If either class has no
    examples, the model is constant: every text scores 0 if only label 0 was seen, and 1 otherwise.
    """
    valid_labels = materialize(
        labels.filter(F.col("label").isin(0, 1))
        .groupBy(document_id())
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select(document_id()).distinct(), "doc_id", "left_semi")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("lot"))
    )
    totals = dict(valid_labels.groupBy("label").count().collect())
    examples = _sample(docs, valid_labels, max_examples // 2, max_indicators // 2)
    classes = examples["label"].to_numpy()
    if len(set(classes)) < 2:
        zeros = np.zeros(N_FEATURES, np.float32)
        return QualityModel(zeros, zeros, 0.0, 0.0, float(list(totals) != [0]))

    rows = np.concatenate(
        [examples[name].to_numpy() for name in ("features", "excerpt")]
    )
    folds = np.tile(np.arange(len(classes)) % N_FOLDS, 2)
    classes = np.tile(classes, 2)
    margins = np.zeros(len(rows))
    for fold in range(N_FOLDS):
        held_out = folds == fold
        ratios, weights, bias = fit_nbsvm(rows[~held_out], classes[~held_out])
        margins[held_out] = [
            _damped_normalize(ratios[row]) @ weights[row] + bias
            for row in rows[held_out]
        ]
    ratios, weights, bias = fit_nbsvm(rows, classes)
    slope, intercept = _fit_sigmoid(margins, classes)
    intercept += np.log(totals[1] / totals[0]) - np.log(
        classes.sum() / (1 - classes).sum()
    )
    prior = totals[1] / (totals[0] + totals[1])
    return QualityModel(ratios, weights, slope, slope * bias + intercept, prior)


def quality_score(
    spark: SparkSession, model: QualityModel, text: str | Column = "text"
) -> Column:
    """Return the probability of label 1 for the full text. Null and blank texts get the prior."""
    bc_model = broadcast_model(spark, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            bc_model.value.scores(texts[rows])
            for rows in slice_by_bytes(texts, SLICE_BYTES)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return score(text_bytes(text))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving duplicates and all columns."""
    return docs.filter(quality_score(docs.sparkSession, model) >= threshold)


def _sample(
    docs: DataFrame, labels: DataFrame, n_rows: int, n_indicators: int
) -> pa.Table:
    """Sample ``label``, ``features`` and ``excerpt`` rows. Only sampled texts are shuffled."""
    negatives, positives = (
        labels.filter(labels.label == label).orderBy("lot").limit(n_rows)
        for label in (0, 1)
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SLICE_BYTES):
            excerpts = pa.array([_excerpt(text) for text in batch["text"].to_pylist()])
            features = {
                "features": _to_feature_lists(batch["text"]),
                "excerpt": _to_feature_lists(excerpts),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("lot", "label")} | features
            )

    featurized = materialize(
        docs.select(document_id(), text_bytes())
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("lot", "label")
        .agg(F.min("text").alias("text"))
        .mapInArrow(
            featurize, "lot bigint, label int, features array<int>, excerpt array<int>"
        )
    )
    running_total = F.sum(F.size("features")).over(
        Window.partitionBy("label").orderBy("lot")
    )
    within_limit = featurized.select("lot", running_total.alias("so_far")).filter(
        F.col("so_far") <= n_indicators
    )
    examples = featurized.join(F.broadcast(within_limit), "lot", "left_semi").toArrow()
    examples = examples.sort_by([("label", "ascending"), ("lot", "ascending")])
    pa.default_memory_pool().release_unused()
    return examples


def _excerpt(text: bytes) -> bytes:
    words = text.split()
    middle = len(words) // 2
    length = EXCERPT_WORDS[len(text) % len(EXCERPT_WORDS)]
    return b" ".join(words[middle : middle + length])


def _to_feature_lists(texts: pa.Array) -> pa.ListArray:
    row_ids, features = ngram_indicators(texts)
    offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, features)


def log_count_ratios(rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of class 1 to class 0, or 0 if unseen."""
    counts = np.zeros((2, N_FEATURES), np.float32)
    for features, label in zip(rows, classes):
        counts[label, features] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + SMOOTHING
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    ratios = np.zeros(N_FEATURES, np.float32)
    ratios[seen] = log_probs[1] - log_probs[0]
    return ratios


def fit_nbsvm(
    rows: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit ratios, weights and bias. Each step solves exactly for one example's dual variable."""
    ratios = log_count_ratios(rows, classes)
    examples = [
        (row, _damped_normalize(ratios[row]), 2 * int(label) - 1)
        for row, label in zip(rows, classes)
    ]
    hessian_diag = [float(values @ values) + 1 for _, values, _ in examples]
    weights = np.zeros(N_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    shuffle = np.random.default_rng(0).permutation
    for _ in range(MAX_SWEEPS):
        max_step = 0.0
        for i in shuffle(len(examples)).tolist():
            features, values, sign = examples[i]
            gradient = sign * (float(weights.take(features) @ values) + bias) - 1
            unclipped = duals[i] - gradient / hessian_diag[i]
            step = min(max(unclipped, 0.0), PENALTY) - duals[i]
            if step:
                duals[i] += step
                weights[features] += sign * step * values
                bias += sign * step
                max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return ratios, weights, bias


def _damped_normalize(values: np.ndarray) -> np.ndarray:
    return values / np.sqrt(values @ values + DAMPING)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_sigmoid(margins: np.ndarray, classes: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. A weak (4, 0) prior stabilizes small samples."""
    inputs = np.stack([margins, np.ones(len(margins))])
    prior_mean = np.array([4.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(coefs @ inputs)
        hessian = inputs * probs * (1 - probs) @ inputs.T + np.eye(2)
        coefs -= np.linalg.solve(
            hessian, inputs @ (probs - classes) + coefs - prior_mean
        )
    return float(coefs[0]), float(coefs[1])
