"""Score document toxicity with a text CNN and apply per-language rejection thresholds.

The score depends only on the text. Classifier accuracy varies by language, so the rejection
threshold is tuned separately for each language.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, create_map, lit

from tillwatch.llm import arrays, sampling, text_cnn
from tillwatch.llm.rows import (
    evaluated_once,
    to_keyed_rows,
    restore_columns,
    text_or_empty,
)
from tillwatch.llm.text_cnn import Network, Tokens, sigmoid

_NUM_FOLDS = 3
_NUM_MINHASHES = 4
_DEFAULT_THRESHOLD = 0.5
_CANDIDATE_THRESHOLDS = np.linspace(0.2, 0.9, 15)
# At this many toxic examples, a language's best threshold and the default are weighted equally.
_THRESHOLD_PRIOR_EXAMPLES = 20


class ToxicityModel(NamedTuple):
    """A fitted model. The score is the sigmoid of ``slope * logit + intercept``."""

    network: Network | None
    slope: float
    intercept: float
    thresholds: dict[str, float]


def _fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that calibrate logits to probabilities (Platt, 1999)."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    weighted_inputs = inputs.T * weights / weights.mean()
    # Use an upper bound on the Hessian of the loss so that updates cannot overshoot.
    step_matrix = (
        np.linalg.inv(weighted_inputs @ inputs / 4 + 1e-6 * np.eye(2)) @ weighted_inputs
    )
    coefficients = np.zeros(2)
    for _ in range(1_000):
        coefficients -= step_matrix @ (sigmoid(inputs @ coefficients) - targets)
    return coefficients


def _tune_threshold(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the F1-optimal threshold, shrunk towards the default when positives are scarce."""
    weighted_rejections = (scores >= _CANDIDATE_THRESHOLDS[:, None]) * weights
    f1 = (
        2
        * (weighted_rejections @ labels)
        / np.maximum(weighted_rejections.sum(axis=1) + weights @ labels, 1)
    )
    best_threshold = np.median(_CANDIDATE_THRESHOLDS[f1 == f1.max()])
    data_weight = labels.sum() / (labels.sum() + _THRESHOLD_PRIOR_EXAMPLES)
    return float(data_weight * best_threshold + (1 - data_weight) * _DEFAULT_THRESHOLD)


def _deduplicate_by_minhash(tokens: Tokens, labels: np.ndarray) -> np.ndarray:
    """Return the indices of texts that share no MinHash with an earlier text of the same label.

    Near-duplicates of a toxic text would otherwise make its benign words look predictive.
    """
    signatures = tokens.min_hashes(_NUM_MINHASHES)
    first_indices = (
        np.unique(hashes ^ labels.astype(np.uint64), return_index=True)[1]
        for hashes in signatures.T
    )
    return reduce(np.intersect1d, first_indices)


def _held_out_logits(
    tokens: Tokens,
    labels: np.ndarray,
    train_indices: np.ndarray,
    held_out_indices: np.ndarray,
) -> np.ndarray:
    network = text_cnn.train(tokens, labels, train_indices)
    return np.concatenate(
        [network.logits(batch) for batch in tokens.in_batches(held_out_indices)]
    )


def fit_sample(tokens: Tokens, sample: pa.Table) -> ToxicityModel:
    """Fit a model on pre-shuffled texts and their ``toxic``, ``lang`` and ``weight`` columns.

    Platt scaling and the per-language thresholds are fitted on out-of-fold logits.
    """
    all_labels = sample["toxic"].to_numpy()
    indices = _deduplicate_by_minhash(tokens, all_labels)
    labels = all_labels[indices]
    weights = sample["weight"].to_numpy()[indices]
    if np.bincount(labels, minlength=2).min() < _NUM_FOLDS:
        negative_weight, positive_weight = np.bincount(labels, weights, minlength=2) + 1
        return ToxicityModel(
            None, 0.0, float(np.log(positive_weight / negative_weight)), {}
        )

    fold_ids = sampling.assign_folds(labels, _NUM_FOLDS)
    logits = np.empty(len(indices))
    for fold in range(_NUM_FOLDS):
        held_out = fold_ids == fold
        logits[held_out] = _held_out_logits(
            tokens, all_labels, indices[~held_out], indices[held_out]
        )

    slope, intercept = _fit_platt_scaling(logits, labels, weights).tolist()
    scores = sigmoid(slope * logits + intercept)
    languages = np.array(sample["lang"].to_pylist(), object)[indices]
    thresholds = {
        language: _tune_threshold(
            *(values[languages == language] for values in (scores, labels, weights))
        )
        for language in sorted(set(languages[labels == 1]) - {None})
    }
    return ToxicityModel(
        text_cnn.train(tokens, all_labels, indices), slope, intercept, thresholds
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    max_bytes: int = 48 << 20,
) -> ToxicityModel:
    """Train a model on ``text`` and ``lang`` from ``docs`` and ``toxic`` from ``labels``.

    The training sample has at most ``max_rows`` untruncated texts and ``max_bytes`` in total,
    stratified evenly by language and label. Null IDs and null labels are ignored, and an ID with
    multiple labels is toxic if any of them is. If either class has fewer than three examples, no
    network is trained: every text scores the smoothed toxic base rate, and none is rejected.
    """
    is_toxic = F.max(col("toxic").cast("boolean")).cast("int").alias("toxic")
    doc_labels = labels.groupBy("doc_id").agg(is_toxic).dropna()
    eligible = sampling.build_sampling_frame(docs, "lang").join(doc_labels, "doc_id")
    strata = ["lang", "toxic"]
    sample = sampling.sample_stratified_texts(
        docs, eligible, strata, max_rows, max_bytes
    )
    chunks = sample["text"].chunks
    sample = sample.drop_columns("text")
    # All columns share the same Arrow buffers, so copy the rest to let the text memory be freed.
    sample = pa.table(sample.to_pydict(), schema=sample.schema)
    tokens = Tokens.of_many(chunks.pop(0) for _ in range(len(chunks)))
    pa.default_memory_pool().release_unused()
    return fit_sample(tokens, sample)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each document, without a shuffle.

    Adds or overwrites two columns on ``docs`` (``doc_id``, ``text``, ``lang``): ``score``, the
    probability that the text is toxic, and ``rejected``, true when the score is at or above the
    language's threshold. The threshold is 0.5 for a null language or one with no toxic examples.
    Null text is scored as empty text. Duplicate rows are kept, and empty input gives empty output.
    """
    if model.network is None:
        base_rate = lit(float(sigmoid(model.intercept)))
        return restore_columns(
            docs, to_keyed_rows(docs), score=base_rate, rejected=lit(False)
        )
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.network.plain_arrays()
    )
    slope, intercept = model.slope, model.intercept

    @evaluated_once
    @arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = Network.of(*broadcast_weights.value)

        def predict_chunk(chunk: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(slope * network.logits(Tokens.of(chunk)) + intercept)
            )

        for texts in batches:
            yield arrays.apply_in_chunks(predict_chunk, texts)

    threshold = lit(_DEFAULT_THRESHOLD)
    if model.thresholds:
        threshold_map = create_map(
            *(lit(item) for pair in model.thresholds.items() for item in pair)
        )
        threshold = coalesce(threshold_map[col("rest.lang")], threshold)
    scored = to_keyed_rows(docs).withColumn("score", predict(text_or_empty()))
    return restore_columns(
        docs, scored, score=col("score"), rejected=col("score") >= threshold
    )
