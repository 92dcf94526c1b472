"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is
trained on a bounded sample and then applied to each document's full text without a shuffle.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, when

from tillwatch.llm import arrays, sampling
from tillwatch.llm.arrays import Texts
from tillwatch.llm.rows import (
    evaluated_once,
    to_keyed_rows,
    restore_columns,
    text_or_empty,
)

UNDETERMINED = "und"

_LETTER_ALPHABET = arrays.build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha()), True
)
_SUBWORD_LENGTHS = (2, 3, 4, 5)
_BYTES_PER_CHUNK = 1 << 16
_BUCKET_BITS = 18
_DIMENSIONS = 16
_STEPS = 1_500
_SNIPPETS_PER_STEP = 48
_LEARNING_RATE = 1.0
_SNIPPET_WORD_COUNTS = (1, 1, 2, 2, 3, 4, 6, 8, 16, 32)
# Calibration holds one probability per snippet and language in memory.
_CALIBRATION_SNIPPETS = 10_000
_CALIBRATION_PROBABILITIES = 2_000_000
_NUM_FOLDS = 5


class LanguageModel(NamedTuple):
    """A trained language identification model.

    Logits are multiplied by ``sharpness * subword_counts ** growth``, since an average over more
    text is more reliable. Predictions with a probability below ``threshold`` are rejected.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    log_prior: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.0

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibrated softmax probabilities from each text's logits and subword count."""
        scale = self.sharpness * subword_counts[:, None] ** self.growth
        return _softmax(logits * scale + self.log_prior)

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings and output layer, premultiplied if that reduces dimensionality."""
        if len(self.languages) >= _DIMENSIONS:
            return self.embeddings, self.output
        return self.embeddings @ self.output, np.eye(len(self.languages))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _normalize_and_pad(texts: list[bytes]) -> Texts:
    """Normalize each text to letters and spaces, and pad it with a space on both sides."""
    data = b"".join([*(b" %b " % text for text in texts), bytes(8)]).translate(
        _LETTER_ALPHABET
    )
    return Texts(data, arrays.sizes_to_offsets([len(text) + 2 for text in texts]))


def _hash_subwords(
    padded: Texts, start: int, end: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the hash buckets and relative offsets of subwords starting in a chunk.

    A subword lies within one word and may include the leading and trailing space.
    """
    size = end - start
    byte_windows = padded.eights()[start:end].copy()
    is_letter = np.frombuffer(padded.data, np.uint8, size + 8, start) != arrays.SPACE
    for length in _SUBWORD_LENGTHS:
        within_word = is_letter[:size] | is_letter[1 : size + 1]
        for shift in range(1, length - 1):
            within_word &= is_letter[shift : size + shift]
        offsets = np.flatnonzero(within_word)
        hashes = (
            byte_windows[offsets] & arrays.LOW_BYTE_MASKS[length]
        ) * arrays.GOLDEN_RATIO
        yield (hashes >> 64 - _BUCKET_BITS).view(np.int64), offsets


def _compute_logits(
    texts: list[bytes], embeddings: np.ndarray, output_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's logits, computed from its mean embedding, and its subword count."""
    padded = _normalize_and_pad(texts)
    sums = np.zeros((len(texts), embeddings.shape[1]))
    counts = np.zeros(len(texts))
    for start, end, rows, row_starts in arrays.iter_entry_chunks(
        padded.bounds, _BYTES_PER_CHUNK
    ):
        for buckets, offsets in _hash_subwords(padded, start, end):
            bounds = np.append(np.searchsorted(offsets, row_starts), len(offsets))
            sums[rows] += arrays.reduce_rows(
                np.add, embeddings.take(buckets, axis=0), bounds
            )
            counts[rows] += np.diff(bounds)
    return sums / np.maximum(counts, 1)[:, None] @ output_weights, counts


class _SnippetSampler:
    """Samples random word spans from labelled texts, since short spans are hardest to classify."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator):
        self._words = Texts.of(texts).words(_LETTER_ALPHABET)
        self._labels = labels
        self._random = rng

    def draw(
        self, count: int, text_weights: np.ndarray
    ) -> tuple[list[bytes], np.ndarray]:
        words, rng = self._words, self._random
        rows = rng.choice(len(text_weights), count, p=text_weights / text_weights.sum())
        starts = rng.integers(words.bounds[rows], words.bounds[rows + 1])
        ends = np.minimum(
            starts + rng.choice(_SNIPPET_WORD_COUNTS, count), words.bounds[rows + 1]
        )
        byte_ranges = zip(words.starts[starts], words.ends[ends - 1])
        return [
            words.texts.data[start:end] for start, end in byte_ranges
        ], self._labels[rows]


def _sgd_step(
    model: LanguageModel, texts: list[bytes], labels: np.ndarray, lr: float
) -> None:
    """Apply one stochastic gradient descent step on the cross-entropy loss, in place."""
    padded = _normalize_and_pad(texts)
    buckets, offsets = map(
        np.concatenate, zip(*_hash_subwords(padded, 0, padded.bounds[-1]))
    )
    rows = arrays.find_row_indices(padded.bounds, offsets)
    bucket_ids, columns = np.unique(buckets, return_inverse=True)
    counts = np.bincount(
        rows * len(bucket_ids) + columns, minlength=len(texts) * len(bucket_ids)
    )
    frequencies = counts.reshape(len(texts), -1).astype(np.float32)
    frequencies /= frequencies.sum(axis=1, keepdims=True)

    mean_embeddings = frequencies @ model.embeddings[bucket_ids]
    logit_grads = _softmax(mean_embeddings @ model.output)
    logit_grads[np.arange(len(texts)), labels] -= 1
    model.embeddings[bucket_ids] -= lr * frequencies.T @ (logit_grads @ model.output.T)
    model.output[:] -= lr / len(texts) * mean_embeddings.T @ logit_grads


def _calibrate(
    model: LanguageModel, texts: list[bytes], labels: np.ndarray, precision: float
) -> LanguageModel:
    """Fit the logit scale on held-out snippets, then pick a threshold that meets ``precision``."""
    logits, subword_counts = _compute_logits(texts, *model.factors())

    def log_loss(candidate: LanguageModel) -> float:
        likelihood = candidate.probabilities(logits, subword_counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(likelihood + 1e-6).mean()

    grid = product(np.geomspace(1 / 64, 4, 25), (0.25, 0.5, 0.75))
    model = min((model._replace(sharpness=a, growth=b) for a, b in grid), key=log_loss)

    probabilities = model.probabilities(logits, subword_counts)
    confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
    cumulative_correct = np.cumsum(
        (probabilities.argmax(axis=1) == labels)[confidence_order]
    )
    cutoffs = confidence_order[
        cumulative_correct >= precision * np.arange(1, len(labels) + 1)
    ]
    threshold = probabilities[cutoffs[-1]].max() if len(cutoffs) else np.inf
    return model._replace(threshold=float(threshold))


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def train_language_model(
    docs: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 16 << 20,
    precision: float = 0.99,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of ``docs``; ``doc_id`` only affects sampling.

    Uses at most ``max_rows`` full texts totalling at most ``max_bytes``, split evenly across
    languages. One fifth is held out to calibrate the probabilities and to set the threshold at
    which accepted predictions on short snippets reach ``precision``. Rows with no language or no
    letters are ignored; if no rows remain, the model has no languages. If there are more than
    ``max_rows`` languages, only the most common are learned.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter())
    eligible = sampling.build_sampling_frame(labelled, "lang")
    sample = sampling.sample_stratified_texts(
        labelled, eligible, ["lang"], max_rows, max_bytes
    )
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    weights = sample["weight"].to_numpy()

    rng = np.random.default_rng(0)
    model = LanguageModel(
        languages.tolist(),
        embeddings=np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32),
        output=rng.normal(0, 0.5, (_DIMENSIONS, len(languages))).astype(np.float32),
        log_prior=np.log(np.bincount(labels, weights)),
    )
    if len(languages) < 2:
        return model

    sampler = _SnippetSampler(sample["text"].combine_chunks(), labels, rng)
    is_holdout = sampling.assign_folds(labels, _NUM_FOLDS) == _NUM_FOLDS - 1
    balanced_weights = ~is_holdout / np.bincount(labels, ~is_holdout)[labels]
    for lr in np.linspace(_LEARNING_RATE, 0, _STEPS, endpoint=False).tolist():
        _sgd_step(model, *sampler.draw(_SNIPPETS_PER_STEP, balanced_weights), lr)
    calibration_weights = weights * is_holdout if is_holdout.any() else weights
    num_snippets = min(
        _CALIBRATION_SNIPPETS, _CALIBRATION_PROBABILITIES // len(languages) + 1
    )
    return _calibrate(
        model, *sampler.draw(num_snippets, calibration_weights), precision
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language using only its text.

    Adds these columns to ``docs`` (``doc_id``, ``text``), replacing any with the same names:
    ``lang_pred`` (the most likely trained language), ``score`` (its probability) and ``accepted``
    (false if the score is below the model's threshold). The result is ``und``, 0 and false if the
    text is null or has no letters, or if the model has no languages. Ties go to the language that
    sorts first. Long texts are not truncated, duplicate rows are preserved, and empty input
    produces empty output.
    """
    if not model.languages:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "accepted": False}
        return restore_columns(
            docs,
            to_keyed_rows(docs),
            **{name: lit(value) for name, value in defaults.items()},
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @evaluated_once
    @arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(*broadcast_model.value)
        factors = local_model.factors()
        languages = pa.array(local_model.languages)

        def predict_chunk(texts: pa.Array) -> pa.Array:
            probabilities = local_model.probabilities(
                *_compute_logits(texts.to_pylist(), *factors)
            )
            best = probabilities.argmax(axis=1)
            return arrays.struct_column(
                lang=languages.take(best), score=probabilities.max(axis=1)
            )

        for texts in batches:
            yield arrays.apply_in_chunks(predict_chunk, texts)

    rows = to_keyed_rows(docs).withColumns(
        {"best": predict(text_or_empty().cast("binary")), "readable": _has_letter()}
    )
    has_letter = col("readable")
    return restore_columns(
        docs,
        rows,
        lang_pred=when(has_letter, col("best.lang")).otherwise(UNDETERMINED),
        score=when(has_letter, col("best.score")).otherwise(0.0),
        accepted=has_letter & (col("best.score") >= model.threshold),
    )
