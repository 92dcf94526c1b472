"""A small CNN text classifier in NumPy (Kim, 2014), for labels determined by a few keywords.

Each word vector is the sum of two hashed embeddings, one for the word and one for its stem. The
model applies convolutional filters of several widths, max-over-time pooling and a linear layer.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm import arrays
from tillwatch.llm.arrays import Texts

_WORD_ALPHABET = arrays.build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), True
)
_STEM_BYTES = 6
_NUM_BUCKETS = 1 << 23
# Size of the pool of random initial vectors that buckets share until their first update.
_NUM_INITIAL_VECTORS = 1 << 12
_TYPICAL_WORDS = 300
_WORDS_PER_STRETCH = 1 << 13
_DIMENSIONS = 16
_FILTER_WIDTHS = np.repeat([1, 2, 3], [_DIMENSIONS, 8, 8])
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
# Filters share one matrix, with a block of rows per word. Narrower filters are zero-padded.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _DIMENSIONS)[:, None] < _FILTER_WIDTHS * _DIMENSIONS
)

_TRAINING_STEPS = 300
_BATCH_SIZE = 32
_LEARNING_RATE = 0.1
_DROPOUT = 0.2
# Initial Adagrad accumulator value, which keeps a weight's first update below a full step.
_DAMPING = 0.1
_INITIAL_NOISE = 0.05
# Standard deviations subtracted from a count, and the observed/expected ratio it must still exceed.
_CAUTION, _LEAST_RATIO = 1.5, 2


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Tokens(NamedTuple):
    """Word and stem hash buckets for each token. Each text is left-padded with bucket 0."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts into runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
        words = Texts.of(texts).words(_WORD_ALPHABET)
        stem_ends = np.minimum(words.ends, words.starts + _STEM_BYTES)
        hashes = np.stack(
            [words.hashes(), words.texts.hashes(words.starts, stem_ends) >> 32], 1
        )
        sizes = np.diff(words.bounds)
        offsets = arrays.sizes_to_offsets(sizes + _MAX_FILTER_WIDTH)
        buckets = np.zeros((offsets[-1], 2), np.int32)
        buckets[arrays.concat_ranges(offsets[:-1] + _MAX_FILTER_WIDTH, offsets[1:])] = (
            hashes % (_NUM_BUCKETS - 1) + 1
        )
        return cls(buckets, offsets)

    @classmethod
    def of_many(cls, chunks: Iterable[pa.Array]) -> "Tokens":
        """Tokenize like ``of``, one chunk at a time to limit memory usage."""
        buckets, sizes = bytearray(), []
        for tokens in (
            cls.of(texts[row_slice])
            for texts in chunks
            for row_slice in arrays.iter_row_chunks(texts)
        ):
            buckets += tokens.buckets.tobytes()
            sizes += np.diff(tokens.bounds).tolist()
        return cls(
            np.frombuffer(buckets, np.int32).reshape(-1, 2),
            arrays.sizes_to_offsets(sizes),
        )

    def min_hashes(self, count: int) -> np.ndarray:
        """Compute each text's MinHash signature of ``count`` hashes over four-word shingles."""
        signatures = np.full(
            (len(self.bounds) - 1, count), np.iinfo(np.uint64).max, np.uint64
        )
        for start, end, text_slice, text_starts in arrays.iter_entry_chunks(
            self.bounds, _WORDS_PER_STRETCH
        ):
            words = np.pad(
                self.buckets[start : end + _MAX_FILTER_WIDTH, 0], (0, _MAX_FILTER_WIDTH)
            ).astype(np.uint64)
            shingles = arrays.window_hashes(
                words, np.arange(end - start), _MAX_FILTER_WIDTH + 1
            )
            hashes = np.column_stack(
                [arrays.mix64(shingles + seed) for seed in range(count)]
            )
            signatures[text_slice] = np.minimum(
                signatures[text_slice], np.minimum.reduceat(hashes, text_starts)
            )
        return signatures

    def in_batches(self, rows: np.ndarray) -> Iterator["Tokens"]:
        """Iterate over the tokens of the given rows in mini-batches."""
        return map(self.take, np.array_split(rows, -(-len(rows) // _BATCH_SIZE)))

    def take(self, rows: np.ndarray) -> "Tokens":
        """Return the tokens of the texts at the given row indices."""
        starts = self.bounds[rows]
        ends = self.bounds[rows + 1]
        buckets = self.buckets.take(arrays.concat_ranges(starts, ends), axis=0)
        return Tokens(buckets, arrays.sizes_to_offsets(ends - starts))


class Embeddings:
    """Copy-on-write embedding table that allocates a row for a bucket on its first update.

    ``rows`` maps each bucket to its row in ``vectors``. Row 0 is the all-zero padding vector.
    ``moved`` lists the buckets that have a dedicated row.
    """

    def __init__(self, moved: np.ndarray, vectors: np.ndarray):
        self.moved, self.vectors = moved, vectors
        shared_rows = np.arange(1, _NUM_INITIAL_VECTORS, dtype=np.int32)
        self.rows = np.resize(shared_rows, _NUM_BUCKETS)
        self.rows[0] = 0
        self.rows[moved] = _NUM_INITIAL_VECTORS + np.arange(len(moved))

    def own_rows(self, buckets: np.ndarray) -> np.ndarray:
        """Return dedicated rows for distinct ``buckets``, copying any vectors still shared."""
        new_buckets = buckets[self.rows[buckets] < _NUM_INITIAL_VECTORS]
        new_rows = _NUM_INITIAL_VECTORS + len(self.moved) + np.arange(len(new_buckets))
        self.vectors = _grow_table(self.vectors, new_rows.max(initial=0) + 1, 0)
        self.vectors[new_rows] = self.vectors[self.rows[new_buckets]]
        self.rows[new_buckets], self.moved = new_rows, np.append(
            self.moved, new_buckets
        )
        return self.rows[buckets]


def _grow_table(table: np.ndarray, rows: int, fill_value: float) -> np.ndarray:
    if rows <= len(table):
        return table
    return np.pad(
        table, [(0, rows + rows // 4 - len(table)), (0, 0)], constant_values=fill_value
    )


class Network(NamedTuple):
    """Model parameters. ``output`` holds one weight per filter, one for text length, and a bias."""

    embeddings: Embeddings
    filters: np.ndarray
    output: np.ndarray

    @classmethod
    def of(
        cls, moved: np.ndarray, vectors: np.ndarray, *layers: np.ndarray
    ) -> "Network":
        """Rebuild a network from the output of ``plain_arrays``."""
        return cls(Embeddings(moved, vectors), *layers)

    def plain_arrays(self) -> tuple[np.ndarray, ...]:
        """Export all weights as arrays, omitting the row lookup table, which can be rebuilt."""
        updated_buckets = self.embeddings.moved
        vectors = self.embeddings.vectors
        return (
            updated_buckets,
            vectors[: _NUM_INITIAL_VECTORS + len(updated_buckets)],
            self.filters,
            self.output,
        )

    def logits(self, tokens: Tokens) -> np.ndarray:
        """Return the uncalibrated log odds of each text. Long texts are convolved in chunks."""
        pooled = np.full((len(_FILTER_WIDTHS), len(tokens.bounds) - 1), -np.inf)
        for _, text_slice, text_starts, activations in self._convolve(tokens):
            chunk_max = np.maximum.reduceat(activations, text_starts, axis=1)
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], chunk_max)
        return _build_features(pooled, tokens) @ self.output

    def gradients(self, tokens: Tokens, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss.

        Returns the buckets that contribute to the loss, followed by the gradients with respect to
        their embeddings, the filters and the output layer.
        """
        pooled, max_positions = self._peaks(tokens)
        window_buckets = tokens.buckets.take(
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
            axis=0,
            mode="wrap",
        )
        windows = self._word_vectors(window_buckets).reshape(*max_positions.shape, -1)
        features = _build_features(pooled.T, tokens)
        grad_logits = (sigmoid(features @ self.output) - labels) / len(labels)

        grad_pooled = np.outer(grad_logits, self.output[: len(_FILTER_WIDTHS)])
        grad_filters = np.einsum("tf,tfw->wf", grad_pooled, windows) * _FILTER_MASK
        grad_words = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, 1, _DIMENSIONS
        )
        buckets, inverse_idx = np.unique(window_buckets, return_inverse=True)
        grad_embeddings = np.zeros((len(buckets), _DIMENSIONS))
        np.add.at(grad_embeddings, inverse_idx.reshape(-1, 2), grad_words)
        return [
            buckets[buckets > 0],
            grad_embeddings[buckets > 0],
            grad_filters,
            grad_logits @ features,
        ]

    def _peaks(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum activation and its first position for each text and filter."""
        pooled = np.full((len(tokens.bounds) - 1, len(_FILTER_WIDTHS)), -np.inf)
        max_positions = np.zeros(pooled.shape, int)
        filter_idx = np.arange(len(_FILTER_WIDTHS))
        for start, text_slice, text_starts, activations in self._convolve(tokens):
            segments = np.split(activations, text_starts[1:], axis=1)
            positions = text_starts[:, None] + [
                segment.argmax(axis=1) for segment in segments
            ]
            chunk_max = activations[filter_idx, positions]
            max_positions[text_slice] = np.where(
                chunk_max > pooled[text_slice],
                start + positions,
                max_positions[text_slice],
            )
            pooled[text_slice] = np.maximum(pooled[text_slice], chunk_max)
        return pooled, max_positions

    def _convolve(
        self, tokens: Tokens
    ) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Yield each chunk's start offset, text slice, relative text offsets and activations."""
        for start, end, text_slice, text_starts in arrays.iter_entry_chunks(
            tokens.bounds, _WORDS_PER_STRETCH
        ):
            # Indices past the last text wrap around to the first text's leading padding.
            buckets = tokens.buckets.take(
                np.arange(start, end + _MAX_FILTER_WIDTH), axis=0, mode="wrap"
            )
            vectors = self._word_vectors(buckets)
            windows = np.hstack(
                [
                    vectors[shift : shift - _MAX_FILTER_WIDTH]
                    for shift in range(_MAX_FILTER_WIDTH)
                ]
            )
            yield start, text_slice, text_starts, self.filters.T @ windows.T

    def _word_vectors(self, buckets: np.ndarray) -> np.ndarray:
        rows = self.embeddings.rows[buckets]
        table = self.embeddings.vectors
        return table.take(rows[..., 0], axis=0) + table.take(rows[..., 1], axis=0)


def _build_features(pooled: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Stack the pooled activations, log text length and a bias term.

    Length is included because longer texts reach high activations by chance.
    """
    log_length = np.log1p(np.diff(tokens.bounds) / _TYPICAL_WORDS)
    return np.column_stack([pooled.T, log_length, np.ones(len(log_length))])


def _find_predictive_buckets(
    tokens: Tokens, rows_by_label: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets associated with the positive class and their scores.

    A score is a conservative estimate of the log ratio of observed to expected document frequency
    in the positive class, given that class's share of all words.
    """
    doc_freqs = np.zeros((2, _NUM_BUCKETS), np.min_scalar_type(len(tokens.bounds)))
    for label, rows in enumerate(rows_by_label):
        for start, end in zip(tokens.bounds[rows], tokens.bounds[rows + 1]):
            doc_freqs[label, tokens.buckets[start:end].ravel()] += 1
    buckets = np.flatnonzero(doc_freqs[1])
    negative_freqs, positive_freqs = doc_freqs[:, buckets].astype(float)

    negative_words, positive_words = (
        np.diff(tokens.bounds)[rows].sum() for rows in rows_by_label
    )
    expected = (negative_freqs + 1) * positive_words / negative_words
    lower_bound = positive_freqs - _CAUTION * np.sqrt(positive_freqs)
    scores = np.log(np.maximum(lower_bound / expected / _LEAST_RATIO, 1)) * (
        buckets > 0
    )
    return buckets[scores > 0].astype(np.int32), scores[scores > 0]


def train(
    tokens: Tokens, labels: np.ndarray, rows: np.ndarray, steps: int = _TRAINING_STEPS
) -> Network:
    """Train a network on ``rows`` with Adagrad, using mini-batches balanced across labels 0 and 1.

    Max pooling propagates gradients to only a few words per text, so a randomly initialized network
    would overfit to arbitrary words. Instead of using pretrained vectors, each predictive bucket's
    embedding starts with its score added to a random dimension, and the unigram filters start as
    the identity matrix. Those filters are interchangeable, so their output weights are tied. The
    output layer is initialized to zero.
    """
    rng = np.random.default_rng(0)
    rows_by_label = [rows[labels[rows] == label] for label in (0, 1)]
    buckets, scores = _find_predictive_buckets(tokens, rows_by_label)
    initial_vectors = rng.normal(0, _INITIAL_NOISE, (_NUM_INITIAL_VECTORS, _DIMENSIONS))
    initial_vectors[0] = 0
    embeddings = Embeddings(buckets[:0], initial_vectors.astype(np.float32))
    predictive_rows = embeddings.own_rows(buckets)
    embeddings.vectors[
        predictive_rows, rng.integers(_DIMENSIONS, size=len(buckets))
    ] += scores
    filters = rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK
    filters[:_DIMENSIONS, :_DIMENSIONS] = np.eye(_DIMENSIONS)
    network = Network(
        embeddings, filters.astype(np.float32), np.zeros(len(_FILTER_WIDTHS) + 2)
    )

    accumulators = [
        np.full_like(weights, _DAMPING)
        for weights in (embeddings.vectors, *network[1:])
    ]
    for _ in range(steps):
        batch_rows = np.hstack(
            [rng.choice(label_rows, _BATCH_SIZE // 2) for label_rows in rows_by_label]
        )
        batch = tokens.take(batch_rows)
        batch.buckets[rng.random(batch.buckets.shape) < _DROPOUT] = 0
        active_buckets, *gradients = network.gradients(batch, labels[batch_rows])
        gradients[-1][:_DIMENSIONS] = gradients[-1][:_DIMENSIONS].sum()
        update_indices = [embeddings.own_rows(active_buckets), ..., ...]
        accumulators[0] = _grow_table(
            accumulators[0], len(embeddings.vectors), _DAMPING
        )
        layers = (embeddings.vectors, *network[1:])
        for weights, accumulator, idx, gradient in zip(
            layers, accumulators, update_indices, gradients
        ):
            accumulator[idx] += gradient**2
            weights[idx] -= _LEARNING_RATE * gradient / np.sqrt(accumulator[idx])
    return network
