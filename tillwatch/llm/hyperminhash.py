"""HyperMinHash sketches of shingle sets (Yu and Weber, "MinHash in LogLog space", 2017).

Each shingle is hashed into one of 256 buckets. A 16-bit register encodes each bucket's minimum
hash as its leading-zero count and the ten bits after the first set bit. An empty bucket holds 0.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm import arrays
from tillwatch.llm.arrays import Texts

BUCKETS = 256
REGISTER_TYPE = np.dtype("<u2")

_MANTISSA_BITS = 10
_VALUE_BITS = 52
_EMPTY = 1 << _VALUE_BITS
_WORD_TRANSLATION_TABLE = arrays.build_translation_table(fold_case=True)


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of a batch of texts, sorted ascending within each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Hash shingles of ``shingle_size`` words. A shorter text with any words is one shingle."""
        words = Texts.of(texts).words(_WORD_TRANSLATION_TABLE)
        word_hashes = words.hashes()
        starts = np.arange(len(word_hashes) - shingle_size + 1)
        shingles = arrays.window_hashes(word_hashes, starts, shingle_size)
        sets = []
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start >= shingle_size:
                sorted_hashes = np.sort(shingles[start : end - shingle_size + 1])
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            else:
                window_start = np.arange(start, end)[:1]
                sets.append(
                    arrays.window_hashes(word_hashes, window_start, end - start)
                )
        return cls(
            np.concatenate(sets),
            arrays.sizes_to_offsets([len(hashes) for hashes in sets]),
        )

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.bounds)

    def registers(self) -> np.ndarray:
        """Compute the sketches, one row of ``BUCKETS`` registers per set."""
        num_sets = len(self.bounds) - 1
        buckets = (self.hashes % BUCKETS).astype(np.int64)
        indices = np.repeat(np.arange(num_sets) * BUCKETS, self.sizes()) + buckets
        min_hashes = np.full(num_sets * BUCKETS, _EMPTY)
        np.minimum.at(
            min_hashes, indices, (self.hashes >> 64 - _VALUE_BITS).astype(np.int64) | 1
        )

        fraction, bit_length = np.frexp(min_hashes)
        mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
        exponent = _VALUE_BITS + 1 - bit_length
        return (
            (exponent << _MANTISSA_BITS | mantissa)
            .astype(REGISTER_TYPE)
            .reshape(-1, BUCKETS)
        )


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate is at most ``miss_rate``.

    The rate applies to pairs with similarity ``threshold``. Falls back to 1 if no width qualifies.
    """
    widths = range(1, BUCKETS + 1)
    valid = (
        width
        for width in widths
        if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
    )
    return max(valid, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit key for each LSH band of ``width`` registers, one row per non-empty sketch.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its own
    fixed random probe order. Register matches between short texts then reflect shared shingles
    rather than shared empty buckets.
    """
    probe_order = np.argsort(
        arrays.mix64(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0
    )
    tagged = registers.astype(np.uint32) * BUCKETS + np.arange(BUCKETS, dtype=np.uint32)
    dense = tagged.copy()
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in probe_order:
        if not len(rows):
            break
        source_values = tagged[rows, source_buckets[buckets]]
        dense[rows, buckets] = source_values
        still_empty = source_values < BUCKETS
        rows = rows[still_empty]
        buckets = buckets[still_empty]

    num_bands = BUCKETS // width
    keys = np.broadcast_to(
        arrays.mix64(np.arange(1, num_bands + 1)), (len(registers), num_bands)
    )
    for offset in range(width):
        keys = arrays.mix64(keys ^ dense[:, offset : num_bands * width : width])
    return keys.view(np.int64)


def leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count in a register, for each set size."""
    limits = 0.5 ** np.arange(_VALUE_BITS + 1) / BUCKETS
    return np.diff(np.exp(np.outer(sizes, np.log1p(-limits))), axis=1)


def estimate_jaccard(
    query: np.ndarray,
    query_probs: np.ndarray,
    candidates: np.ndarray,
    candidate_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between the ``query`` sketch and each of ``candidates``.

    Returns the estimates and the number of buckets each is based on. Different shingles can
    produce equal registers, so the expected number of collisions, computed from the sets'
    ``leading_zero_probabilities``, is subtracted from the match count.
    """
    matches = np.count_nonzero((candidates == query) & (query != 0), axis=1)
    num_occupied = np.count_nonzero(candidates | query, axis=1)
    expected_collisions = (
        BUCKETS * (candidate_probs @ query_probs) / (1 << _MANTISSA_BITS)
    )
    return (matches - expected_collisions) / num_occupied, num_occupied
