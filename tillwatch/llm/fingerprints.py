"""Lempel-Ziv fingerprints, which measure text similarity by overlap of compression dictionaries.

The measure comes from Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv
Jaccard Distance" (2017). ``fingerprint`` and ``estimate_similarity`` return column expressions, so
they need no shuffle and preserve other columns, duplicate rows and empty tables.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tillwatch.llm import arrays
from tillwatch.llm.arrays import Texts

_HASH_TYPE = np.dtype(">u4")
_MISSING_HASH = np.iinfo(np.int64).max


def lz78_phrases(text: bytes) -> set[int]:
    """Build a text's LZ78 dictionary by repeatedly adding the shortest new phrase, left to right.

    Each phrase is encoded as the integer whose big-endian bytes are a 1 followed by the phrase.
    """
    dictionary = set()
    phrase = 1
    for byte in text:
        phrase = phrase * 256 + byte
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = 1
    return dictionary


def _signature(text: bytes, size: int) -> bytes:
    # Unlike string hashes, integer hashes are deterministic across processes.
    phrase_hashes = np.fromiter(map(hash, lz78_phrases(text)), np.uint64)
    hashes = np.sort((arrays.mix64(phrase_hashes) >> 32).astype(np.uint32))
    is_first_occurrence = np.diff(hashes, prepend=-1) > 0
    return hashes[is_first_occurrence][:size].astype(_HASH_TYPE).tobytes()


def fingerprint(text: Column, size: int = 128) -> Column:
    """Return the ``size`` smallest 32-bit hashes of a text's phrases, ascending, packed as binary.

    The full text is parsed as UTF-8 bytes. A null or empty text gives an empty fingerprint.
    """

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_signature(text, size) for text in texts.to_pylist()], pa.binary()
        )

    @arrow_udf("binary")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return arrays.apply_in_chunks(fingerprint_chunk, texts)

    return compute_fingerprints(coalesce(text, lit("")).cast("binary"))


def _hash_matrix(fingerprints: pa.Array, size: int) -> np.ndarray:
    packed = Texts.of(fingerprints.fill_null(b""))
    row_idx, col_idx = arrays.expand_row_indices(
        np.diff(packed.bounds) // _HASH_TYPE.itemsize
    )
    matrix = np.full(
        (len(fingerprints), max(size, col_idx.max(initial=0) + 1)), _MISSING_HASH
    )
    matrix[row_idx, col_idx] = packed.octets().view(_HASH_TYPE)
    return matrix


def estimate_similarity(left: Column, right: Column, size: int = 128) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of at least ``size``.

    The estimate is the fraction of the union's ``size`` smallest hashes that appear in both. Equal
    fingerprints give 1, even when both are empty. A null fingerprint is treated as empty.
    """

    def compare_chunk(left_chunk: pa.Array, right_chunk: pa.Array) -> pa.Array:
        merged = np.sort(
            np.hstack([_hash_matrix(left_chunk, size), _hash_matrix(right_chunk, size)])
        )
        is_duplicate = np.diff(merged, prepend=-1) == 0
        in_bottom_k = (merged != _MISSING_HASH) & (
            np.cumsum(~is_duplicate, axis=1) <= size
        )
        intersection_size = (in_bottom_k & is_duplicate).sum(axis=1)
        union_size = (in_bottom_k & ~is_duplicate).sum(axis=1)
        return pa.array(
            np.divide(
                intersection_size,
                union_size,
                out=np.ones(len(union_size)),
                where=union_size > 0,
            )
        )

    @arrow_udf("double")
    def compare_fingerprints(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return arrays.apply_in_chunks(compare_chunk, left_batch, right_batch)

    return compare_fingerprints(left, right)
