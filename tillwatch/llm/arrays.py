"""Vectorized helpers for splitting a batch of texts into words and hashing them within a task.

Variable-length rows are stored as a flat array plus an offsets array, ``bounds``: row ``i`` covers
the entries from ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
"""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_BYTES = 1 << 18


def build_translation_table(
    separators: bytes = string.whitespace.encode(), fold_case: bool = False
) -> bytes:
    """Build a ``bytes.translate`` table mapping separators to spaces and, optionally, A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_row_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's row index and position within that row, given the row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    bounds = sizes_to_offsets(ends - starts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)


def find_row_indices(bounds: np.ndarray, flat_indices: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each flat index."""
    return np.searchsorted(bounds, flat_indices, side="right") - 1


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, disjoint ranges to a boolean mask of length ``size``."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def iter_entry_chunks(
    bounds: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int, slice, np.ndarray]]:
    """Split the entries of non-empty rows into chunks of ``chunk_size``, ignoring row boundaries.

    Yields each chunk's start and end, the overlapping rows, and their start offsets in the chunk.
    """
    for start in range(0, bounds[-1], chunk_size):
        end = min(start + chunk_size, bounds[-1])
        first, last = find_row_indices(bounds, np.array([start, end - 1]))
        yield start, end, slice(first, last + 1), np.maximum(
            bounds[first : last + 1] - start, 0
        )


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Reduce each row with a ufunc such as ``np.add`` or ``np.maximum``. Empty rows yield 0."""
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    reduced = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    reduced[nonempty_rows] = ufunc.reduceat(values, bounds[nonempty_rows], axis=0)
    return reduced


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to each integer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class Texts(NamedTuple):
    """A batch of texts stored as concatenated UTF-8 bytes, followed by eight bytes of padding."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column, which must not contain nulls."""
        values = column.cast(pa.large_binary()).to_pylist()
        return cls(
            b"".join([*values, bytes(8)]),
            sizes_to_offsets(pc.binary_length(column).to_numpy()),
        )

    def octets(self) -> np.ndarray:
        """Return a uint8 view of the data, excluding the padding."""
        return np.frombuffer(self.data, np.uint8, self.bounds[-1])

    def eights(self) -> np.ndarray:
        """Return a strided view of the little-endian uint64 starting at each byte offset."""
        return np.ndarray(self.bounds[-1], "<u8", self.data, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range. Ranges must be non-empty."""
        blocks, sizes = self.eights(), ends - starts
        head_blocks = blocks[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(head_blocks + sizes.astype(np.uint64) * GOLDEN_RATIO)

        long_ranges = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_ranges] - 1) // 8
        range_idx, block_idx = expand_row_indices(tail_counts)
        offsets = starts[long_ranges][range_idx] + 8 * (block_idx + 1)
        tail_blocks = (
            blocks[offsets]
            & LOW_BYTE_MASKS[np.minimum(ends[long_ranges][range_idx] - offsets, 8)]
        )
        hashes[long_ranges] += reduce_rows(
            np.add,
            mix64(tail_blocks ^ mix64(block_idx + 1)),
            sizes_to_offsets(tail_counts),
        )
        return hashes

    def words(self, table: bytes) -> "Words":
        """Apply a table from ``build_translation_table`` and split the texts on its separators."""
        texts = Texts(self.data.translate(table), self.bounds)
        is_word_byte = texts.octets() != SPACE
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(texts, starts, ends, np.searchsorted(starts, self.bounds))


class Words(NamedTuple):
    """Byte ranges of the words in a batch of texts; ``bounds`` holds each text's word offsets."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends)


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a 64-bit polynomial hash of the ``window_size`` consecutive hashes at each start."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(window_size):
        combined *= GOLDEN_RATIO
        combined += hashes[offset:][starts]
    return mix64(combined)


def chained_hashes(
    hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a second 64-bit hash of each window.

    It is not a polynomial hash, so its collisions are independent of those in ``window_hashes``.
    """
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(window_size):
        combined ^= hashes[offset:][starts]
        combined *= GOLDEN_RATIO
        combined ^= combined >> 29
    return combined


def iter_row_chunks(column: pa.Array, limit: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Split a text or list column into row slices of about ``limit`` bytes or items.

    Intermediate arrays are many times larger than the input, so chunking bounds a task's memory.
    """
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(column)
        .fill_null(0)
        .to_numpy()
    )
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    chunk_bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(column)]
    return map(slice, chunk_bounds, chunk_bounds[1:])


def apply_in_chunks(
    func: Callable[..., pa.Array], *columns: pa.Array, limit: int = _CHUNK_BYTES
) -> pa.Array:
    """Apply ``func`` to the columns in chunks sized by the first, and concatenate the results."""
    chunks = iter_row_chunks(columns[0], limit)
    result = pa.concat_arrays(
        [func(*(column[chunk] for column in columns)) for chunk in chunks]
    )
    # Python workers are reused, and Arrow's pool would otherwise retain every step's peak memory.
    pa.default_memory_pool().release_unused()
    return result


def list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
