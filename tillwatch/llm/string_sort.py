"""Sort the strings in a bucket with multikey quicksort (Bentley and Sedgewick, 1997)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.arrays import expand_row_indices

_BELOW, _EQUAL, _ABOVE = range(3)


def multikey_quicksort(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each partition is split three ways around a pivot symbol, and only rows equal to the pivot
    advance to the next symbol. Each step is vectorized across all unsorted partitions.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(symbols))
    starts, sizes, depths = np.array([[0], [len(symbols)], [0]])
    while (unsorted := (sizes > 1) & (depths < symbols.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        partition_ids, offsets = expand_row_indices(sizes)
        slots = starts[partition_ids] + offsets
        rows = order[slots]
        pivots = symbols[order[starts + rng.integers(sizes)], depths][partition_ids]
        row_symbols = symbols[rows, depths[partition_ids]]
        row_sides = (row_symbols >= pivots).astype(np.int8) + (row_symbols > pivots)

        split_sizes = np.bincount(
            3 * partition_ids + row_sides, minlength=3 * len(sizes)
        ).reshape(-1, 3)
        split_sides = np.tile(np.array([_BELOW, _EQUAL, _ABOVE], np.int8), len(sizes))
        slot_sides = np.repeat(split_sides, split_sizes.ravel())
        for side in (_BELOW, _EQUAL, _ABOVE):
            order[slots[slot_sides == side]] = rows[row_sides == side]

        starts = (starts[:, None] + split_sizes.cumsum(axis=1) - split_sizes).ravel()
        sizes = split_sizes.ravel()
        depths = np.repeat(depths, 3) + (split_sides == _EQUAL)
    return order


class SortedStrings(NamedTuple):
    """String lengths, sort ranks and the longest common prefix (LCP) array.

    ``length`` and ``rank`` are in input order. ``common`` holds the LCP length in bytes of each
    adjacent pair in sorted order.
    """

    length: np.ndarray
    rank: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "SortedStrings":
        """Sort a binary column of short strings. The column must not be empty."""
        lengths = pc.binary_length(column).to_numpy()
        width = 8 * (lengths.max() // 8 + 1)
        padded = b"".join(value.ljust(width, b"\0") for value in column.to_pylist())
        byte_matrix = np.frombuffer(padded, np.uint8).reshape(-1, width)
        # Pack 8 bytes per symbol. Break ties by length to distinguish padding from real zero bytes.
        order = multikey_quicksort(
            np.column_stack([byte_matrix.view(">u8"), lengths.astype(np.uint64)])
        )

        mismatches = np.diff(byte_matrix[order], axis=0).astype(bool)
        mismatches[:, -1] = True
        min_lengths = np.minimum(lengths[order[1:]], lengths[order[:-1]])
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return cls(lengths, ranks, np.minimum(mismatches.argmax(axis=1), min_lengths))

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return each string's zero-based dense rank by its first ``prefix_length`` bytes."""
        return np.concatenate([[0], np.cumsum(self.common < prefix_length)])[self.rank]
