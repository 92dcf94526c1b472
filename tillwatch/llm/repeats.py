"""Shared helpers for byte- and word-level deduplication: find unique values and remove the rest.

Both operators look for values that occur exactly once rather than for duplicates. This is a plain
aggregation that Spark combines map-side, so a passage shared by a third of the corpus shuffles only
one row per task and its occurrences are never collected in one partition.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    floor,
    lit,
    shiftleft,
)

from tillwatch.llm.arrays import (
    Texts,
    sizes_to_offsets,
    list_column,
    ranges_to_mask,
    find_row_indices,
    struct_column,
)
from tillwatch.llm.rows import KEY

SPANS_TYPE = "array<struct<start: long, end: long>>"

_BITMAP_BLOCK_BITS = 32


def count_occurrences(occurrences: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per ``group_cols`` as ``copies``, or sum that column if it already exists.

    Where ``copies`` is 1, ``KEY`` and ``position`` locate the single occurrence.
    """
    count_expr = F.sum("copies") if "copies" in occurrences.columns else count("*")
    location_cols = (F.max(name).alias(name) for name in (*KEY, "position"))
    return occurrences.groupBy(*group_cols).agg(
        count_expr.alias("copies"), *location_cols
    )


def build_singleton_bitmaps(counts: DataFrame, output_col: str) -> DataFrame:
    """Build a sparse bitmap per ``KEY`` of the positions of values that occur exactly once."""
    position = col("position")
    low_bit = lit(1).cast("long")
    blocks = (
        counts.filter(col("copies") == 1)
        .groupBy(*KEY, floor(position / _BITMAP_BLOCK_BITS).alias("block"))
        .agg(
            bit_or(
                call_function("shiftleft", low_bit, position % _BITMAP_BLOCK_BITS)
            ).alias("bits")
        )
    )
    packed_block = shiftleft("block", _BITMAP_BLOCK_BITS).bitwiseOR(col("bits"))
    return blocks.groupBy(*KEY).agg(collect_list(packed_block).alias(output_col))


def bitmaps_to_mask(bitmaps: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Decode ``build_singleton_bitmaps`` output into a flat boolean mask over all row elements."""
    packed_blocks = pc.list_flatten(bitmaps).to_numpy()
    row_starts = np.repeat(
        offsets[:-1], pc.list_value_length(bitmaps).fill_null(0).to_numpy()
    )
    bits = np.unpackbits(packed_blocks.astype("<u4").view(np.uint8), bitorder="little")
    block_idx, bit_idx = np.divmod(np.flatnonzero(bits), _BITMAP_BLOCK_BITS)
    mask = np.zeros(offsets[-1], bool)
    mask[
        (row_starts + (packed_blocks >> _BITMAP_BLOCK_BITS) * _BITMAP_BLOCK_BITS)[
            block_idx
        ]
        + bit_idx
    ] = True
    return mask


class Spans(NamedTuple):
    """Sorted, disjoint ranges in a flat array that never cross a row boundary."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def covering(
        cls, window_starts: np.ndarray, width: int, offsets: np.ndarray
    ) -> "Spans":
        """Return the maximal spans covered by the flagged windows. ``width`` must be at least 2."""
        edges = np.flatnonzero(np.diff(window_starts, prepend=False, append=False))
        return cls(edges[::2], edges[1::2] + width - 1).merged(offsets)

    def merged(self, offsets: np.ndarray) -> "Spans":
        """Merge adjacent or overlapping spans within each row."""
        is_boundary = np.ones(len(self.starts) + 1, bool)
        is_boundary[1:-1] = (self.starts[1:] > self.ends[:-1]) | np.isin(
            self.starts[1:], offsets
        )
        return Spans(self.starts[is_boundary[:-1]], self.ends[is_boundary[1:]])

    def sizes_by_row(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of covered elements in each row."""
        return np.diff(
            sizes_to_offsets(self.ends - self.starts)[
                np.searchsorted(self.starts, offsets)
            ]
        )

    def column(self, offsets: np.ndarray) -> pa.Array:
        """Return each row's spans, relative to the row start, as a ``SPANS_TYPE`` column."""
        row_starts = offsets[find_row_indices(offsets, self.starts)]
        spans = struct_column(
            start=self.starts - row_starts, end=self.ends - row_starts
        )
        return list_column(spans, np.searchsorted(self.starts, offsets))

    def cut_from(self, texts: Texts) -> pa.Array:
        """Return the texts as a binary column with these byte ranges removed."""
        remaining_bytes = texts.octets()[~ranges_to_mask(*self, texts.bounds[-1])]
        offsets = texts.bounds - sizes_to_offsets(self.sizes_by_row(texts.bounds))
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(remaining_bytes),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
