"""Remove duplicate word sequences using anchors sampled with a difference cover.

A difference cover is a set of residues whose differences take every value modulo a period. For any
offset between two occurrences of a passage, there is therefore a word within one period that falls
on a cover position in both. Only the short n-grams starting at those positions (anchors) are hashed
across the whole corpus. Each duplicate anchor is then extended to every full window containing it,
and those candidate windows are compared to determine what to remove.
"""

from collections.abc import Iterator
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillwatch.llm import arrays
from tillwatch.llm.arrays import Texts, Words
from tillwatch.llm.repeats import (
    SPANS_TYPE,
    Spans,
    build_singleton_bitmaps,
    bitmaps_to_mask,
    count_occurrences,
)
from tillwatch.llm.rows import (
    attach,
    to_compact_keyed_rows,
    evaluated_once,
    get_struct_fields,
    flat_map_texts,
    keyed_batch,
    restore_columns,
    store,
    text_or_empty,
)

# Periods with a perfect cover, in which every nonzero difference occurs exactly once.
_PERIODS = (1, 3, 7, 13, 21, 31)
_WORD_ALPHABET = arrays.build_translation_table()
_HASH_SCHEMA = "hash long, position int"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences take every value modulo ``period``."""
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


class _Anchoring(NamedTuple):
    """Anchor sampling scheme for a given window size in words."""

    window: int
    period: int
    cover: tuple[int, ...]

    @classmethod
    def for_window(cls, window: int) -> "_Anchoring":
        """Choose the sparsest cover whose anchors span at least a third of the window.

        The minimum anchor length keeps false positive matches rare.
        """
        period = max(period for period in _PERIODS if 3 * period <= 2 * window)
        return cls(window, period, difference_cover(period))

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's starting word index and the per-text offsets into that array."""
        word_counts = np.diff(words.bounds)
        num_positions = np.where(
            word_counts >= self.window, word_counts - self.anchor_words + 1, 0
        )
        full_periods, remainders = np.divmod(num_positions, self.period)
        anchor_counts = full_periods * len(self.cover) + np.searchsorted(
            self.cover, remainders
        )
        row_idx, anchor_idx = arrays.expand_row_indices(anchor_counts)
        period_idx, cover_idx = np.divmod(anchor_idx, len(self.cover))
        starts = (
            words.bounds[row_idx]
            + period_idx * self.period
            + np.array(self.cover)[cover_idx]
        )
        return starts, arrays.sizes_to_offsets(anchor_counts)

    def extensions(self, words: Words, singleton_anchors: pa.Array) -> np.ndarray:
        """Return a mask of the words that start a window containing a duplicate anchor."""
        starts, offsets = self.anchors(words)
        duplicate_starts = starts[~bitmaps_to_mask(singleton_anchors, offsets)]
        row_idx = arrays.find_row_indices(words.bounds, duplicate_starts)
        first_windows = np.maximum(
            duplicate_starts - self.period + 1, words.bounds[row_idx]
        )
        last_windows = np.minimum(
            duplicate_starts, words.bounds[row_idx + 1] - self.window
        )
        is_candidate = np.zeros(words.bounds[-1], bool)
        is_candidate[arrays.concat_ranges(first_windows, last_windows + 1)] = True
        return is_candidate

    def hash_anchors(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Texts.of(batch["text"]).words(_WORD_ALPHABET)
        starts, offsets = self.anchors(words)
        hashes = arrays.window_hashes(words.hashes(), starts, self.anchor_words)
        row_idx, anchor_idx = arrays.expand_row_indices(np.diff(offsets))
        yield keyed_batch(
            batch,
            row_idx,
            hash=hashes.view(np.int64),
            position=anchor_idx.astype(np.int32),
        )

    def hash_extensions(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Texts.of(batch["text"]).words(_WORD_ALPHABET)
        starts = np.flatnonzero(self.extensions(words, batch["lone_anchors"]))
        word_hashes = words.hashes()
        hashes = arrays.window_hashes(word_hashes, starts, self.window).view(np.int64)
        check_hashes = arrays.chained_hashes(word_hashes, starts, self.window).view(
            np.int64
        )
        row_idx = arrays.find_row_indices(words.bounds, starts)
        positions = (starts - words.bounds[row_idx]).astype(np.int32)
        yield keyed_batch(
            batch, row_idx, hash=hashes, position=positions, check=check_hashes
        )

    def cut(
        self, column: pa.Array, singleton_anchors: pa.Array, singleton_windows: pa.Array
    ) -> pa.Array:
        texts = Texts.of(column)
        words = texts.words(_WORD_ALPHABET)
        is_duplicate = self.extensions(words, singleton_anchors) & ~bitmaps_to_mask(
            singleton_windows, words.bounds
        )
        spans = Spans.covering(is_duplicate, self.window, words.bounds)
        byte_spans = Spans(words.starts[spans.starts], words.ends[spans.ends - 1])
        return arrays.struct_column(
            n_words=np.diff(words.bounds),
            n_removed=spans.sizes_by_row(words.bounds),
            removed_spans=spans.column(words.bounds),
            kept_text=byte_spans.cut_from(texts).view(pa.string()),
        )


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization, using 128-bit hashes of
    whole windows. All occurrences are removed, including overlapping ones and those within a single
    document.

    Adds these columns to ``docs`` (``doc_id``, ``text``), replacing any of the same name:
    ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word indices, end-exclusive) and
    ``kept_text``, which preserves the whitespace around each removed span.

    Null text is treated as empty, and very long texts are loaded in full. IDs do not affect matching
    and may be null or duplicated; a duplicate row counts as another occurrence. Empty input produces
    empty output.
    """
    if window < 2:
        raise ValueError("a window has at least 2 words")
    anchoring = _Anchoring.for_window(window)

    @evaluated_once
    @arrow_udf(
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
    )
    def remove_spans(
        texts: pa.Array, singleton_anchors: pa.Array, singleton_windows: pa.Array
    ) -> pa.Array:
        return arrays.apply_in_chunks(
            anchoring.cut, texts, singleton_anchors, singleton_windows
        )

    keyed_df = to_compact_keyed_rows(docs)
    anchors_df = flat_map_texts(keyed_df, anchoring.hash_anchors, _HASH_SCHEMA)
    keyed_df = attach(
        keyed_df,
        store(
            build_singleton_bitmaps(
                count_occurrences(anchors_df, "hash"), "lone_anchors"
            )
        ),
    )
    candidates_df = flat_map_texts(
        keyed_df, anchoring.hash_extensions, f"{_HASH_SCHEMA}, check long"
    )
    keyed_df = attach(
        keyed_df,
        build_singleton_bitmaps(
            count_occurrences(candidates_df, "hash", "check"), "lone_windows"
        ),
    )

    keyed_df = keyed_df.withColumn(
        "cut", remove_spans(text_or_empty(), "lone_anchors", "lone_windows")
    )
    results = get_struct_fields(
        col("cut"), "n_words", "n_removed", "removed_spans", "kept_text"
    )
    return restore_columns(docs, keyed_df, **results)
