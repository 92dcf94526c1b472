"""Remove duplicate byte sequences with a distributed sparse suffix array.

Sorting every suffix would shuffle the corpus once per byte of the match length. Instead, each
window selects one suffix by content (its minimizer), so identical windows select matching suffixes
at the same offset and adjacent windows usually share one (Grabowski and Raniszewski, "Sampling the
suffix array with minimizers", 2015).

1. Filter out suffixes whose prefix hash is unique, since they cannot match.
2. Truncate the remaining suffixes where their windows end, attach the preceding bytes as left
   context, and deduplicate them, keeping occurrence counts.
3. Range-partition the suffixes into buckets by their leading bytes, using sampled boundaries.
4. Sort each bucket with multikey quicksort. The longest common prefixes of adjacent suffixes and of
   adjacent reversed left contexts identify equal windows.
5. Compare windows in a bucket's first or last group of equal suffixes across buckets, so a
   partition boundary can fall anywhere, even among the occurrences of a very common passage.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillwatch.llm import arrays
from tillwatch.llm.arrays import Texts
from tillwatch.llm.repeats import (
    SPANS_TYPE,
    Spans,
    build_singleton_bitmaps,
    bitmaps_to_mask,
    count_occurrences,
)
from tillwatch.llm.rows import (
    attach,
    evaluated_once,
    get_struct_fields,
    flat_map_texts,
    to_keyed_rows,
    keyed_batch,
    keyed_schema,
    restore_columns,
    store,
    text_or_empty,
)
from tillwatch.llm.string_sort import SortedStrings
from tillwatch.operators.keyed import get_shuffle_partitions

_BYTES_PER_CHUNK = 1 << 15
_SUFFIXES_PER_BATCH = 20_000


class _SuffixSamples(NamedTuple):
    """Start offsets of sampled suffixes, and the first and last window that selected each one."""

    starts: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


class _WindowProcessor(NamedTuple):
    """Executor-side deduplication steps for windows of ``length`` bytes."""

    length: int
    whole_characters: bool

    @property
    def lead(self) -> int:
        """Prefix length: the minimum overlap in bytes between a window and its sampled suffix."""
        return max(self.length // 4, 1)

    def sample(self, texts: Texts) -> _SuffixSamples:
        """Select each window's minimizer: the leftmost suffix with the lowest prefix hash."""
        byte_ngrams = texts.eights()
        num_candidates = self.length - self.lead + 1
        minimizers = np.full(len(byte_ngrams) + 1, -1, np.int32)
        for start in range(0, len(byte_ngrams), _BYTES_PER_CHUNK):
            prefixes = byte_ngrams[start : start + _BYTES_PER_CHUNK + num_candidates]
            hashes = (
                prefixes & arrays.LOW_BYTE_MASKS[min(self.lead, 8)]
            ) * arrays.GOLDEN_RATIO
            positions = _sliding_argmin(hashes >> 32, num_candidates)
            minimizers[start : start + len(positions)] = start + positions

        first_invalid_starts = np.maximum(
            texts.bounds[:-1], texts.bounds[1:] - self.length + 1
        )
        minimizers[arrays.concat_ranges(first_invalid_starts, texts.bounds[1:])] = -1
        run_starts = np.flatnonzero(np.diff(minimizers, prepend=np.int32(-1)))
        valid_runs = np.flatnonzero(minimizers[run_starts] >= 0)
        return _SuffixSamples(
            minimizers[run_starts[valid_runs]].astype(np.int64),
            run_starts[valid_runs],
            run_starts[valid_runs + 1] - 1,
        )

    def contested(self, texts: Texts, singleton_prefixes: pa.Array) -> _SuffixSamples:
        """Return the sampled suffixes whose prefix hash occurs more than once."""
        samples = self.sample(texts)
        is_candidate = ~bitmaps_to_mask(
            singleton_prefixes, np.searchsorted(samples.starts, texts.bounds)
        )
        return _SuffixSamples(*(values[is_candidate] for values in samples))

    def hash_leads(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = Texts.of(batch["text"])
        starts = self.sample(texts).starts
        hashes = texts.hashes(starts, starts + self.lead).view(np.int64)
        row_idx, sample_idx = arrays.expand_row_indices(
            np.diff(np.searchsorted(starts, texts.bounds))
        )
        yield keyed_batch(
            batch, row_idx, hash=hashes, position=sample_idx.astype(np.int32)
        )

    def cut_suffixes(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = Texts.of(batch["text"])
        samples = np.array(self.contested(texts, batch["lone_leads"]))
        for offset in range(0, samples.shape[1], _SUFFIXES_PER_BATCH):
            starts, first_windows, last_windows = samples[
                :, offset : offset + _SUFFIXES_PER_BATCH
            ]
            suffixes = [
                texts.data[start:end]
                for start, end in zip(starts, last_windows + self.length)
            ]
            reversed_contexts = [
                texts.data[first:start][::-1]
                for first, start in zip(first_windows, starts)
            ]
            row_idx = arrays.find_row_indices(texts.bounds, starts)
            yield keyed_batch(
                batch,
                row_idx,
                position=(starts - texts.bounds[row_idx]).astype(np.int32),
                suffix=pa.array(suffixes, pa.binary()),
                backwards=pa.array(reversed_contexts, pa.binary()),
            )

    def sort_bucket(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sort a bucket and yield its singleton windows and boundary windows.

        Boundary windows may also occur in other buckets, so they carry a ``digest`` for comparison.
        """
        if not (batches := list(batches)):
            return
        bucket = pa.concat_batches(batches)
        sorted_suffixes, sorted_contexts = map(
            SortedStrings.of, (bucket["suffix"], bucket["backwards"])
        )
        positions = bucket["position"].to_numpy()
        suffix_counts = bucket["copies"].to_numpy()
        suffixes = bucket["suffix"].to_pylist()
        reversed_contexts = bucket["backwards"].to_pylist()

        for left_len in range(self.length - self.lead + 1):
            right_len = self.length - left_len
            rows = np.flatnonzero(
                (sorted_contexts.length >= left_len)
                & (sorted_suffixes.length >= right_len)
            )
            suffix_ranks = sorted_suffixes.classes(right_len)
            window_keys = (
                suffix_ranks[rows] * len(bucket)
                + sorted_contexts.classes(left_len)[rows]
            )
            _, first_idx, window_ids = np.unique(
                window_keys, return_index=True, return_inverse=True
            )
            window_counts = np.bincount(window_ids, suffix_counts[rows]).astype(
                np.int64
            )
            rows = rows[first_idx]

            at_boundary = (suffix_ranks[rows] == 0) | (
                suffix_ranks[rows] == suffix_ranks.max()
            )
            output_mask = at_boundary | (window_counts == 1)
            digests = np.full(len(rows), None)
            digests[at_boundary] = np.array(
                [
                    xxhash.xxh3_128_digest(
                        reversed_contexts[row][:left_len][::-1]
                        + suffixes[row][:right_len]
                    )
                    for row in rows[at_boundary]
                ],
                dtype=object,
            )
            yield keyed_batch(
                bucket,
                rows[output_mask],
                position=positions[rows[output_mask]] - left_len,
                copies=window_counts[output_mask],
                digest=pa.array(digests[output_mask], pa.binary()),
            )

    def cut(
        self,
        column: pa.Array,
        singleton_prefixes: pa.Array,
        singleton_windows: pa.Array,
    ) -> pa.Array:
        texts = Texts.of(column)
        samples = self.contested(texts, singleton_prefixes)
        is_duplicate = arrays.ranges_to_mask(
            samples.first_windows, samples.last_windows + 1, texts.bounds[-1]
        )
        is_duplicate &= ~bitmaps_to_mask(singleton_windows, texts.bounds)
        spans = Spans.covering(is_duplicate, self.length, texts.bounds)
        if self.whole_characters:
            spans = _expand_to_char_boundaries(spans, texts)
        return arrays.struct_column(
            n_removed=spans.sizes_by_row(texts.bounds),
            removed_spans=spans.column(texts.bounds),
            kept_bytes=spans.cut_from(texts),
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` 32-bit values, computed by doubling."""
    minima = values << 32 | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.int32)


def _expand_to_char_boundaries(spans: Spans, texts: Texts) -> Spans:
    """Expand spans to UTF-8 character boundaries, by up to three continuation bytes per side."""
    byte_values = np.frombuffer(texts.data, np.uint8)
    starts, ends = spans
    row_idx = arrays.find_row_indices(texts.bounds, starts)
    for _ in range(3):
        starts = np.maximum(
            starts - (byte_values[starts] >> 6 == 2), texts.bounds[row_idx]
        )
        ends = np.minimum(
            ends + (byte_values[ends] >> 6 == 2), texts.bounds[row_idx + 1]
        )
    return Spans(starts, ends).merged(texts.bounds)


def _find_singleton_windows(
    suffixes_df: DataFrame, processor: _WindowProcessor, bucket_suffixes: int
) -> DataFrame:
    """Range-partition and sort the checkpointed suffixes to find windows that occur only once."""
    min_partitions = -(-suffixes_df.count() // bucket_suffixes)
    parallelism = suffixes_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = suffixes_df.repartitionByRange(
        max(min_partitions, min(parallelism, get_shuffle_partitions(suffixes_df))),
        "suffix",
        "backwards",
    )
    schema = keyed_schema(suffixes_df, "position int, copies long, digest binary")
    windows_df = store(partitioned_df.mapInArrow(processor.sort_bucket, schema))
    interior_df = windows_df.filter(col("digest").isNull())
    boundary_df = count_occurrences(
        windows_df.filter(col("digest").isNotNull()), "digest"
    )
    return build_singleton_bitmaps(interior_df.unionByName(boundary_df), "lone_windows")


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    bucket_suffixes: int = 50_000,
) -> DataFrame:
    """Remove every sequence of ``length`` bytes that occurs more than once in the corpus.

    Texts are read as UTF-8 and matches never span documents. All occurrences are removed, including
    overlapping ones and those within a single document. With ``whole_characters``, spans expand to
    character boundaries so the output is valid UTF-8. Each task sorts about ``bucket_suffixes``
    suffixes.

    Adds these columns to ``docs`` (``doc_id``, ``text``), replacing any of the same name:
    ``n_removed``, ``removed_spans`` (zero-based byte offsets, end-exclusive) and ``kept_bytes``.

    Null text is treated as empty, and very long texts are loaded in full. IDs do not affect matching
    and may be null or duplicated; a duplicate row counts as another occurrence. Empty input produces
    empty output.
    """
    if length < 2:
        raise ValueError("a repeated string has at least 2 bytes")
    processor = _WindowProcessor(length, whole_characters)

    @evaluated_once
    @arrow_udf(f"n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary")
    def remove_spans(
        texts: pa.Array, singleton_prefixes: pa.Array, singleton_windows: pa.Array
    ) -> pa.Array:
        return arrays.apply_in_chunks(
            processor.cut, texts, singleton_prefixes, singleton_windows
        )

    keyed_df = to_keyed_rows(docs)
    prefixes_df = flat_map_texts(
        keyed_df, processor.hash_leads, "hash long, position int"
    )
    keyed_df = attach(
        keyed_df,
        store(
            build_singleton_bitmaps(
                count_occurrences(prefixes_df, "hash"), "lone_leads"
            )
        ),
    )
    suffixes_df = flat_map_texts(
        keyed_df,
        processor.cut_suffixes,
        "position int, suffix binary, backwards binary",
    )
    suffixes_df = store(count_occurrences(suffixes_df, "suffix", "backwards"))
    keyed_df = attach(
        keyed_df,
        store(_find_singleton_windows(suffixes_df, processor, bucket_suffixes)),
    )

    keyed_df = keyed_df.withColumn(
        "cut", remove_spans(text_or_empty(), "lone_leads", "lone_windows")
    )
    return restore_columns(
        docs,
        keyed_df,
        **get_struct_fields(col("cut"), "n_removed", "removed_spans", "kept_bytes"),
    )
