"""Deduplicate lines shared by many documents, such as notices and menus, keeping them in only one.

1. All line hashes pass through two Bloom filters. A hash already in the seen-once filter is added
   to the seen-twice filter. The seen-once filter grows with the corpus, so it is sharded and each
   shard exists only within the task that builds it.
2. Lines that match the seen-twice filter are duplicate candidates. Only their text is shuffled, to
   confirm the duplicate and choose the document that retains it.
3. That step computes which candidates to retain rather than which to drop. This needs only the
   top-ranked few documents per line, so each task emits only those, however common the line is.

Documents without candidate lines are never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_set,
    desc_nulls_last,
    lit,
    pmod,
    row_number,
)

from tillwatch.llm import arrays
from tillwatch.llm.rows import (
    KEY,
    attach,
    evaluated_once,
    get_struct_fields,
    flat_map_texts,
    to_keyed_rows,
    keyed_batch,
    restore_columns,
    store,
    text_or_empty,
)

_LINES_PER_SHARD = 1 << 20
_ONCE_BITS_PER_LINE, _TWICE_BITS_PER_LINE = 32, 4
_BITS_PER_HASH = 4


class BloomFilter(NamedTuple):
    """A blocked Bloom filter over hashes. Lookups may give false positives but no false negatives.

    All bits for a hash fall in a single 64-bit word. ``words`` has one row per shard.
    """

    words: np.ndarray

    @classmethod
    def empty(cls, words: int) -> "BloomFilter":
        """Create an empty single-shard filter with the given number of words."""
        return cls(np.zeros((1, words), np.uint64))

    def add(self, hashes: np.ndarray) -> None:
        """Add the hashes to the filter."""
        index, masks = self._locate(hashes)
        np.bitwise_or.at(self.words, index, masks)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash might be in the filter."""
        index, masks = self._locate(hashes)
        return self.words[index] & masks == masks

    def _locate(
        self, hashes: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        num_shards, words_per_shard = self.words.shape
        mixed_hashes = arrays.mix64(hashes)
        masks = np.zeros(len(hashes), np.uint64)
        for _ in range(_BITS_PER_HASH):
            masks |= np.uint64(1) << (mixed_hashes & 63)
            mixed_hashes >>= 6
        return (hashes % num_shards, mixed_hashes % words_per_shard), masks


class _Lines(NamedTuple):
    """The flattened lines of a batch of texts.

    ``first`` maps each line to the first occurrence of its key in the same text. ``eligible``
    indexes the first occurrences long enough to compare, and ``hashes`` holds their key hashes.
    """

    lines: pa.Array
    keys: pa.Array
    bounds: np.ndarray
    first: np.ndarray
    eligible: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> "_Lines":
        split = pc.split_pattern(texts, "\n")
        lines = split.flatten()
        bounds = split.offsets.to_numpy()
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        row_indices, _ = arrays.expand_row_indices(np.diff(bounds))
        pairs = row_indices * len(lines) + keys.dictionary_encode().indices.to_numpy()
        _, first_indices, inverse = np.unique(
            pairs, return_index=True, return_inverse=True
        )
        eligible = first_indices[
            pc.utf8_length(keys).to_numpy()[first_indices] >= min_chars
        ]
        key_bytes = keys.take(eligible).cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, key_bytes), np.uint64, len(key_bytes)
        )
        return cls(
            lines, keys, bounds, first_indices[inverse], eligible, hashes.view(np.int64)
        )


class _DuplicateLineFilter(NamedTuple):
    """Executor-side duplicate detection and removal using the broadcast seen-twice filter."""

    min_chars: int
    twice_seen: Broadcast

    def suspects(self, texts: pa.Array) -> tuple[_Lines, np.ndarray]:
        lines = _Lines.of(texts, self.min_chars)
        return (
            lines,
            lines.eligible[BloomFilter(self.twice_seen.value).holds(lines.hashes)],
        )

    def has_suspects(self, texts: pa.Array) -> pa.Array:
        lines, candidates = self.suspects(texts)
        return pa.array(
            np.isin(
                np.arange(len(texts)), arrays.find_row_indices(lines.bounds, candidates)
            )
        )

    def list_suspects(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lines, candidates = self.suspects(batch["text"])
        row_indices = arrays.find_row_indices(lines.bounds, candidates)
        line_numbers = (candidates - lines.bounds[row_indices]).astype(np.int32)
        yield keyed_batch(
            batch, row_indices, key=lines.keys.take(candidates), line=line_numbers
        )

    def cut(self, texts: pa.Array, spared: pa.Array) -> pa.Array:
        lines, candidates = self.suspects(texts)
        retained_row_indices = pc.list_parent_indices(spared).to_numpy()
        drop_mask = np.zeros(len(lines.lines), bool)
        drop_mask[candidates] = True
        drop_mask[lines.bounds[retained_row_indices] + spared.flatten().to_numpy()] = (
            False
        )
        is_dropped = drop_mask[lines.first]

        dropped = np.flatnonzero(is_dropped)
        line_numbers = (
            dropped - lines.bounds[arrays.find_row_indices(lines.bounds, dropped)]
        )
        dropped_bounds = np.searchsorted(dropped, lines.bounds)
        kept_lines = arrays.list_column(
            lines.lines.filter(~is_dropped), lines.bounds - dropped_bounds
        )
        return arrays.struct_column(
            n_lines=np.diff(lines.bounds).astype(np.int64),
            dropped_lines=arrays.list_column(
                line_numbers.astype(np.int32), dropped_bounds
            ),
            kept_text=pc.binary_join(kept_lines, pa.scalar("\n", texts.type)),
        )


def build_duplicate_filter(hashes: DataFrame, max_bytes: int) -> BloomFilter:
    """Build a Bloom filter of at most ``max_bytes`` containing every duplicated ``hash``.

    ``hashes`` is scanned twice, so it should already be materialized.
    """
    count = hashes.count()
    max_words = max(max_bytes // 8, 1)
    num_shards = min(count // _LINES_PER_SHARD + 1, max_words)
    once_words = count // num_shards * _ONCE_BITS_PER_LINE // 64 + 1
    twice_words = min(
        count // num_shards * _TWICE_BITS_PER_LINE // 64 + 1, max_words // num_shards
    )

    def build_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once = BloomFilter.empty(once_words)
        seen_twice = BloomFilter.empty(twice_words)
        for batch in batches:
            unique_hashes, counts = np.unique(
                batch["hash"].to_numpy(), return_counts=True
            )
            seen_twice.add(unique_hashes[(counts > 1) | seen_once.holds(unique_hashes)])
            seen_once.add(unique_hashes)
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "words": [seen_twice.words.tobytes()]}
        )

    by_shard = hashes.withColumn("shard", pmod("hash", lit(num_shards))).groupBy(
        "shard"
    )
    shard_filters = by_shard.applyInArrow(build_shard, "shard long, words binary")
    words = np.zeros((num_shards, twice_words), np.uint64)
    for shard, shard_bytes in shard_filters.collect():
        words[shard] = np.frombuffer(shard_bytes, np.uint64)
    return BloomFilter(words)


def _hash_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """Return a ``hash`` for each distinct eligible line key in each text.

    Each batch emits at most two copies of a hash, which is enough to detect a duplicate.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                batch["text"][row_slice]
                for row_slice in arrays.iter_row_chunks(batch["text"])
            )
            hashes = np.concatenate(
                [_Lines.of(chunk, min_chars).hashes for chunk in chunks]
            )
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch(
                {"hash": np.repeat(unique_hashes, np.minimum(counts, 2))}
            )

    return rows.select(text_or_empty().alias("text")).mapInArrow(
        hash_lines, "hash long"
    )


def _find_retained_lines(
    candidates: DataFrame, min_documents: int, highest_id_keeps: bool
) -> DataFrame:
    """Return the candidate line numbers to retain for each ``KEY``, in the ``spared`` column.

    A line is retained if fewer than ``min_documents`` documents contain it, or if this document
    ranks first among them.
    """
    sort_order = desc_nulls_last if highest_id_keeps else asc_nulls_last
    key_window = Window.partitionBy("key")
    rank = row_number().over(key_window.orderBy(*map(sort_order, KEY)))
    top_ranked = candidates.withColumn("rank", rank).filter(
        col("rank") <= min_documents
    )
    with_counts = top_ranked.withColumn("holders", F.max("rank").over(key_window))
    retained_lines = with_counts.filter(
        (col("rank") == 1) | (col("holders") < min_documents)
    )
    return retained_lines.groupBy(*KEY).agg(collect_set("line").alias("spared"))


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    highest_id_keeps: bool = False,
    max_filter_bytes: int = 128 << 20,
) -> DataFrame:
    """Deduplicate lines that appear in at least ``min_documents`` documents.

    The document with the lowest id keeps the line, or the highest if ``highest_id_keeps`` is set.
    Lines are split on line feeds and compared by key: the line with ASCII whitespace trimmed and
    A-Z lowercased. Keys shorter than ``min_chars`` code points are always kept. Only the seen-twice
    filter is broadcast, at half a byte per line up to ``max_filter_bytes``. Past that limit, false
    positives increase until every line is a candidate; the result is the same for any filter size.

    Adds these columns to ``docs`` (``doc_id``, ``text``), replacing any with the same names:
    ``n_lines``, ``dropped_lines`` (zero-based line numbers) and ``kept_text``. A null or empty text
    counts as one empty line, and long texts are not truncated. Null ids rank last, and a hash of
    the text breaks ties between equal ids. Duplicate rows are preserved, count as separate
    documents and get the same result. Empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least 2 documents")
    rows = to_keyed_rows(docs)
    seen_twice = build_duplicate_filter(
        store(_hash_lines(rows, min_chars)), max_filter_bytes
    )
    line_filter = _DuplicateLineFilter(
        min_chars, docs.sparkSession.sparkContext.broadcast(seen_twice.words)
    )

    @arrow_udf("boolean")
    def has_candidates(texts: pa.Array) -> pa.Array:
        return arrays.apply_in_chunks(line_filter.has_suspects, texts)

    @evaluated_once
    @arrow_udf("n_lines long, dropped_lines array<int>, kept_text string")
    def drop_lines(texts: pa.Array, spared: pa.Array) -> pa.Array:
        return arrays.apply_in_chunks(line_filter.cut, texts, spared)

    candidates = flat_map_texts(rows, line_filter.list_suspects, "key string, line int")
    retained_lines = store(
        _find_retained_lines(candidates, min_documents, highest_id_keeps)
    )
    is_candidate_row = has_candidates(text_or_empty())
    candidate_rows = rows.filter(is_candidate_row)
    clean_rows = rows.filter(~is_candidate_row)
    rows = attach(candidate_rows, retained_lines).unionByName(
        clean_rows, allowMissingColumns=True
    )
    rows = rows.withColumn("cut", drop_lines(text_or_empty(), "spared"))
    return restore_columns(
        docs,
        rows,
        **get_struct_fields(col("cut"), "n_lines", "dropped_lines", "kept_text")
    )
