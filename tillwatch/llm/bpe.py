"""BPE encoding with a lookup table of distinct words, and decoding with a vocabulary table.

BPE merges run once per distinct word. The token ids are then joined back to word positions in two
ways. The most frequent words (the hot keys) are broadcast in a size-limited table that every task
joins locally. All other words go through a shuffle join, with any remaining hot keys salted.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)
from tokenizers import Tokenizer

from tillwatch.llm import arrays
from tillwatch.llm.rows import (
    KEY,
    attach,
    evaluated_once,
    to_keyed_rows,
    restore_columns,
    store,
    text_or_empty,
)
from tillwatch.operators.hot_groups import MAX_SAMPLED_ROWS
from tillwatch.operators.keyed import look_up, salt_count

# This Arrow batch size leaves enough worker memory for the broadcast frequent-word table.
TEXT_BYTES_PER_BATCH = 1 << 23

_WHITE_SPACE = r"[ \t-\r]+"
_PROBE_TEXT = "It's  one,\n\ntwo\t3 .\x0b\x0c\r x"
_BYTES_PER_FREQUENT_WORD = 32
_MIN_HOT_WORD_COUNT = 1_000
_WORD_BYTES_PER_CALL = 1 << 13
_RARE_SLOT = 0


def _load_tokenizer_json(tokenizer_path: str) -> str:
    """Load and validate the tokenizer, and return it as JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoding = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
    word_encoding = tokenizer.encode(
        _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
    )
    if text_encoding.ids != word_encoding.ids or tokenizer.decoder is not None:
        raise ValueError(f"{tokenizer_path} must drop white space and have no decoder")
    return tokenizer.to_str()


def build_word_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Split on ASCII whitespace and return each distinct ``word`` with its ``count`` and ``ids``."""
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        _load_tokenizer_json(tokenizer_path)
    )

    @arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)

        def encode_chunk(words: pa.Array) -> pa.Array:
            encoded = tokenizer.encode(
                words.to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
            return arrays.list_column(pa.array(encoded.ids, pa.int32()), bounds)

        for words in batches:
            yield arrays.apply_in_chunks(
                encode_chunk, words, limit=_WORD_BYTES_PER_CALL
            )

    words = docs.select(explode(split(_valid_text(), _WHITE_SPACE)).alias("word"))
    return words.groupBy("word").count().withColumn("ids", encode_words("word"))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _is_frequent(word_table: DataFrame, word_budget: int) -> Column:
    """Return a predicate selecting the most frequent words that fit the word and byte budgets."""
    freq_bin = floor(8 * log2("count"))
    byte_budget = word_budget * _BYTES_PER_FREQUENT_WORD
    histogram = (
        word_table.groupBy(freq_bin)
        .agg(count("*"), F.sum(octet_length("word")))
        .collect()
    )
    for bin_value, num_words, num_bytes in sorted(histogram, reverse=True):
        word_budget = word_budget - num_words
        byte_budget = byte_budget - num_bytes
        if min(word_budget, byte_budget) < 0:
            return freq_bin > bin_value
    return lit(True)


def _find_hot_word_hashes(word_table: DataFrame) -> list[int]:
    """Return the ``xxhash64`` of each word frequent enough to skew a shuffle partition."""
    (total,) = word_table.agg(F.sum("count")).first()
    threshold = max(
        (total or 0) / min(salt_count(word_table), MAX_SAMPLED_ROWS),
        _MIN_HOT_WORD_COUNT,
    )
    hot_words = word_table.filter(col("count") >= threshold)
    return [word_hash for (word_hash,) in hot_words.select(xxhash64("word")).collect()]


def _compress_slots(slots: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compress each text's slots for the shuffle, transposing to group the mostly zero high bytes."""
    compressor = zstandard.ZstdCompressor(level=1)
    slot_bytes = slots.astype("<u4").view(np.uint8).reshape(-1, 4)
    byte_planes = (
        slot_bytes[start:end].T.tobytes() for start, end in zip(bounds, bounds[1:])
    )
    return pa.array(map(compressor.compress, byte_planes), pa.binary())


def _decompress_slots(compressed_slots: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    buffers = map(zstandard.ZstdDecompressor().decompress, compressed_slots.to_pylist())
    byte_planes = [np.frombuffer(buffer, np.uint8).reshape(4, -1) for buffer in buffers]
    slots = np.concatenate(byte_planes, axis=1).T.copy().view("<u4").ravel()
    return slots.astype(np.int64), arrays.sizes_to_offsets(
        [planes.shape[1] for planes in byte_planes]
    )


def _match_frequent_words(frequent_words: Broadcast) -> Column:
    """Return each text's ``slots`` (1-based frequent-word indices, 0 if rare) and ``rare`` words."""

    def match_chunk(texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        bounds = word_lists.offsets.to_numpy()
        # Build the hash table on the chunk's distinct words, since they are the smaller side.
        dict_encoded = words.dictionary_encode()
        dict_indices = pc.index_in(frequent_words.value, dict_encoded.dictionary)
        slot_lookup = np.full(len(dict_encoded.dictionary), _RARE_SLOT, np.int32)
        slot_lookup[dict_indices.drop_null()] = (
            pc.indices_nonzero(dict_indices.is_valid()).to_numpy() + 1
        )
        slots = slot_lookup[dict_encoded.indices]
        rare_indices = np.flatnonzero(slots == _RARE_SLOT)
        rare_words = arrays.list_column(
            words.take(rare_indices), np.searchsorted(rare_indices, bounds)
        )
        return arrays.struct_column(
            slots=_compress_slots(slots, bounds), rare=rare_words
        )

    @evaluated_once
    @arrow_udf("slots binary, rare array<string>")
    def match_words(texts: pa.Array) -> pa.Array:
        return arrays.apply_in_chunks(
            match_chunk, texts, limit=2 * TEXT_BYTES_PER_BATCH
        )

    return match_words(_valid_text())


def _join_rare_words(matched_df: DataFrame, rare_table: DataFrame) -> DataFrame:
    """Return ``rare_ids`` per ``KEY``: the token ids of each rare word, in text order."""
    occurrences = matched_df.select(
        *KEY, posexplode("words.rare").alias("position", "word")
    )
    hashed_df = occurrences.withColumn("place", F.hash(*KEY, "position"))
    lookup_df = rare_table.drop("count").hint("merge")
    hot_hashes = _find_hot_word_hashes(rare_table)
    encoded_df = (
        look_up(hashed_df, lookup_df, "word", "place", hot_hashes)
        if hot_hashes
        else hashed_df.join(lookup_df, "word")
    )
    sorted_entries = sort_array(collect_set(struct("position", "ids")))
    return encoded_df.groupBy(*KEY).agg(sorted_entries["ids"].alias("rare_ids"))


def _merge_token_ids(frequent_ids: Broadcast) -> Column:
    """Merge the token ids of each text's frequent and rare words by position."""

    def merge_chunk(compressed_slots: pa.Array, rare_ids: pa.Array) -> pa.Array:
        slots, bounds = _decompress_slots(compressed_slots)
        is_rare = slots == _RARE_SLOT
        matched_ids = frequent_ids.value.take(slots[~is_rare] - 1)
        all_ids = pa.concat_arrays(
            [matched_ids, rare_ids.flatten().cast(matched_ids.type)]
        )
        take_indices = (
            np.where(
                is_rare, len(matched_ids) + np.cumsum(is_rare), np.cumsum(~is_rare)
            )
            - 1
        )
        ids_per_word = all_ids.take(take_indices)
        return arrays.list_column(
            ids_per_word.flatten(), ids_per_word.offsets.to_numpy()[bounds]
        )

    @arrow_udf("array<int>")
    def merge_ids(compressed_slots: pa.Array, rare_ids: pa.Array) -> pa.Array:
        return arrays.apply_in_chunks(merge_chunk, compressed_slots, rare_ids)

    return merge_ids("slots", "rare_ids")


def encode(
    docs: DataFrame, tokenizer_path: str, max_broadcast_words: int = 1_000_000
) -> DataFrame:
    """Add a ``token_ids`` column matching the tokenizers library, without adding special tokens.

    The tokenizer must drop whitespace so that words can be encoded independently. At most
    ``max_broadcast_words`` words, averaging up to 32 bytes, are broadcast; this limit does not affect
    the result. On small executors, call ``limit_arrow_batches`` with ``TEXT_BYTES_PER_BATCH``.

    ``docs`` requires ``doc_id`` and ``text``; an existing ``token_ids`` column is overwritten. Null
    or empty texts yield no tokens, and long texts are not truncated. Document ids may be null or
    duplicated, duplicate rows are preserved, and empty input yields empty output.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    word_table = store(build_word_table(docs, tokenizer_path))
    is_frequent = _is_frequent(word_table, max_broadcast_words)
    frequent_table = (
        word_table.filter(is_frequent).toArrow().sort_by([("count", "descending")])
    )

    word_matches = _match_frequent_words(
        broadcast(frequent_table["word"].combine_chunks())
    )
    matched_df = to_keyed_rows(docs).withColumn("words", word_matches)
    rare_ids = store(_join_rare_words(matched_df, word_table.filter(~is_frequent)))
    joined_df = attach(
        matched_df.withColumn("slots", col("words.slots")).drop("words"), rare_ids
    )
    return restore_columns(
        docs,
        joined_df,
        token_ids=_merge_token_ids(broadcast(frequent_table["ids"].combine_chunks())),
    )


def build_vocab_table(spark: SparkSession, tokenizer_path: str) -> DataFrame:
    """Return every token ``id`` up to the maximum with its ``piece``, which is null for unused ids."""
    tokenizer = Tokenizer.from_str(_load_tokenizer_json(tokenizer_path))
    ids = range(max(tokenizer.get_vocab().values()) + 1)
    return spark.createDataFrame(
        pa.table({"id": ids, "piece": [*map(tokenizer.id_to_token, ids)]})
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column: the space-separated pieces of ``token_ids``, special tokens included.

    The table from ``build_vocab_table`` is no larger than the tokenizer file. It is sent to every
    task as an array indexed by id, so lookups preserve token order and need no shuffle. Null and
    unknown ids are skipped, a null list yields an empty string, and an existing ``decoded`` column
    is overwritten.
    """
    pieces_by_id = sort_array(collect_list(struct("id", "piece")))["piece"]
    vocab = (
        build_vocab_table(encoded_df.sparkSession, tokenizer_path)
        .agg(pieces_by_id)
        .scalar()
    )
    # Hold the vocabulary in the output column temporarily to avoid a column name collision.
    pieces = transform("token_ids", lambda token_id: get("decoded", token_id))
    text = coalesce(array_join(pieces, " "), lit(""))
    return encoded_df.withColumn("decoded", vocab).withColumn("decoded", text)
