"""Filter a large table to the keys in a batch without shuffling the whole table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from tillwatch.operators.hot_groups import look_up_skewed
from tillwatch.operators.keyed import null_safe_join, keep_highest, lacking_keys
from tillwatch.sources.scratch import materialize

MAX_PUSHDOWN_KEYS = 1_000
# A hash table of this many keys takes about 16 MB, close to Spark's auto-broadcast threshold.
MOST_BROADCAST_KEYS = 250_000
# Caps the Bloom filter's broadcast size. False positives climb above about ten keys per word.
MOST_SIEVE_WORDS = 1_000_000

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, hashes: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key_hash`` may be in ``hashes`` and definite non-matches.

    Each of the ``count`` hashes sets a few bits in one word of a Bloom filter. The filter is
    broadcast, so ``rows`` is not shuffled.
    """

    def get_word_and_mask(hash_value: Column) -> tuple[Column, Column]:
        num_words = min(count // _KEYS_PER_WORD + 1, MOST_SIEVE_WORDS)
        positions = (
            shiftright(hash_value, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
        )
        one = lit(1).cast("bigint")
        bits = (
            call_function("shiftleft", one, position.cast("int"))
            for position in positions
        )
        return pmod(shiftright(hash_value, 6 * _BITS_PER_KEY), num_words), reduce(
            Column.bitwiseOR, bits
        )

    word_index, mask = get_word_and_mask(col("_hash"))
    bloom_filter = (
        hashes.toDF("_hash")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = get_word_and_mask(key_hash)
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).drop(*bloom_filter.columns), joined.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def _align_key_types(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Cast ``keys`` to the column types in ``rows``, since a value's hash depends on its type."""
    return keys.select(
        *(col(key).try_cast(rows.schema[key].dataType) for key in keys.columns)
    )


def sifted_lacking_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``rows`` to a much smaller set of ``keys``, shuffling only Bloom filter matches."""
    key_hash = xxhash64(*keys.columns)
    candidates, unmatched = split_by_bloom_filter(
        rows, key_hash, _align_key_types(keys, rows).select(key_hash), keys.count()
    )
    return unmatched.unionByName(lacking_keys(candidates, keys))


def sifted_highest(rows: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Deduplicate like ``keep_highest``, optimized for mostly unique keys.

    Only possible duplicates are shuffled in full; for other rows, just the key hash is shuffled.
    """
    key_hash = xxhash64(*keys)
    counts = rows.groupBy(key_hash.alias("key_hash")).count()
    duplicate_hashes = materialize(counts.filter(col("count") > 1).select("key_hash"))
    candidates, unique_rows = split_by_bloom_filter(
        rows, key_hash, duplicate_hashes, duplicate_hashes.count()
    )
    return unique_rows.unionByName(keep_highest(candidates, keys, rank))


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most rows with no match in ``keys`` at scan time. Matching rows are always kept.

    The keys are counted first to choose a strategy. A small set is pushed down to Parquet as an
    IN list, which prunes buckets and skips row groups using their Bloom filters. A larger set is
    broadcast as hashes, and the largest as a Bloom filter. If the first key column is an integer,
    a min/max range filter is also applied.
    """
    keys = _align_key_types(keys, rows)
    first_key = col(keys.columns[0])
    key_type = keys.schema[0].dataType
    if isinstance(key_type, IntegralType):
        min_key, max_key, count = keys.agg(
            F.min(first_key), F.max(first_key), F.count("*")
        ).first()
        rows = rows.filter(first_key.between(min_key, max_key) | first_key.isNull())
    else:
        count = keys.count()

    can_push_down = len(keys.columns) == 1 and isinstance(
        key_type, (IntegralType, StringType)
    )
    if can_push_down and count <= MAX_PUSHDOWN_KEYS:
        values = {value for (value,) in keys.collect()}
        in_predicate = first_key.isin(sorted(values - {None}))
        return rows.filter(
            in_predicate | first_key.isNull() if None in values else in_predicate
        )
    key_hash = xxhash64(*keys.columns)
    if count <= MOST_BROADCAST_KEYS:
        broadcast_hashes = broadcast(keys.select(key_hash.alias("_wanted_hash")))
        return rows.join(broadcast_hashes, key_hash == col("_wanted_hash"), "left_semi")
    candidates, _ = split_by_bloom_filter(rows, key_hash, keys.select(key_hash), count)
    return candidates


def semi_join_on_keys(
    rows: DataFrame, keys: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Semi join ``rows`` to ``keys`` on all columns of ``keys``, with null-safe equality.

    If ``rows`` may be skewed, pass ``spread_by`` as the column to salt hot keys by.
    """
    candidates = prefilter_by_keys(rows, keys)
    if spread_by is None:
        return null_safe_join(candidates, keys.distinct(), keys.columns, "left_semi")
    # The constant field makes null keys hash like any other value, so they are salted too.
    key_columns = (col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    join_key = struct(lit(1), *key_columns).alias("_keys")
    lookup = keys.distinct().select(join_key, lit(True).alias("_wanted"))
    joined = look_up_skewed(
        candidates.select("*", join_key), lookup, "_keys", spread_by
    )
    return joined.filter("_wanted").select(*rows.columns)
