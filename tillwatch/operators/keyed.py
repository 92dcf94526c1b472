"""Skew-resistant joins and aggregations by key."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode_outer,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

DELETED_COLUMN = "_deleted"
ROWS_PER_TASK = 500_000

_SALTS_PER_PARTITION = 8


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    hot: Sequence[int] = (),
) -> DataFrame:
    """Left join skewed ``rows`` to ``lookup``, which must have only a few rows per ``key``.

    Rows with a null key are distributed by ``spread_by`` so they do not land in one task. Keys
    whose ``xxhash64`` is in ``hot`` are salted by the same column, and their lookup rows are
    replicated for every salt. Both sides are read directly from a shuffle, so adaptive query
    execution can split any other skewed key.
    """
    left_key = col(key)
    right_key = col("_key").cast(rows.schema[key].dataType)
    lookup = lookup.withColumnRenamed(key, "_key")
    left_hash = xxhash64(left_key)
    right_hash = xxhash64(right_key)
    if hot:
        num_salts = salt_count(rows)
        salt_values = when(right_hash.isin(hot), sequence(lit(0), lit(num_salts - 1)))
        lookup = lookup.withColumn("_salt", explode_outer(salt_values))
        left_hash = xxhash64(
            left_key, when(left_hash.isin(hot), pmod(F.hash(spread_by), num_salts))
        )
        right_hash = xxhash64(right_key, "_salt")
    join_key = when(left_key.isNull(), xxhash64(spread_by)).otherwise(left_hash)
    # Express key equality as a range to keep it out of the sort key, which stays a single integer.
    join_condition = (join_key == right_hash) & left_key.between(right_key, right_key)
    if hot:
        # Spark's runtime filter needs an unsalted key to trace back to the lookup table scan.
        join_condition &= xxhash64(left_key) == xxhash64(right_key)
    return rows.join(lookup, join_condition, "left").drop("_key", "_salt")


def look_up_in_buckets(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    hot: Sequence[int] = (),
) -> DataFrame:
    """Left join like ``look_up``, without shuffling a lookup table that is bucketed by ``key``.

    Salting would force a shuffle. Instead, rows with a null or ``hot`` key are distributed across
    the buckets unmatched, and the few lookup rows for the hot keys are added by a broadcast join.
    """
    left_key = col(key)
    values = struct(*(name for name in lookup.columns if name != key))
    lookup_structs = lookup.select(left_key.alias("_key"), values.alias("_found"))
    is_null_or_hot = left_key.isNull() | xxhash64(left_key).isin(list(hot))
    join_key = when(
        is_null_or_hot, F.hash(spread_by).cast(lookup.schema[key].dataType)
    ).otherwise(left_key)
    joined = rows.join(
        lookup_structs, (join_key == col("_key")) & ~is_null_or_hot, "left"
    )
    if hot:
        hot_lookup = lookup_structs.filter(xxhash64("_key").isin(list(hot))).toDF(
            "_hot_key", "_hot_found"
        )
        joined = joined.join(broadcast(hot_lookup), left_key == col("_hot_key"), "left")
        joined = joined.withColumn("_found", coalesce("_hot_found", "_found"))
    return joined.select(*rows.columns, "_found.*")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions for the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, using the estimated ``row_count`` so partitions fit in memory."""
    num_partitions = row_count // ROWS_PER_TASK + 1
    if num_partitions == 1:
        return rows.repartition(*keys)
    return rows.repartition(max(num_partitions, get_shuffle_partitions(rows)), *keys)


def salt_count(rows: DataFrame) -> int:
    """Return the number of salts needed to spread a hot key evenly across shuffle partitions."""
    return _SALTS_PER_PARTITION * get_shuffle_partitions(rows)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def lacking_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``rows`` to ``keys`` on all columns of ``keys``, with null-safe equality."""
    return null_safe_join(rows, keys, keys.columns, "left_anti")


def keep_highest(rows: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Keep the row with the highest ``rank`` per key, deduplicating map-side before the shuffle."""
    values = struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(max_by(values, rank).alias("_best"))
    return deduplicated.select(*keys, "_best.*").select(*rows.columns)


def diff_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between two tables, with ``change_kind`` and new values.

    ``change_kind`` is ``insert``, ``update`` or ``delete``; a deleted key has null values.
    """
    values = struct(*(name for name in new.columns if name not in keys))
    combined = old.select(*keys, values.alias("_old")).unionByName(
        new.select(*keys, values.alias("_new")), allowMissingColumns=True
    )
    paired = combined.groupBy(*keys).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new")
    )
    before, after = col("_old"), col("_new")
    change_kind = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return paired.filter(~before.eqNullSafe(after)).select(
        *keys, change_kind.alias("change_kind"), "_new.*"
    )


def to_merge_rows(changes: DataFrame) -> DataFrame:
    """Convert the output of ``diff_tables`` to input rows for ``StoredTable.merge``."""
    return changes.withColumn(DELETED_COLUMN, col("change_kind") == "delete").drop(
        "change_kind"
    )
