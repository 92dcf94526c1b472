"""Detect data skew by using a bounded sample to find hot groups too large for a single task."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    floor,
    min_by,
    rand,
    struct,
    to_json,
    xxhash64,
)

from tillwatch.operators.keyed import look_up, get_shuffle_partitions

HOT_GROUP_ROWS_CONF = "spark.tillwatch.hotGroupRows"
MAX_SAMPLED_ROWS = 100_000
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_DEFAULT_HOT_GROUP_ROWS = 50_000
_SAMPLES_PER_HOT_GROUP = 50
_SAMPLES_PER_PARTITION = 16
_MIN_SAMPLED_ROWS = 256
_MIN_SAMPLES_PER_HOT_GROUP = 4
# Spark adds the partition index to each seed, so keep them far apart to avoid identical streams.
_SAMPLE_SEED, _DRAW_SEED = 1, 1 << 32
# ``xxhash64`` skips nulls, so a null key hashes to the seed.
_NULL_HASH = 42


class SampledRow(NamedTuple):
    """A sampled row: the ``xxhash64`` of its keys, and that hash with its sort values as JSON."""

    group: int
    point: str


class SkewSample(NamedTuple):
    """A table's estimated row count and, for each grouping, the rows sampled from hot groups."""

    rows: int
    hot_picks: list[list[SampledRow]]


def point(keys: Sequence[str], order_by: Sequence[str] = ()) -> Column:
    """Build a sort key struct from the group key hash followed by the ``order_by`` columns."""
    return struct(xxhash64(*keys).alias("_group"), *order_by)


def sample_hot_groups(df: DataFrame, *groupings: Column) -> list[list[SampledRow]]:
    """Return rows sampled from the hot groups of each grouping (a ``point`` expression)."""
    return sample_groups(df, *groupings).hot_picks


def sample_groups(df: DataFrame, *groupings: Column) -> SkewSample:
    """Estimate the row count and sample hot groups for each ``point`` grouping in one pass.

    A group is hot if it is estimated to exceed ``spark.tillwatch.hotGroupRows`` rows and to fill
    a significant share of a shuffle partition. One row is kept from each of a fixed number of
    random buckets, so at most ``MAX_SAMPLED_ROWS`` are collected regardless of input size.
    """
    hot_threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS_CONF, str(_DEFAULT_HOT_GROUP_ROWS))
    )
    num_buckets = min(
        max(_SAMPLES_PER_PARTITION * get_shuffle_partitions(df), _MIN_SAMPLED_ROWS),
        MAX_SAMPLED_ROWS,
    )
    fraction = min(_SAMPLES_PER_HOT_GROUP / hot_threshold, 1.0)

    names = [f"point_{index}" for index in range(len(groupings))]
    sample_cols = (
        struct(f"{name}._group", to_json(name, JSON_TIMESTAMP_OPTIONS))
        for name in names
    )
    buckets = (
        df.select(*(grouping.alias(name) for grouping, name in zip(groupings, names)))
        .sample(fraction, seed=_SAMPLE_SEED)
        .withColumn("draw", rand(_DRAW_SEED))
        .groupBy(floor(col("draw") * num_buckets))
        .agg(
            count("*").alias("draws"),
            *(min_by(name, "draw").alias(name) for name in names),
        )
        .select(
            "draws", *(column.alias(name) for column, name in zip(sample_cols, names))
        )
        .collect()
    )
    if not buckets:
        return SkewSample(0, [[] for _ in groupings])
    row_count = sum(bucket.draws for bucket in buckets) / fraction
    rows_per_sample = row_count / len(buckets)
    min_samples = max(_MIN_SAMPLES_PER_HOT_GROUP, hot_threshold / rows_per_sample)

    def filter_hot_samples(samples: list[SampledRow]) -> list[SampledRow]:
        group_counts = Counter(sample.group for sample in samples)
        return sorted(
            {sample for sample in samples if group_counts[sample.group] >= min_samples}
        )

    hot_samples = [
        filter_hot_samples([SampledRow(*bucket[name]) for bucket in buckets])
        for name in names
    ]
    return SkewSample(round(row_count), hot_samples)


def non_null_key_hashes(samples: list[SampledRow]) -> list[int]:
    """Return the sorted, distinct ``xxhash64`` hashes of the non-null sampled keys."""
    return sorted({sample.group for sample in samples} - {_NULL_HASH})


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return the ``xxhash64`` of each hot, non-null value of ``key``."""
    return non_null_key_hashes(*sample_hot_groups(df, point([key])))


def look_up_skewed(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Sample ``df`` for hot keys, then join with ``look_up``, salting those keys."""
    return look_up(df, lookup, key, spread_by, find_hot_keys(df, key))
