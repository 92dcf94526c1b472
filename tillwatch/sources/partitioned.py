"""Partitioned output tables, where a rerun overwrites only the partitions it writes."""

import datetime as dt
import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, lit, spark_partition_id
from pyspark.sql.types import StructType

from tillwatch.functions.columns import is_true
from tillwatch.operators.keyed import null_safe_join, lacking_keys
from tillwatch.sources.folders import Folder
from tillwatch.sources.scratch import COMPACT_CODEC
from tillwatch.sources.stored_table import StoredTable

# Merges the existing and new rows of the same date partitions into one DataFrame.
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

_STAGED, _APPLIED = "staged", "applied"
# An interrupted append leaves files here. The next append would commit them along with its own.
_TEMP_DIR_NAME = "_temporary"
_MIN_ROWS_PER_FILE = 10_000
_MAX_COALESCED_TASKS = 8


def partition_writer(
    df: DataFrame, partition_col: str, many_small: bool = False
) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite, leaving other partitions unchanged.

    Rebalancing writes one file per small partition and splits large ones across tasks. It would
    coalesce many tiny partitions into one task, so set ``many_small`` to repartition instead.
    """
    if many_small:
        df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_col
        )
    else:
        df = df.hint("rebalance", partition_col)
    writer = df.write.partitionBy(partition_col)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_partitions(
    df: DataFrame, path: str, partition_col: str, many_small: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``partition_col`` and return the full table."""
    partition_writer(df, partition_col, many_small).parquet(path)
    return read_partitions(df.sparkSession, path, df.schema)


def merge_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    merge_fn: MergeFn,
    many_small: bool = False,
) -> DataFrame:
    """Merge ``df`` into a date-partitioned table and return the full table.

    Only partitions present in ``df`` are rewritten. Partition overwrite is not atomic, so merged
    rows are first committed to a journal next to the table, used to recover interrupted writes.
    """
    spark = df.sparkSession
    _apply_journal(spark, path, partition_col, many_small)
    if not Folder(spark, path).names():
        return write_partitions(df, path, partition_col, many_small)
    existing_df = read_partitions(spark, path, df.schema).filter(
        build_partition_filter(df, partition_col)
    )
    if existing_df.isEmpty():
        return write_partitions(df, path, partition_col, many_small)
    _journal(spark, path).replace(merge_fn(existing_df, df), _STAGED)
    _apply_journal(spark, path, partition_col, many_small)
    return read_partitions(spark, path, df.schema)


def _journal(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, f"{path}_journal")


def _apply_journal(
    spark: SparkSession, path: str, partition_col: str, many_small: bool = False
) -> None:
    journal = _journal(spark, path)
    if journal.last_label() == _STAGED:
        staged_df = journal.read()
        partition_writer(staged_df, partition_col, many_small).parquet(path)
        journal.replace(staged_df.filter(lit(False)), _APPLIED)


def upsert_partitions(
    df: DataFrame, path: str, partition_col: str, key_col: str
) -> DataFrame:
    """Upsert ``df`` by ``key_col``, rewriting only the partitions that contain a matching key.

    Other partitions are appended to, so a late-arriving row does not force a partition rewrite.
    Rows appended by an interrupted call are treated as existing rows and replaced on retry.
    """
    spark = df.sparkSession
    keys_df = df.select(key_col)
    table_dir = Folder(spark, path)
    if table_dir.contains(_TEMP_DIR_NAME):
        return merge_partitions(df, path, partition_col, replace_by_keys(key_col))

    def upsert_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return lacking_keys(existing_df, keys_df).unionByName(new_df)

    _apply_journal(spark, path, partition_col)
    needs_rewrite = lit(False)
    if table_dir.names():
        existing_df = read_partitions(spark, path, df.schema).filter(
            build_partition_filter(df, partition_col)
        )
        needs_rewrite = is_true(
            build_partition_filter(
                null_safe_join(existing_df, keys_df, [key_col], "semi"), partition_col
            )
        )
        merge_partitions(df.filter(needs_rewrite), path, partition_col, upsert_rows)
    _append_partitions(df.filter(~needs_rewrite), path, partition_col)
    return read_partitions(spark, path, df.schema)


def _append_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Append one file per task and date, shuffling only if coalescing cannot avoid small files."""
    by_file = df.select(partition_col, spark_partition_id().alias("_task")).groupBy(
        partition_col, "_task"
    )
    rows_per_file, num_tasks = (
        by_file.count().agg(avg("count"), F.max("_task") + 1).first()
    )
    coalesce_factor = math.ceil(_MIN_ROWS_PER_FILE / (rows_per_file or 1))
    if coalesce_factor <= _MAX_COALESCED_TASKS:
        df = df.coalesce(math.ceil(num_tasks / coalesce_factor))
    else:
        df = df.hint("rebalance", partition_col)
    df.write.parquet(
        path, mode="append", partitionBy=partition_col, compression=COMPACT_CODEC
    )


def build_partition_filter(df: DataFrame, partition_col: str) -> Column:
    """Build a filter for the dates in ``df``, including null. Dates are few enough to collect."""
    dates = [date for (date,) in df.select(partition_col).distinct().collect()]
    return col(partition_col).isin(dates) | (isnull(partition_col) & lit(None in dates))


def replace_by_keys(*key_cols: str) -> MergeFn:
    """Return a ``MergeFn`` that upserts by ``key_cols`` within the affected partitions."""
    return lambda existing_df, new_df: lacking_keys(
        existing_df, new_df.select(*key_cols)
    ).unionByName(new_df)


def read_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the full table, with columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def list_partition_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """List the table's partition dates, or return an empty list if it does not exist."""
    matches = (
        re.fullmatch(r"\w+=(\d{4}-\d\d-\d\d)", name)
        for name in Folder(spark, path).names()
    )
    return [dt.date.fromisoformat(match[1]) for match in matches if match]
