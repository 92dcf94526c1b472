"""Validate the warehouse layout reports rely on: date partitions, order index and token buckets.

Reports skip old partitions and read only part of the gateway report, so they cannot detect
inconsistencies with the data they skip. Each check here scans its tables in full and returns one
row per ``fault`` and ``key`` with the ``stored`` and ``expected`` values, all as strings. Rows are
partially aggregated per order or token before the shuffle, and no joins are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
    to_date,
    to_json,
)

from tillwatch.operators.enrich import distinct_responses
from tillwatch.operators.recent import order_spans, merge_order_spans
from tillwatch.sources.schemas import LOG_DATE_COLUMN


def _finding_columns(
    fault: str, key: str, stored: Column, expected: Column
) -> list[Column]:
    columns = {
        "fault": lit(fault),
        "key": col(key),
        "stored": stored,
        "expected": expected,
    }
    return [value.cast("string").alias(name) for name, value in columns.items()]


def _find_mismatches(
    fault: str, key: str, stored: DataFrame, expected: DataFrame
) -> DataFrame:
    """Compare two tables with one ``value`` per ``key``, using null where a key is missing."""
    combined = stored.withColumnRenamed("value", "stored").unionByName(
        expected.withColumnRenamed("value", "expected"), allowMissingColumns=True
    )
    paired = combined.groupBy(key).agg(
        *(F.max(side).alias(side) for side in ("stored", "expected"))
    )
    stored_col = col("stored")
    expected_col = col("expected")
    return paired.filter(~stored_col.eqNullSafe(expected_col)).select(
        _finding_columns(fault, key, stored_col, expected_col)
    )


def find_wrong_partition_transactions(log: DataFrame) -> DataFrame:
    """Report ``wrong_date`` for rows outside their UTC date partition, which pruning may skip."""
    stored = col(LOG_DATE_COLUMN)
    expected = to_date("txn_time")
    return log.filter(~stored.eqNullSafe(expected)).select(
        _finding_columns("wrong_date", "txn_id", stored, expected)
    )


def find_duplicate_transactions(log: DataFrame) -> DataFrame:
    """Report ``repeated_id`` for duplicate transactions, e.g. one redelivered with a new date."""
    duplicates = log.groupBy("txn_id").count().filter(col("count") > 1)
    return duplicates.select(
        _finding_columns("repeated_id", "txn_id", col("count"), lit(1))
    )


def find_order_span_mismatches(log: DataFrame, spans: DataFrame) -> DataFrame:
    """Report ``wrong_span`` if an order's merged span differs from the log's. Allow stale spans."""
    span = concat_ws(" to ", "began", "last_date").alias("value")
    sides = (merge_order_spans(spans), order_spans(log.drop(LOG_DATE_COLUMN)))
    return _find_mismatches(
        "wrong_span", "order_id", *(s.select("order_id", span) for s in sides)
    )


def find_token_bucket_mismatches(gateway: DataFrame, by_token: DataFrame) -> DataFrame:
    """Report ``wrong_responses`` for tokens whose bucket has missing or extra responses.

    Only responses that affect the rates count. Both sides are deduplicated with
    ``distinct_responses``, which bounds the size of each token's list.
    """
    stored = distinct_responses(by_token)
    expected = distinct_responses(gateway)
    response = struct(*expected.drop("token").columns)
    responses_json = to_json(sort_array(collect_list(response))).alias("value")
    sides = (side.groupBy("token").agg(responses_json) for side in (stored, expected))
    return _find_mismatches("wrong_responses", "token", *sides)


def audit_warehouse_layout(
    log: DataFrame, spans: DataFrame, gateway: DataFrame, by_token: DataFrame
) -> DataFrame:
    """Union the findings of all four checks. The result is empty for a consistent warehouse."""
    checks = (
        find_wrong_partition_transactions(log),
        find_duplicate_transactions(log),
        find_order_span_mismatches(log, spans),
        find_token_bucket_mismatches(gateway, by_token),
    )
    return reduce(DataFrame.union, checks)
