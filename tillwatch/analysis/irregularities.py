"""Detect order anomalies: duplicate charges, attempt bursts and orders linked by shared tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from tillwatch.functions.columns import is_true, alias_columns
from tillwatch.functions.times import minutes, seconds_between
from tillwatch.operators.attempts import (
    filter_attempts,
    attempt_window,
    payment_attempts,
)
from tillwatch.operators.components import connected_components
from tillwatch.operators.enrich import is_receipt
from tillwatch.operators.hot_groups import find_hot_keys
from tillwatch.operators.keyed import look_up
from tillwatch.operators.sliced_window import SlicedWindow, lag_value, sum_before


def duplicate_charges(
    log: DataFrame, gateway: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find paid receipts at most ``within_seconds`` after another for the same order and amount."""
    receipts = log.filter(is_receipt())
    paid_receipts = attempt_window(receipts, "amount").annotate(
        payment_attempts(receipts, gateway).filter("succeeded"),
        earlier=lag_value(struct("txn_id", "txn_time", "token")),
    )
    gap = seconds_between(col("earlier.txn_time"), col("txn_time"))
    detail_cols = alias_columns(
        previous_txn_id=col("earlier.txn_id"),
        gap_seconds=gap.cast("double"),
        same_token=is_true(col("token") == col("earlier.token")),
    )
    return paid_receipts.filter(gap <= within_seconds).select(
        "txn_id", "order_id", "amount", *detail_cols
    )


def attempt_bursts(
    log: DataFrame, gateway: DataFrame, span_minutes: int = 10, min_attempts: int = 4
) -> DataFrame:
    """Return the peak sliding window per order and day, if it has at least ``min_attempts``.

    Each attempt emits a +1 event at its timestamp and a -1 event ``span_minutes`` later. A running
    sum of these events gives the attempt count of every window without a self-join.
    """
    failure_delta = when(~col("succeeded"), col("step")).otherwise(0)
    sort_cols = ["time", "step", "txn_id"]
    window = SlicedWindow(
        _explode_window_events(filter_attempts(log), span_minutes),
        ["order_id"],
        sort_cols,
    )
    running_counts = window.annotate(
        _explode_window_events(payment_attempts(log, gateway), span_minutes),
        inside=sum_before(col("step")),
        failed_inside=sum_before(failure_delta),
    )
    attempt_count = col("inside") + 1
    peak_cols = alias_columns(
        peak_time=col("time"),
        peak_attempts=attempt_count,
        peak_failures=col("failed_inside") + failure_delta,
    )
    return (
        running_counts.filter((col("step") == 1) & (attempt_count >= min_attempts))
        .groupBy("order_id", to_date("time").alias("txn_date"))
        .agg(min_by(struct(*peak_cols), struct(-attempt_count, "time")).alias("peak"))
        .select("order_id", "txn_date", "peak.*")
    )


def _explode_window_events(attempts: DataFrame, span_minutes: int) -> DataFrame:
    txn_time = col("txn_time")
    event_time = when(col("step") == 1, txn_time).otherwise(
        txn_time + minutes(span_minutes)
    )
    return attempts.withColumn("step", explode(lit([1, -1]))).withColumn(
        "time", event_time
    )


def linked_order_groups(log: DataFrame) -> DataFrame:
    """Find connected components of orders linked, directly or transitively, by shared tokens.

    Each order is linked to its token's minimum order ID, which connects a token's orders with
    one edge per order instead of one per pair.
    """
    token_txns = log.select("token", "order_id", "txn_id").dropna(
        subset=["token", "order_id"]
    )
    shared_tokens = (
        token_txns.groupBy("token")
        .agg(*alias_columns(lowest=F.min("order_id"), highest=F.max("order_id")))
        .filter(col("lowest") < col("highest"))
    )
    linked = look_up(
        token_txns,
        shared_tokens,
        "token",
        spread_by="txn_id",
        hot=find_hot_keys(token_txns, "token"),
    )
    edges = linked.select("order_id", "lowest")
    members = connected_components(edges).toDF("order_id", "group_order_id")
    group_sizes = members.groupBy("group_order_id").agg(count("*").alias("group_size"))
    hot_keys = find_hot_keys(members, "group_order_id")
    return look_up(
        members, group_sizes, "group_order_id", spread_by="order_id", hot=hot_keys
    )
