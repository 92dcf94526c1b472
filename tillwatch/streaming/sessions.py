"""Sessionize each order's payment attempts into checkout sessions using an inactivity gap.

Spark's session windows emit results only after the watermark passes, which would drop late rows.
This job accepts arbitrarily late rows, and a late row can merge two stored sessions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillwatch.functions.columns import is_true, sum_money, alias_columns
from tillwatch.functions.times import minutes, time_bucket
from tillwatch.operators.attempts import filter_attempts
from tillwatch.operators.enrich import is_receipt
from tillwatch.sources.schemas import TRANSACTIONS
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import stream_table
from tillwatch.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    batch_label,
    run_stream,
)

SESSION_GAP_MINUTES = 20


def build_partial_sessions(log: DataFrame) -> DataFrame:
    """Aggregate attempts by order and ``SESSION_GAP_MINUTES`` bucket, which cannot span a gap."""
    is_successful = is_true(col("is_successful"))
    attempt_cols = alias_columns(
        part=time_bucket(col("txn_time"), SESSION_GAP_MINUTES),
        session_start=col("txn_time"),
        session_end=col("txn_time"),
        attempts=lit(1),
        successes=is_successful.cast("int"),
        paid_amount=when(is_successful & is_receipt(), col("amount")),
    )
    return _aggregate_session_parts(
        filter_attempts(log).select("order_id", *attempt_cols)
    )


def merge_partial_sessions(partials_df: DataFrame) -> DataFrame:
    """Merge partial and existing sessions that overlap or are at most ``SESSION_GAP_MINUTES`` apart.

    An order has at most 72 of each per day, regardless of its number of attempts.
    """
    order_window = Window.partitionBy("order_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partials_df.withColumn(
        "paused", col("session_start") > max_previous_end + minutes(SESSION_GAP_MINUTES)
    )
    return _aggregate_session_parts(
        flagged_df.withColumn("part", count_if("paused").over(order_window))
    )


def _aggregate_session_parts(partials_df: DataFrame) -> DataFrame:
    aggregations = alias_columns(
        session_start=F.min("session_start"),
        session_end=F.max("session_end"),
        attempts=F.sum("attempts"),
        successes=F.sum("successes"),
        paid_amount=sum_money(col("paid_amount")),
    )
    return partials_df.groupBy("order_id", "part").agg(*aggregations).drop("part")


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain a stored table of all sessions, including open ones, and return that table."""
    job_dir = f"{output_dir}/sessions"
    sessions_table = StoredTable(
        spark, f"{job_dir}/sessions", ["order_id", "session_start"]
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        if sessions_table.last_label() == batch_label(batch_id):
            return
        partials_df = build_partial_sessions(batch_df)
        existing_df = sessions_table.rows_matching(
            batch_df.select("order_id"), like=partials_df
        )
        sessions_table.swap(
            existing_df,
            merge_partial_sessions(partials_df.unionByName(existing_df)),
            batch_label(batch_id),
        )

    log_stream = stream_table(spark, data_dir, TRANSACTIONS, pace.files_per_batch)
    run_stream(log_stream.writeStream.foreachBatch(update_sessions), job_dir, pace)
    return sessions_table.read()
