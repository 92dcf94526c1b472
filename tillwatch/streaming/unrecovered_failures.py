"""Streaming alerts for failed payments with no successful retry within the grace period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from tillwatch.functions.columns import is_true, alias_columns
from tillwatch.functions.times import minutes, time_bucket
from tillwatch.operators.attempts import filter_attempts
from tillwatch.operators.hot_groups import look_up_skewed
from tillwatch.operators.narrowing import semi_join_on_keys
from tillwatch.sources.schemas import TRANSACTIONS
from tillwatch.sources.scratch import checkpoint
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import stream_table
from tillwatch.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    append_batch,
    batch_label,
    run_stream,
)

GRACE_MINUTES = 20


def failures(attempts: DataFrame) -> DataFrame:
    """Return an alert for each failed attempt, with the ``deadline`` for a successful retry."""
    deadline = (col("txn_time") + minutes(GRACE_MINUTES)).alias("deadline")
    failed = attempts.filter(~col("is_successful"))
    return failed.select("txn_id", "order_id", "txn_type", "amount", deadline)


def filter_unrecovered_alerts(alerts: DataFrame, successes: DataFrame) -> DataFrame:
    """Return alerts with no success for the same order and type within the grace period.

    Time buckets are as long as the grace period, so each period overlaps two buckets. Checking only
    the latest success in the first bucket and the earliest in the second is sufficient, and avoids
    a many-to-many join between failures and successes.
    """

    def build_bucket_key(bucket: Column) -> Column:
        return struct("order_id", "txn_type", bucket.alias("number")).alias("stretch")

    txn_time = col("txn_time")
    offset = col("ahead")
    deadline = col("deadline")
    success_bounds = (
        successes.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(build_bucket_key(time_bucket(txn_time, GRACE_MINUTES) + offset))
        .agg(
            *alias_columns(
                latest=F.max(when(offset == 1, txn_time)),
                soonest=F.min(when(offset == 0, txn_time)),
            )
        )
    )
    bucketed_alerts = alerts.select(
        "*", build_bucket_key(time_bucket(deadline, GRACE_MINUTES))
    )
    failed_at = deadline - minutes(GRACE_MINUTES)
    is_recovered = (col("latest") >= failed_at) | (col("soonest") <= deadline)
    joined = look_up_skewed(
        bucketed_alerts, success_bounds, "stretch", spread_by="txn_id"
    )
    return joined.filter(~is_true(is_recovered)).select(*alerts.columns)


def _filter_to_adjacent_buckets(
    stored: DataFrame, stored_time_col: str, incoming: DataFrame, incoming_time_col: str
) -> DataFrame:
    """Return stored rows matching an incoming row's order and type in the same or an adjacent bucket.

    This limits a batch containing a hot order key to a short time range of that order's history.
    """
    bucket = time_bucket(col(incoming_time_col), GRACE_MINUTES)
    nearby_buckets = explode(array(bucket - 1, bucket, bucket + 1)).alias("number")
    bucketed = stored.withColumn(
        "number", time_bucket(col(stored_time_col), GRACE_MINUTES)
    )
    join_keys = incoming.select("order_id", "txn_type", nearby_buckets)
    return semi_join_on_keys(bucketed, join_keys, spread_by=stored_time_col).drop(
        "number"
    )


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Raise and clear alerts for each micro-batch, and return the active alerts."""
    job_dir = f"{output_dir}/unrecovered_failures"
    alerts = StoredTable(spark, f"{job_dir}/alerts", ["txn_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if alerts.last_label() == batch_label(batch_id):
            return
        successes = batch.filter("is_successful").select(
            "order_id", "txn_type", "txn_time"
        )
        all_successes = append_batch(
            successes, batch_id, f"{job_dir}/successes", sort_by="order_id"
        )
        new_alerts = failures(batch)
        existing_alerts = new_alerts.filter(lit(False))
        if alerts.exists():
            existing_alerts = checkpoint(
                _filter_to_adjacent_buckets(
                    alerts.read(), "deadline", successes, "txn_time"
                )
            )
            successes = successes.union(
                _filter_to_adjacent_buckets(
                    all_successes, "txn_time", new_alerts, "deadline"
                )
            )
        unrecovered_alerts = filter_unrecovered_alerts(
            new_alerts.unionByName(existing_alerts), successes
        )
        alerts.swap(existing_alerts, unrecovered_alerts, batch_label(batch_id))

    attempts = filter_attempts(
        stream_table(spark, data_dir, TRANSACTIONS, pace.files_per_batch)
    )
    run_stream(attempts.writeStream.foreachBatch(process_batch), job_dir, pace)
    return alerts.read()
