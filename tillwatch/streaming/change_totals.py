"""Maintain daily totals from a change feed of transaction inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct, to_date, when

from tillwatch.functions.columns import sum_money, alias_columns
from tillwatch.jobs.upkeep import get_or_create_log_table
from tillwatch.operators import change_feed
from tillwatch.operators.keyed import keep_highest
from tillwatch.operators.narrowing import semi_join_on_keys
from tillwatch.sources.schemas import TRANSACTION_CHANGES
from tillwatch.sources.scratch import checkpoint
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import stream_table
from tillwatch.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    update_running_totals,
    batch_label,
    run_stream,
)


def compute_daily_totals(entries_df: DataFrame) -> DataFrame:
    """Count and sum non-deleted transactions by date and type. Null keys form their own groups."""
    aggregations = alias_columns(
        txn_count=count("*"),
        successes=count_if("is_successful"),
        successful_amount=sum_money(when(col("is_successful"), col("amount"))),
    )
    txn_date = to_date("txn_time").alias("txn_date")
    return (
        change_feed.drop_tombstones(entries_df)
        .groupBy(txn_date, "txn_type")
        .agg(*aggregations)
    )


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Retract each changed transaction's old values, add its new ones and return the totals."""
    job_dir = f"{output_dir}/change_totals"
    log_table = get_or_create_log_table(spark, data_dir, f"{job_dir}/transactions")
    totals_table = StoredTable(spark, f"{job_dir}/totals", ["txn_date", "txn_type"])
    if not totals_table.exists():
        totals_table.replace(compute_daily_totals(log_table.read()), "log")

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        before_df = checkpoint(
            semi_join_on_keys(log_table.read(), batch_df.select("txn_id"))
        )
        after_df = checkpoint(
            keep_highest(
                batch_df.unionByName(before_df),
                log_table.keys,
                struct("last_change_id"),
            )
        )
        # Update the totals first, because merging into the log overwrites the old values.
        update_running_totals(
            totals_table,
            batch_id,
            compute_daily_totals(after_df),
            compute_daily_totals(before_df),
        )
        log_table.merge(after_df, batch_label(batch_id))

    changes_stream = stream_table(
        spark, data_dir, TRANSACTION_CHANGES, pace.files_per_batch
    )
    run_stream(
        change_feed.change_entries(changes_stream).writeStream.foreachBatch(
            apply_changes
        ),
        job_dir,
        pace,
    )
    return totals_table.read()
