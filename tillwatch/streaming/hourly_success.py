"""Update hourly success metrics incrementally so a drop is visible before the next morning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.times import hour_start
from tillwatch.operators.attempts import (
    attempt_counts,
    fraud_failure_count,
    payment_attempts,
)
from tillwatch.operators.counts import with_rate
from tillwatch.operators.enrich import prefilter_responses
from tillwatch.sources.schemas import TRANSACTIONS
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import scan_gateway_report, stream_table
from tillwatch.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    update_running_totals,
    run_stream,
)


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Accumulate hourly attempt counts, including late data, and return them with success rates."""
    job_dir = f"{output_dir}/hourly_success"
    hourly_table = StoredTable(
        spark, f"{job_dir}/hours", ["hour_start", "txn_type", "pmt_method"]
    )
    gateway = scan_gateway_report(spark, data_dir)

    def update_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            payment_attempts(batch_df, prefilter_responses(batch_df, gateway))
            .withColumn("hour_start", hour_start(col("txn_time")))
            .groupBy(*hourly_table.keys)
            .agg(*attempt_counts(), fraud_failure_count())
        )
        update_running_totals(hourly_table, batch_id, counts_df)

    log_stream = stream_table(spark, data_dir, TRANSACTIONS, pace.files_per_batch)
    run_stream(log_stream.writeStream.foreachBatch(update_hourly_counts), job_dir, pace)
    return with_rate(hourly_table.read())
