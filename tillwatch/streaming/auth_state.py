"""Track each TRY order's authorization state from the log alone, before the gateway responds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillwatch.functions.columns import any_row, first_matching_label, alias_columns
from tillwatch.operators.attempts import filter_attempts
from tillwatch.operators.enrich import is_auth
from tillwatch.operators.staging import TIME_ORDER
from tillwatch.sources.schemas import TRANSACTIONS
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import stream_table
from tillwatch.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    batch_label,
    run_stream,
)


def aggregate_auth_states(log: DataFrame) -> DataFrame:
    """Compute each order's auth count, first auth, first approval and authorization state.

    This aggregation keeps only a few state values per order, so arrival order does not matter
    and hot orders are partially aggregated before the shuffle.
    """
    auth = struct(*TIME_ORDER, "amount", "is_successful")
    first_auth = F.min(auth)
    first_approved = F.min(when(col("is_successful"), auth))
    state_conditions = {
        "first_try": first_auth["is_successful"],
        "lowered": first_approved["amount"] < first_auth["amount"],
        "retried": first_approved.isNotNull(),
        "declined": any_row(~col("is_successful")),
    }
    aggregations = alias_columns(
        auth_count=count("*"),
        first_time=first_auth["txn_time"],
        first_amount=first_auth["amount"],
        approved_time=first_approved["txn_time"],
        auth_state=first_matching_label(state_conditions, otherwise="unknown"),
    )
    return filter_attempts(log).filter(is_auth()).groupBy("order_id").agg(*aggregations)


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert each micro-batch's updated order states into a stored table and return that table."""
    job_dir = f"{output_dir}/auth_state"
    states_table = StoredTable(spark, f"{job_dir}/states", ["order_id"])

    def upsert_states(batch_df: DataFrame, batch_id: int) -> None:
        states_table.merge(batch_df, batch_label(batch_id))

    updates_stream = aggregate_auth_states(
        stream_table(spark, data_dir, TRANSACTIONS, pace.files_per_batch)
    )
    run_stream(
        updates_stream.writeStream.outputMode("update").foreachBatch(upsert_states),
        job_dir,
        pace,
    )
    return states_table.read()
