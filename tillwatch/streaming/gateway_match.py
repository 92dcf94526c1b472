"""Join the transaction stream with the gateway response stream.

A stream-stream join evicts state older than its watermark and would drop rows from late files.
This job persists both streams instead and joins each micro-batch against stored rows with nearby
load times, so files can arrive in any order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwatch.functions.times import minutes, time_bucket
from tillwatch.operators import enrich
from tillwatch.operators.hot_groups import find_hot_keys
from tillwatch.operators.keyed import DELETED_COLUMN, salt_count
from tillwatch.operators.narrowing import prefilter_by_keys
from tillwatch.sources.schemas import GATEWAY_REPORT, TRANSACTIONS
from tillwatch.sources.scratch import checkpoint
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import stream_table
from tillwatch.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    append_batch,
    batch_label,
    last_batch_id,
    read_batches,
    run_stream,
)

# Match window: how long before or after its transaction a response may be loaded.
EARLY_MINUTES = 60
LATE_MINUTES = 24 * 60

_PAIR_COLUMNS = ("txn_id", "token", "response_loaded_at", "succeeded")


def match_responses(log: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Left join ``log`` to responses within the match window, where either side has ``is_new`` set.

    To mitigate skew, tokens that are hot in the log are salted, and tokens that are hot in the
    responses are binned by load day. Each response is replicated to every salt and day it can match.
    """
    token_hash = xxhash64("token")
    loaded_at = col("loaded_at")
    is_hot_in_log, is_hot_in_responses = (
        token_hash.isin(find_hot_keys(df, "token")) for df in (log, responses_df)
    )
    num_salts = when(is_hot_in_log, salt_count(log)).otherwise(1)

    def day_bucket(offset_minutes: int) -> Column:
        bucket = time_bucket(loaded_at + minutes(offset_minutes), 24 * 60)
        return when(is_hot_in_responses, bucket).otherwise(0)

    salted_df = log.withColumns(
        {"lane": pmod(F.hash("txn_id"), num_salts), "day": day_bucket(0)}
    )
    replicated_df = responses_df.withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    ).withColumn(
        "day", explode(sequence(day_bucket(-LATE_MINUTES), day_bucket(EARLY_MINUTES)))
    )
    join_keys = ("token", "lane", "day")
    response_cols = (
        col(name).alias(f"response_{name}")
        for name in (*join_keys, "loaded_at", "is_new")
    )
    window_start = loaded_at - minutes(EARLY_MINUTES)
    window_end = loaded_at + minutes(LATE_MINUTES)
    join_conditions = [
        *(col(key) == col(f"response_{key}") for key in join_keys),
        col("response_loaded_at").between(window_start, window_end),
        col("is_new") | col("response_is_new"),
    ]
    return enrich.resolve_success(
        salted_df.join(
            replicated_df.select("verdict", *response_cols), join_conditions, "left"
        )
    )


def _filter_match_candidates(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Prefilter history by the load times and tokens in ``new_df``. False positives may remain."""
    margin = minutes(max(EARLY_MINUTES, LATE_MINUTES))
    bound_cols = (F.min("loaded_at") - margin, F.max("loaded_at") + margin)
    bounds = new_df.agg(*(bound.cast("string") for bound in bound_cols)).first()
    in_range = col("loaded_at").between(
        *(lit(bound).cast("timestamp_ntz") for bound in bounds)
    )
    return prefilter_by_keys(history_df.filter(in_range), new_df.select("token"))


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append matched pairs to storage and return them along with the unmatched transactions.

    Unmatched transactions are stored separately with the log's outcome and deleted once matched.
    """
    job_dir = f"{output_dir}/gateway_match"
    unmatched_table = StoredTable(spark, f"{job_dir}/unanswered", ["txn_id"])

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumn("batch", lit(batch_id).cast("long"))
        events_df = append_batch(
            tagged_df, batch_id, f"{job_dir}/arrivals", sort_by="loaded_at"
        )
        events_df = events_df.withColumn("is_new", col("batch") == batch_id)
        candidates_df = events_df.filter("is_new")
        if batch_id > 0:
            candidates_df = checkpoint(
                candidates_df.union(
                    _filter_match_candidates(
                        events_df.filter("NOT is_new"), candidates_df
                    )
                )
            )

        transactions_df = candidates_df.filter("NOT is_response").drop("verdict")
        joined_df = match_responses(
            transactions_df, candidates_df.filter("is_response")
        )
        is_matched = isnotnull("response_loaded_at")
        updates_df = checkpoint(
            joined_df.filter(is_matched | col("is_new")).select(
                *_PAIR_COLUMNS, "is_new"
            )
        )
        matched_df = updates_df.filter(is_matched).drop("is_new")
        append_batch(
            matched_df, batch_id, f"{job_dir}/pairs", sort_by="response_loaded_at"
        )
        changes_df = (
            updates_df.filter(is_matched != col("is_new"))
            .drop("is_new")
            .dropDuplicates(["txn_id"])
        )
        unmatched_table.merge(
            changes_df.withColumn(DELETED_COLUMN, is_matched), batch_label(batch_id)
        )

    log_stream, gateway_stream = (
        stream_table(spark, data_dir, table, pace.files_per_batch)
        for table in (TRANSACTIONS, GATEWAY_REPORT)
    )
    transactions_stream = log_stream.select(
        "token", "loaded_at", "txn_id", "is_successful"
    )
    responses_stream = gateway_stream.select(
        "token", "loaded_at", enrich.gateway_verdict().alias("verdict")
    )
    events_stream = transactions_stream.withColumn(
        "is_response", lit(False)
    ).unionByName(
        responses_stream.withColumn("is_response", lit(True)), allowMissingColumns=True
    )
    run_stream(
        events_stream.dropna(subset="token").writeStream.foreachBatch(match_batch),
        job_dir,
        pace,
    )
    matched_df = read_batches(spark, f"{job_dir}/pairs", last_batch_id(unmatched_table))
    return matched_df.unionByName(unmatched_table.read())
